"""Saving intermediate tables, and connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint
    folder, so that a lost executor costs only its running tasks."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (bigint columns ``a`` and
    ``b``); nodes share a root exactly if links connect them.

    Every round moves each node to its smallest neighbour and keeps only links
    between different nodes. Node values must be spread like hashes: then a
    round leaves a fraction of the nodes, whatever the shape of the graph.
    Minima are summed up before each shuffle, so a node with very many links
    isn't gathered anywhere. No links give an empty table.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct())
    roots = None
    while roots is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                      .select("node", F.least("node", "least").alias("root")))
        if roots is None:
            roots = moves
        else:
            later = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = saved(roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        for end in ("a", "b"):
            links = links.join(moves.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
        links = saved(links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a <> b").distinct())
    return roots
