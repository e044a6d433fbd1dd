"""Approximate nearest neighbours by inner product, over an inverted multi-index.

Each half of a vector is quantised on its own with a small codebook; the pair
of centroids names a cell. For a query, cells are visited from the best sum of
the two halves' scores on, with a heap over the sorted halves, until they hold
enough entries. These are then ranked by their true inner products.

Entries lie in blocks of cells with the same first centroid, cut by a hash
where one holds too many, and queries meet a block in sets, so each task sees
one bounded block and one bounded set and returns a few rows for each query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mizan.llm.words import column

CENTROIDS = 64
SAMPLE_ROWS = 20_000
SHARE = 0.6
BLOCK_ROWS = 8_000
QUERY_ROWS = 4_000


def codebook(vectors: np.ndarray, centroids: int, rounds: int = 15) -> np.ndarray:
    """Centroids by k-means from evenly spaced rows; empty ones stay where they are."""
    unique = np.unique(vectors, axis=0)
    centers = unique[np.random.default_rng(3).permutation(len(unique))[:centroids]].copy()
    for _ in range(rounds):
        nearest = (vectors @ centers.T - (centers**2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, vectors)
        counts = np.bincount(nearest, minlength=len(centers))
        centers[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centers


def cells_in_order(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells from the highest sum of half scores on, until they hold
    ``wanted`` entries. ``counts`` has the entries of every cell."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, pushed, cells, held = [(-(first[a[0]] + second[b[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if size := counts[a[i], b[j]]:
            cells.append((int(a[i]), int(b[j])))
            held += size
        for place in ((i + 1, j), (i, j + 1)):
            if place[0] < len(a) and place[1] < len(b) and place not in pushed:
                pushed.add(place)
                heapq.heappush(heap, (-(first[a[place[0]]] + second[b[place[1]]]), *place))
    return cells


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def _assign(books: tuple[np.ndarray, np.ndarray], width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, half = _matrix(column(batch, "embedding"), width), books[0].shape[1]
            cells = [(part @ book.T - (book**2).sum(1) / 2).argmax(1).astype(np.int32)
                     for part, book in zip((vectors[:, :half], vectors[:, half:]), books)]
            yield pa.RecordBatch.from_arrays([column(batch, "vec_id"), column(batch, "embedding"), *map(pa.array, cells)],
                                             ["vec_id", "embedding", "first", "second"])

    return run


def _visits(books: tuple[np.ndarray, np.ndarray], counts: np.ndarray, wanted: int, width: int):
    """For each query and first centroid, the second centroids to visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, half = _matrix(column(batch, "embedding"), width), books[0].shape[1]
            rows, firsts, seconds = [], [], []
            for r, (x, y) in enumerate(zip(vectors[:, :half] @ books[0].T, vectors[:, half:] @ books[1].T)):
                visits: dict[int, list[int]] = {}
                for a, b in cells_in_order(x, y, counts, wanted):
                    visits.setdefault(a, []).append(b)
                rows += [r] * len(visits)
                firsts += visits
                seconds += visits.values()
            part = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [column(part, "vec_id"), column(part, "embedding"), pa.array(firsts, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))],
                ["vec_id", "embedding", "first", "cells"])

    return run


def _rank(k: int, width: int):
    """The best entries of one block for each query of one set."""

    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if entries.num_rows and queries.num_rows:
            entries = entries.sort_by("vec_id")
            ids = entries.column("vec_id").to_numpy()
            vectors = _matrix(entries.column("embedding").combine_chunks(), width)
            cells = entries.column("second").to_numpy()
            own, wanted = queries.column("vec_id").to_numpy(), queries.column("cells").to_pylist()
            asked = _matrix(queries.column("embedding").combine_chunks(), width)
            open_cells = np.zeros(int(cells.max()) + 1, bool)
            for begin in range(0, len(own), 128):
                scores = asked[begin:begin + 128] @ vectors.T
                for r, row in enumerate(scores, begin):
                    open_cells[:] = False
                    visited = np.array(wanted[r])
                    open_cells[visited[visited < len(open_cells)]] = True
                    at = np.flatnonzero(open_cells[cells] & (ids != own[r]))
                    if len(at) > k:
                        # Equal vectors may differ in the last bits of a block product.
                        least = np.partition(row[at], len(at) - k)[len(at) - k]
                        at = at[row[at] >= least - 1e-9 * (1 + abs(least))]
                    exact = (vectors[at] * asked[r]).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    found[0].append(np.full(len(best), own[r]))
                    found[1].append(ids[at[best]])
                    found[2].append(exact[best])
        kinds = (np.int64, np.int64, np.float64)
        return pa.table([pa.array(np.concatenate(x) if x else np.zeros(0, t)) for x, t in zip(found, kinds)],
                        names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE,
                       centroids: int = CENTROIDS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` entries of ``vectors`` with the largest inner product for
    each row of ``queries``, other than the entry with the query's own id.

    Both have ``vec_id`` (a bigint) and ``embedding`` (numbers). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. ``share`` is the part of all entries that a query looks at,
    at least a thousand. Every entry is indexed; only the codebooks come from
    about ``sample_rows`` rows. Rows without id, and vectors that are null,
    zero, hold a null or non-finite number, or lack the most common length,
    take no part. An empty table gives no rows.
    """
    usable = ("vec_id is not null and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity')) "
              "and exists(embedding, x -> x <> 0)")
    widths = vectors.where(usable).groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, total = widths["width"], widths["count"]
    kind = vectors.schema["embedding"].dataType.simpleString()
    entries, asked = (x.where(usable).where(F.size("embedding") == width).select("vec_id", F.col("embedding").cast(kind).alias("embedding"))
                      for x in (vectors, queries))
    sample = entries.where(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < sample_rows).toPandas()
    sample = np.array(sample["embedding"].tolist(), np.float64)
    half = width // 2
    books = codebook(sample[:, :half], centroids), codebook(sample[:, half:], centroids)
    indexed = entries.mapInArrow(_assign(books, width), f"vec_id bigint, embedding {kind}, first int, second int")
    counts = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in indexed.groupBy("first", "second").count().collect():
        counts[row["first"], row["second"]] = row["count"]
    # Blocks and query sets are numbered by hash; a block meets every query set.
    parts = [math.ceil(int(n) / BLOCK_ROWS) or 1 for n in counts.sum(axis=1)]
    sets = math.ceil(asked.count() / QUERY_ROWS) or 1
    part_counts = F.element_at(F.array(*map(F.lit, parts)), F.col("first") + 1)
    blocks = (indexed.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_counts).cast("int"))
              .withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(sets - 1)))))
    visits = (asked.mapInArrow(_visits(books, counts, max(1000, math.ceil(share * total)), width),
                               f"vec_id bigint, embedding {kind}, first int, cells array<int>")
              .withColumn("set", F.pmod(F.xxhash64("vec_id"), F.lit(sets)).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), part_counts - 1))))
    keys = ["first", "part", "set"]
    found = blocks.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(_rank(k, width), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest entries for every twentieth embedding, to judge the
    index and to look at what lies close together."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
