"""How document filters interact: what each removes, depending on the order.

A document is described by the set of filters it fails. For every such set, one
wide integer holds the outcome of each step of each order in fields of 64
bits. Adding up these integers, times the number of documents, therefore
counts all outcomes of a part of the corpus at once; a field can't run over,
since no count exceeds the number of documents.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
FIELD_BYTES = 8
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
RESULT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def _outcomes(failed: int, names: str) -> np.ndarray:
    """For a document failing the filters of the bit set: whether each outcome
    holds, by order and step."""
    found = []
    for order in permutations(range(len(names))):
        fails = np.array([failed >> f & 1 for f in order])
        gone = np.cumsum(fails)
        found.append([gone == 0, fails * (gone == 1), fails * (gone > 1), fails * (gone[-1] == 1)])
    return np.array(found).transpose(1, 0, 2)


@lru_cache(maxsize=4)
def packed_outcomes(names: str) -> list[int]:
    """The wide integer of every set of failed filters."""
    return [int.from_bytes(_outcomes(failed, names).astype("<u8").tobytes(), "little") for failed in range(1 << len(names))]


def unpack(total: int, names: str) -> np.ndarray:
    """Counts by outcome, order and step from a sum of wide integers."""
    orders = len(list(permutations(names)))
    data = total.to_bytes(len(OUTCOMES) * orders * len(names) * FIELD_BYTES, "little")
    return np.frombuffer(data, "<u8").astype(np.int64).reshape(len(OUTCOMES), orders, len(names))


def _audit_part(names: str):
    orders = list(permutations(range(len(names))))
    labels = np.repeat(["".join(names[f] for f in order) for order in orders], len(names))

    def run(rows: pa.Table) -> pa.Table:
        packed, columns = packed_outcomes(names), rows.to_pydict()
        totals = {kind: unpack(sum(n * packed[failed] for failed, n in zip(columns["failed"], columns[kind])), names)
                  for kind in ("documents", "good", "toxic")}
        removed = totals["documents"][1]
        credit = np.bincount(np.ravel(orders), removed.ravel(), len(names)).astype(np.int64)
        found = [*totals["documents"], totals["good"][1], totals["toxic"][1], credit[np.array(orders)]]
        return pa.Table.from_arrays(
            [pa.array([columns["part"][0]] * len(labels), pa.string()), pa.array(labels, pa.string()),
             pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))), *(pa.array(x.ravel()) for x in found)],
            names=[field.split()[0] for field in RESULT.split(", ")])

    return run


def audit_filters(failures: DataFrame, names: str = FILTERS) -> DataFrame:
    """What every step of every order of the filters does, for each part.

    ``failures`` has ``part``, ``failed`` (a bit for each failed filter, the
    first name lowest) and the numbers ``documents``, ``good`` and ``toxic`` of
    documents it stands for; rows may repeat. Returns one row per part, order
    and step: documents ``kept`` after it and ``removed`` by it; ``redundant``
    ones that fail its filter but went before; ``unique_fails`` that no other
    filter catches; good and toxic ones removed; and ``shapley``, what the
    step's filter removes summed over all orders, a fair share of the work.
    An empty table gives no rows.
    """
    summed = failures.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))
    return summed.groupBy("part").applyInArrow(_audit_part(names), RESULT)


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on the text alone: short, repetitive, shouting, or with symbols of markup and code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows for :func:`audit_filters`: failed filters by source, E being a copy
    of a text with a smaller ``doc_id`` anywhere in the table.

    A null text counts as empty, a null source as the empty one. Of rows with
    the same text one is the original: the smallest id, those without an id
    last, so repeated rows count as copies. Equal texts fail the other filters
    alike; they are counted before they are compared, so a text with very many
    copies is no burden to one task. Documents without a label are neither
    good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    failed = reduce(Column.__add__, (F.when(c, 1 << FILTERS.index(name)).otherwise(0) for name, c in text_filters(text).items()))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(mark)
                                           for c, mark in (("quality", "good"), ("toxic", "toxic"))))
    rows = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.md5(text).alias("digest"), failed.alias("failed"))
            .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    equal = rows.groupBy("digest", "part", "good", "toxic").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), F.first("failed").alias("failed"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"), "part", "good", "toxic"))
    original = F.when(place == 1, 1).otherwise(0)
    copy_bit = 1 << FILTERS.index("E")
    split = equal.withColumn("original", original).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("original").cast("long").alias("n")),
        F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("n") - F.col("original")).alias("n")))).alias("x"))
    return split.where("x.n > 0").select("part", "x.failed", F.col("x.n").alias("documents"),
                                         (F.col("good") * F.col("x.n")).alias("good"), (F.col("toxic") * F.col("x.n")).alias("toxic"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of five filters over all documents, to choose their order and drop what adds nothing."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(document_failures(docs, labels))
