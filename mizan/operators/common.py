"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_FORMAT = "yyyy-MM"


def month_of(ts: str | Column = "order_ts") -> Column:
    return F.date_format(ts, MONTH_FORMAT)


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null key: a null never forms a group."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans a bounded top-k
    (partial top-k per partition, then one merge), never a full sort."""
    return df.orderBy(*order).limit(k)


def small_sorted(df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort a result whose size is bounded by the calendar or a fixed list.

    One partition holds it, so no sampling job is needed for a range sort.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column aggregate as a scalar subquery: Spark runs it
    once and inlines the value, so no join or broadcast of the table is
    needed to use a table-wide value on every row."""
    return df.scalar()
