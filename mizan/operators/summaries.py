"""Summaries of the order lines that can stand in for them.

A summary has the columns of a sales table, with totals and quantities added
up, so reports run on it as they do on the lines. Composite reports save one
summary and read that for every fact, instead of the lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.operators.common import month_of

DIMENSIONS = ("product", "category", "region", "month")


def _sums(columns: list[str]) -> list[Column]:
    """The latest order time, the sums of the measures and the number of lines."""
    sums = [F.sum(c).alias(c) for c in ("total", "quantity") if c in columns]
    return [*([F.max("order_ts").alias("order_ts")] if "order_ts" in columns else []), *sums, F.count(F.lit(1)).alias("lines")]


def order_days(sales: DataFrame, *more: Column) -> DataFrame:
    """One row per customer, order and day. Customers' orders, purchase days,
    last order times and spending, and each day's revenue, are those of the
    lines. ``more`` adds further aggregates."""
    keys = [F.col(c) for c in ("customer_id", "order_id") if c in sales.columns]
    if "order_ts" in sales.columns:
        keys.append(F.to_date("order_ts").alias("order_day"))
    return sales.groupBy(*keys).agg(*_sums(sales.columns), *more)


def dimension_totals(sales: DataFrame) -> DataFrame:
    """Totals by order, product, category, region and month from one pass:
    ``by`` names the dimension of a row; see :func:`totals_by`."""
    table = sales.withColumn("month", month_of()) if "order_ts" in sales.columns else sales
    order = [c for c in ("customer_id", "order_id") if c in table.columns]
    present = [c for c in DIMENSIONS if c in table.columns]
    by = reduce(lambda rest, c: F.when(F.grouping(c) == 0, c).otherwise(rest), present, F.lit("order"))
    sets = [[F.col(c) for c in order], *[[F.col(c)] for c in present]]
    return table.groupingSets(sets, *order, *present).agg(by.alias("by"), *_sums(table.columns))


def totals_by(totals: DataFrame, dimension: str) -> DataFrame:
    """One dimension's totals as a sales table: ``order`` rows have the
    customer and order, others only their own column."""
    others = {c for c in ("customer_id", "order_id", *DIMENSIONS) if c != dimension}
    if dimension == "order":
        others -= {"customer_id", "order_id"}
    return totals.where(F.col("by") == dimension).drop("by", "lines", *others)
