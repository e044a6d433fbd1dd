"""Distinct customers of any period, from small stored summaries.

Distinct counts can't be added up over months, as a customer may buy in
several. A sketch of each month's customers can be merged with others: a
span's customers are estimated from its months' sketches, without the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizan.operators.common import month_of
from mizan.plans.prepare import require

# Sketches of 2^14 buckets: about 16 KB a month and a standard error of 0.8%.
SKETCH_BITS = 14


def customer_sketches(sales: DataFrame) -> DataFrame:
    """One row per month with lines: ``month`` and a sketch of its customers
    (null if none is known). Repeated lines change nothing."""
    require(sales, "date", "customer_id")
    return sales.groupBy(month_of().alias("month")).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def add_customer_sketches(sales: DataFrame, path: str) -> None:
    """Append the sketches of new lines to the stored ones.

    Only the months of these lines gain a row, whatever is stored already, and
    late lines of an old month are merged when it is read. Adding the same
    lines twice changes no estimate, so a failed run can simply be repeated.
    """
    customer_sketches(sales).coalesce(1).write.mode("append").parquet(path)


def active_customers_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct customers for every span of stored months:
    ``first_month``, ``last_month``, ``customers_estimate``.

    For each first month the sketches of later ones are merged one after the
    other, so every span takes a single merge.
    """
    months = spark.read.parquet(path).groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))
    earlier = F.collect_list("month").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    starts = months.withColumn("earlier", earlier).select("month", "customers", F.explode("earlier").alias("first_month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.withColumn("customers", F.hll_union_agg("customers").over(so_far))
    return merged.select("first_month", F.col("month").alias("last_month"),
                         F.coalesce(F.hll_sketch_estimate("customers").cast("double"), F.lit(0.0)).alias("customers_estimate"))
