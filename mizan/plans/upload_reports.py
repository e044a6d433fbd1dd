"""Reports over uploaded files of any layout, all files in one job.

Uploads are many and mostly small, so no report runs file by file: the rows of
all valid files form one table, and every section is computed for all files at
once, grouped by file. The result is one long table of sections and items.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizan.functions.numeric import money, ratio
from mizan.operators import timeseries
from mizan.operators.basket import basket_pairs
from mizan.operators.common import month_of, non_null
from mizan.plans.intake import landed_rows, parsed_once
from mizan.session import default_output
from mizan.sources.exports import read_table
from mizan.sources.uploads import upload_layouts

FILE = "file_id"
NO_RESULT = "no result: a column is missing or the history is too short"


def _section(rows: DataFrame, name: str, item: str | Column, amount: str | Column) -> DataFrame:
    text = F.col(item) if isinstance(item, str) else item
    value = F.col(amount) if isinstance(amount, str) else amount
    return rows.select(FILE, F.lit(name).alias("section"), text.cast("string").alias("item"), value.cast("double").alias("amount"))


def _headlines(sales: DataFrame) -> DataFrame:
    """Headline numbers of each file; those it has no column for are left out."""
    totals = sales.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("revenue"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product").alias("products"))
    buyers = (non_null(sales, "customer_id").groupBy(FILE, "customer_id").agg(F.count_distinct("order_id").alias("orders"))
              .groupBy(FILE).agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") > 1).alias("repeaters")))
    row = totals.join(buyers, FILE, "left")
    items = {
        "lines": F.col("lines"), "total_revenue": money("revenue"), "total_orders": F.nullif("orders", F.lit(0)),
        "total_products": F.nullif("products", F.lit(0)), "total_customers": F.col("customers"),
        "avg_order_value": ratio("revenue", "orders", 2), "repeat_customer_rate": F.when(
            F.col("orders") > 0, ratio("repeaters", "customers", 1, scale=100)),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("item"), value.cast("double").alias("amount")) for name, value in items.items()])
    return _section(row.select(FILE, F.inline(pairs)).where("amount is not null"), "kpis", "item", "amount")


def _leaders(sales: DataFrame, name: str, key: str, k: int) -> DataFrame:
    """The ``k`` values of a column with the highest revenue in each file."""
    sums = non_null(sales, key).groupBy(FILE, key).agg(money(F.sum("total")).alias("revenue"))
    rank = F.row_number().over(Window.partitionBy(FILE).orderBy(F.desc("revenue"), F.asc(key)))
    return _section(sums.withColumn("rank", rank).where(F.col("rank") <= k), name, key, "revenue")


def _bought_together(sales: DataFrame, k: int, min_count: int = 2) -> DataFrame:
    """The most frequent product pairs of each file's own orders."""
    lines = non_null(sales, "order_id", "product").select(
        FILE, F.concat_ws("/", F.col(FILE).cast("string"), "order_id").alias("order_id"), "product")
    counts = basket_pairs(lines, labels=lines.select("order_id", FILE).distinct()).groupBy(FILE, "product_a", "product_b").agg(
        F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)
    rank = F.row_number().over(Window.partitionBy(FILE).orderBy(F.desc("count"), "product_a", "product_b"))
    return _section(counts.withColumn("rank", rank).where(F.col("rank") <= k), "bought_together",
                    F.concat_ws(" + ", "product_a", "product_b"), "count")


def report_rows(sales: DataFrame, k: int = 10, horizon: int = 30) -> DataFrame:
    """Every section of every file: ``file_id``, ``section``, ``item``, ``amount``.

    ``sales`` has the canonical columns and a ``file_id``; columns that a file
    lacks are null in its rows, and sections that need them have no rows.
    """
    dated = sales.where("order_ts is not null")
    months = dated.groupBy(FILE, month_of().alias("month")).agg(money(F.sum("total")).alias("revenue"))
    forecast = timeseries.forecast_daily(dated, by=[FILE], horizon=horizon, min_days=21)
    anomalies = timeseries.revenue_anomalies(dated, by=[FILE])
    sections = [
        _headlines(sales),
        _section(months, "monthly_revenue", "month", "revenue"),
        *[_leaders(sales, name, key, k) for name, key in (
            ("top_products", "product"), ("category_breakdown", "category"), ("regional_performance", "region"),
            ("top_customers", "customer_id"))],
        _section(forecast, "forecast", "date", "predicted"),
        _section(anomalies, "revenue_anomalies", "day", "value"),
        _bought_together(sales, k),
    ]
    return reduce(DataFrame.unionByName, sections)


SECTIONS = ("kpis", "monthly_revenue", "top_products", "category_breakdown", "regional_performance", "top_customers",
            "forecast", "revenue_anomalies", "bought_together")


def upload_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All report sections of every uploaded file, whatever its layout.

    Dates and amounts are found by content where no header tells. Each file is
    parsed once; parsed files, their cleaned lines and the report are written to
    a new folder of each run. ``note`` says why a file or one of its sections
    has no numbers: invalid files have one row with the reason.
    """
    out = f"{out_dir or default_output(spark, 'upload_reports', tables_dir)}/{uuid.uuid4().hex}"
    tables = parsed_once(read_table(spark, tables_dir, "upload_files"), f"{out}/tables")
    upload_layouts(tables).write.parquet(f"{out}/layouts")
    layouts = spark.read.parquet(f"{out}/layouts")
    landed_rows(tables, layouts).write.parquet(f"{out}/lines")
    report_rows(spark.read.parquet(f"{out}/lines")).write.partitionBy("section").parquet(f"{out}/report")
    found = spark.read.schema(f"{FILE} bigint, item string, amount double, section string").parquet(f"{out}/report")
    expected = layouts.where("valid").select(FILE, F.explode(F.array(*map(F.lit, SECTIONS))).alias("section"))
    missing = expected.join(found, [FILE, "section"], "left_anti").withColumn("note", F.lit(NO_RESULT))
    invalid = layouts.where("not valid").select(FILE, F.col("reason").alias("note"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [found, missing, invalid])
    return rows.join(layouts.select(FILE, "file_name"), FILE).select(FILE, "file_name", "section", "item", "amount", "note")
