"""A sales summary that stays current as export files land.

Each run reads only the lines that landed since the last one and stores what
they add. Lines already counted are remembered as one bit each, by file, so a
file delivered twice counts once, in whichever runs it arrives.

The stored state is a log of versions. A version names the folders of sums and
bits that belong to it, and is appended only when they are complete: readers
see the last finished run whole, and a run that stopped halfway leaves folders
that no version names. After some runs their results are merged into one
folder, so later runs don't read ever more of them.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.functions.numeric import money
from mizan.plans.prepare import prepare_sales
from mizan.session import default_output
from mizan.sources.exports import read_table

KEYS = ["day", "category", "region"]
SUMS_TYPE = "day date, category string, region string, lines bigint, units decimal(38,4), revenue decimal(38,4)"
SEEN_TYPE = "file_name string, bucket bigint, bits binary"
LOG_TYPE = "version int, folders array<string>, landed_until timestamp_ntz"

# The summary of all of ``order_lines`` in plain SQL (DuckDB dialect); "sales" are its cleaned lines.
SUMMARY_SQL = """
, lines_once AS (SELECT DISTINCT ON (file_name, line_no) * FROM sales)
SELECT CAST(order_ts AS DATE) AS day, coalesce(category, 'Unknown') AS category, coalesce(region, 'Unknown') AS region,
       count(*) AS lines, CAST(sum(quantity) AS DOUBLE) AS units, CAST(round(sum(total), 2) AS DOUBLE) AS revenue
FROM lines_once GROUP BY 1, 2, 3
"""


def _latest(spark: SparkSession, path: str) -> tuple[int, list[str], datetime | None]:
    """The last finished version: its number, folders, and how far it has read."""
    try:
        row = spark.read.schema(LOG_TYPE).parquet(f"{path}/log").orderBy(F.desc("version")).first()
    except AnalysisException:
        row = None
    return (row["version"], row["folders"], row["landed_until"]) if row else (0, [], None)


def _finish(spark: SparkSession, path: str, version: int, folders: list[str], until: datetime) -> None:
    """Make a version the current one."""
    spark.createDataFrame([(version, folders, until)], LOG_TYPE).coalesce(1).write.mode("append").parquet(f"{path}/log")


def _stored(spark: SparkSession, path: str, folders: list[str], part: str, schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/runs/{folder}/{part}" for folder in folders])


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*KEYS).agg(F.sum("lines").alias("lines"), *[
        F.sum(c).cast("decimal(38,4)").alias(c) for c in ("units", "revenue")])


def _merged_bits(seen: DataFrame) -> DataFrame:
    return seen.groupBy("file_name", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def add_lines(spark: SparkSession, raw: DataFrame, path: str, merge_after: int = 8) -> None:
    """One run: add the lines of an export that the stored summary lacks.

    ``raw`` may hold lines that were counted before, or the same line several
    times. It should hold all lines that landed since the last run; those that
    landed long before are left out unread (see :func:`new_lines`).
    """
    version, folders, until = _latest(spark, path)
    landed = raw.agg(F.max(F.col("landed_at").cast("timestamp_ntz"))).first()[0]
    if landed is None:
        return
    run = uuid.uuid4().hex
    bit, bucket = F.bitmap_bit_position("line_no"), F.bitmap_bucket_number("line_no")
    lines = raw.dropDuplicates(["file_name", "line_no"]).withColumns({"_bucket": bucket, "_bit": bit})
    seen = _merged_bits(_stored(spark, path, folders, "seen", SEEN_TYPE)).withColumnsRenamed({"file_name": "_file", "bucket": "_of"})
    held = F.conv(F.hex(F.expr("substring(bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    counted = F.expr("_held >> cast(_bit % 8 as int) & 1") == 1
    fresh = (lines.join(seen, (F.col("file_name") == F.col("_file")) & (F.col("_bucket") == F.col("_of")), "left")
             .withColumn("_held", held).where(~F.coalesce(counted, F.lit(False))).select(*raw.columns))
    sales = prepare_sales(fresh)
    named = (F.coalesce(c, F.lit("Unknown")).alias(c) for c in ("category", "region"))
    _added(sales.select(F.to_date("order_ts").alias("day"), *named, F.lit(1).cast("bigint").alias("lines"),
                        F.col("quantity").alias("units"), F.col("total").alias("revenue"))).write.parquet(f"{path}/runs/{run}/sums")
    raw.groupBy("file_name", bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits")).write.parquet(f"{path}/runs/{run}/seen")
    folders = [*folders, run]
    if len(folders) > merge_after:
        whole = uuid.uuid4().hex
        _added(_stored(spark, path, folders, "sums", SUMS_TYPE)).write.parquet(f"{path}/runs/{whole}/sums")
        _merged_bits(_stored(spark, path, folders, "seen", SEEN_TYPE)).write.parquet(f"{path}/runs/{whole}/seen")
        folders = [whole]
    _finish(spark, path, version + 1, folders, max(landed, until) if until else landed)


def new_lines(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """The lines that may be new since the last run. Those of its last second
    are read again, in case more landed in it; they aren't counted again."""
    until = _latest(spark, path)[2]
    return raw if until is None else raw.where(F.col("landed_at") >= F.lit(until).cast("timestamp_ntz"))


def sales_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary: lines, units and revenue by day, category and region."""
    sums = _added(_stored(spark, path, _latest(spark, path)[1], "sums", SUMS_TYPE))
    return sums.select(*KEYS, "lines", F.col("units").cast("double").alias("units"), money("revenue").alias("revenue"))


def incremental_sales_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the summary up to date, one run for each month of landing that is
    new, and return it. Without ``out_dir`` it starts anew in a folder of its own."""
    path = out_dir or f"{default_output(spark, 'sales_summary', tables_dir)}/{uuid.uuid4().hex}"
    raw = read_table(spark, tables_dir, "order_lines")
    month = F.trunc("landed_at", "month")
    months = [r[0] for r in new_lines(spark, raw, path).select(month.alias("month")).distinct().orderBy("month").collect()]
    for first in months:
        add_lines(spark, new_lines(spark, raw, path).where((F.col("landed_at") >= F.lit(first)) & (F.col("landed_at") < F.add_months(F.lit(first), 1))), path)
    return sales_summary(spark, path)
