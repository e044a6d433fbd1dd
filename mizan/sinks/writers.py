"""Writers for report outputs.

Every writer replaces exactly what it owns: a section folder, one CSV
file's folder, or one run's partition of the history table (dynamic
partition overwrite), so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> int:
    """Write a section as Parquet and return its row count (read back from
    the written files, so the section is computed once)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def write_partitioned(df: DataFrame, path: str, by: str, values: int, mode: str = "overwrite") -> None:
    """Write ``df`` in one folder for each of at most ``values`` values of
    ``by``; folders of other values are untouched. A task keeps a file open
    for each value, so it never sorts its rows to write one after another."""
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers, None)
    conf.set(writers, values)
    try:
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    finally:
        conf.unset(writers) if before is None else conf.set(writers, before)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a small result as one UTF-8 CSV file with a header row."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def write_history(df: DataFrame, path: str, run_id: str) -> None:
    """Write ``df`` under ``run_id`` in a history table partitioned by run;
    other runs are untouched and a rerun replaces its own partition."""
    (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def write_note(spark: SparkSession, note: str, path: str) -> None:
    """Write why a section has no result, in place of any earlier result."""
    spark.createDataFrame([(note,)], "note string").write.mode("overwrite").parquet(path)


def json_rows(df: DataFrame) -> DataFrame:
    """Each row as one JSON text, so sections of any shape share a table."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("row_json"))
