"""Readers for the shop's export tables (Parquet, one table per export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mizan.session import ensure_utc

# The three sales exports: the English shop export, the second sales
# channel with its own headers, and the Arabic-language export.
EXPORT_TABLES = ("order_lines", "shop_export", "arabic_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; the session is pinned to UTC first."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
