"""Conform all three sales exports into one canonical table.

Each export is bound to roles by its own headers (English, the second
channel's layout, Arabic), cleaned the same way, tagged with its channel and
unioned by name. The union is a narrow plan: no shuffle until an operator
groups it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.functions.numeric import money, ratio
from mizan.plans.prepare import bind_roles, clean, conform
from mizan.session import default_output
from mizan.sinks.writers import write_partitioned
from mizan.sources.exports import EXPORT_TABLES, read_table

CANONICAL_COLUMNS = ["channel", "file_name", "line_no", "order_id", "order_ts", "customer_id",
                     "customer_name", "product", "category", "quantity", "unit_price", "total",
                     "region", "order_status", "payment_method", "discount_amount", "refund_reason",
                     "traffic_source", "campaign", "ad_spend", "stock"]


def role_mappings(spark: SparkSession, tables_dir: str,
                  tables: tuple[str, ...] = EXPORT_TABLES) -> DataFrame:
    """One row per table and role: the header bound to it (null if none).

    Binding reads each table's schema only, so this runs no job over rows.
    """
    rows = []
    for t in tables:
        mapping = bind_roles(read_table(spark, tables_dir, t))
        rows += [(t, role, header) for role, header in mapping.as_rows()]
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")


def canonical_sales(spark: SparkSession, tables_dir: str,
                    tables: tuple[str, ...] = EXPORT_TABLES) -> DataFrame:
    """Every line whose date parses, from every export, in canonical columns."""
    parts = []
    for t in tables:
        raw = read_table(spark, tables_dir, t)
        mapping = bind_roles(raw)
        part = clean(conform(raw, mapping), mapping.derive_total).withColumn("channel", F.lit(t))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def multi_channel_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the canonical table partitioned by channel, with the role
    mapping used per table beside it, and return the canonical rows."""
    out_dir = (out_dir or default_output(spark, "multi_channel_sales", tables_dir)).rstrip("/")
    canon = canonical_sales(spark, tables_dir).select(*CANONICAL_COLUMNS)
    write_partitioned(canon, f"{out_dir}/sales", "channel", len(EXPORT_TABLES))
    role_mappings(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/role_mapping")
    # With the schema given, exports without any usable line give no rows instead of failing.
    return spark.read.schema(canon.schema).parquet(f"{out_dir}/sales").select(*CANONICAL_COLUMNS)


def channel_kpi_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct orders and customers and average order value per
    channel; each channel's guest id counts as one customer."""
    canon = canonical_sales(spark, tables_dir)
    per = canon.groupBy("channel").agg(
        F.round(F.sum("total"), 2).alias("rev"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"))
    return per.select("channel", money("rev").alias("total_revenue"), "total_orders", "total_customers",
                      ratio("rev", "total_orders", 2, default=F.lit(0.0)).alias("avg_order_value"))


def channel_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and distinct orders per sales channel and month, to compare
    the channels' trends on one canonical table."""
    canon = canonical_sales(spark, tables_dir)
    return canon.groupBy("channel", F.date_format("order_ts", "yyyy-MM").alias("month")).agg(
        money(F.sum("total")).alias("revenue"), F.count_distinct("order_id").alias("orders"))
