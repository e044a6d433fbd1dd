"""Whole report jobs: validate, bind, clean once, compute sections, write.

The input export is read and cleaned once and kept with
``persist(MEMORY_AND_DISK)`` while the sections are computed and written;
a lost block is recomputed from the input, so losing an executor costs
time, not results. The job unpersists it before returning, and what it
returns reads the tables it wrote. Sections whose roles are missing or
whose history is too short are recorded as unavailable instead of failing
the job.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.functions.roles import RoleMapping
from mizan.operators import basket, breakdowns, customers, inventory, kpis, timeseries
from mizan.plans.prepare import MissingRoleError, bind_roles_by_content, clean, conform, has
from mizan.session import default_output
from mizan.sinks.writers import json_rows, write_csv, write_history, write_note, write_table
from mizan.sources.exports import EXPORT_TABLES, read_table

MAIN_EXPORT = "order_lines"
KPI_ORDER = ["total_revenue", "total_orders", "total_customers", "total_products", "avg_order_value",
             "avg_items_per_order", "repeat_customer_rate", "churn_rate", "active_customers",
             "inactive_customers"]
SECTION_SCHEMA = "section string, available boolean, rows bigint, note string"
# Independent sections are submitted as concurrent Spark jobs.
CONCURRENT_SECTIONS = 4


class InvalidInputError(ValueError):
    """The input cannot be analysed (empty, too few columns, no usable role)."""


def validate(raw: DataFrame) -> RoleMapping:
    """Bind the table's roles. Reject an empty table, one with under two
    columns, or one with neither a price role nor any of date, product,
    category or customer, by header or by content."""
    mapping = bind_roles_by_content(raw)
    if len(raw.columns) < 2:
        raise InvalidInputError("the table needs at least two columns")
    usable = any(r in mapping for r in ("total", "unit_price", "date", "product", "category",
                                        "customer_id", "customer_name"))
    if not usable:
        raise InvalidInputError("no amount, product, date, category or customer column found")
    if raw.limit(1).count() == 0:
        raise InvalidInputError("the table has no rows")
    return mapping


def _out(spark: SparkSession, out_dir: str | None, job: str, tables_dir: str) -> str:
    return (out_dir or default_output(spark, job, tables_dir)).rstrip("/")


# Canonical columns each report job reads; only these are cached.
DESCRIPTIVE_COLUMNS = ("order_ts", "order_id", "customer_id", "customer_name", "product", "category",
                       "quantity", "total", "region", "row_seq")
REPORT_COLUMNS = DESCRIPTIVE_COLUMNS + ("campaign", "ad_spend", "stock")
PREDICTIVE_COLUMNS = ("order_ts", "order_id", "customer_id", "product", "quantity", "total", "stock", "row_seq")
KPI_COLUMNS = ("order_ts", "order_id", "customer_id", "product", "quantity", "total")


@contextmanager
def cleaned_once(spark: SparkSession, tables_dir: str, columns: tuple[str, ...],
                 table: str = MAIN_EXPORT) -> Iterator[DataFrame]:
    """Validate, bind roles by header and clean the export, and keep the
    given canonical columns (those the export has) cached for the duration
    of the ``with`` block."""
    raw = read_table(spark, tables_dir, table)
    mapping = validate(raw)
    sales = clean(conform(raw, mapping), mapping.derive_total)
    sales = sales.select(*[c for c in columns if c in sales.columns]).persist(StorageLevel.MEMORY_AND_DISK)
    # Fill the cache once, before sections start reading it concurrently.
    sales.count()
    try:
        yield sales
    finally:
        sales.unpersist()


def default_run_id(tables_dir: str) -> str:
    return "run-" + hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def _concurrently(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark jobs from a few driver threads, so small
    sections share the cluster instead of queueing one after another."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_SECTIONS) as pool:
        return list(pool.map(lambda task: task(), tasks))


def _sections(spark: SparkSession, sales: DataFrame, out: str,
              plan: list[tuple[str, Callable[[DataFrame], DataFrame], Callable[[DataFrame], str | None]]]
              ) -> DataFrame:
    """Write each section, or a note of what it lacks, and a ``status``
    table of all notes; return (section, available, rows)."""
    def run(name: str, build: Callable[[DataFrame], DataFrame],
            lacks: Callable[[DataFrame], str | None]) -> tuple[str, bool, int, str | None]:
        try:
            note = lacks(sales)
            result = build(sales) if note is None else None
        except MissingRoleError as missing:
            note = str(missing)
        if note is not None:
            write_note(spark, note, f"{out}/{name}")
            return name, False, 0, note
        return name, True, int(write_table(result, f"{out}/{name}")), None

    rows = _concurrently([lambda p=p: run(*p) for p in plan])
    status = spark.createDataFrame(rows, SECTION_SCHEMA)
    status.write.mode("overwrite").parquet(f"{out}/status")
    return status.drop("note")


def _roles(*roles: str) -> Callable[[DataFrame], str | None]:
    def lacks(sales: DataFrame) -> str | None:
        missing = [r for r in roles if not has(sales, r)]
        return f"no column for {', '.join(missing)}" if missing else None

    return lacks


def _forecast_history(sales: DataFrame, min_days: int = 21, min_months: int = 4) -> str | None:
    if missing := _roles("date", "total")(sales):
        return missing
    row = sales.agg(F.datediff(F.to_date(F.max("order_ts")), F.to_date(F.min("order_ts"))).alias("span"),
                    F.count_distinct(F.trunc("order_ts", "month")).alias("months")).first()
    if row["span"] is not None and (row["span"] + 1 >= min_days or row["months"] >= min_months):
        return None
    return f"under {min_days} days and under {min_months} months of sales"


def _multi_item_order(sales: DataFrame) -> str | None:
    if missing := _roles("order_id", "product")(sales):
        return missing
    return None if basket.basket_summary(sales).first()["multi_item_orders"] > 0 else "no order with two products"


def _anomaly_history(sales: DataFrame, min_days: int = 14) -> str | None:
    if missing := _roles("date", "total")(sales):
        return missing
    days = sales.agg(F.count_distinct(F.to_date("order_ts"))).first()[0]
    return None if days >= min_days else f"under {min_days} days with sales"


def _has_stock_values(sales: DataFrame) -> bool:
    return has(sales, "stock") and sales.where(F.col("stock").isNotNull()).limit(1).count() > 0


def _inventory(sales: DataFrame) -> DataFrame:
    if _has_stock_values(sales):
        return inventory.stockout_risk(sales)
    return inventory.restock_priority(sales)


REPORT_SECTIONS: list[tuple[str, Callable[[DataFrame], DataFrame], Callable[[DataFrame], str | None]]] = [
    ("kpis", kpis.kpi_summary, _roles("total")),
    ("monthly_revenue", breakdowns.monthly_revenue, _roles("date", "total")),
    ("top_products", breakdowns.top_products, _roles("product", "total")),
    ("category_breakdown", breakdowns.category_breakdown, _roles("category", "total")),
    ("regional_performance", breakdowns.regional_performance, _roles("region", "total")),
    ("top_customers", customers.top_customers, _roles("customer_id", "total")),
    ("campaign_roas", breakdowns.campaign_roas, _roles("campaign", "total")),
    ("forecast", timeseries.forecast_revenue, _forecast_history),
    ("association_rules", basket.association_rules, _multi_item_order),
    ("at_risk_customers", lambda s: customers.at_risk_customers(customers.churn_risk_scores(s)),
     _roles("customer_id", "date")),
    ("fast_movers", inventory.fast_movers, _roles("product")),
    ("revenue_anomalies", timeseries.revenue_anomalies, _anomaly_history),
]


def export_report_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         table: str = MAIN_EXPORT) -> DataFrame:
    """Write every report section of the export as its own table."""
    out = _out(spark, out_dir, "report_tables", tables_dir)
    with cleaned_once(spark, tables_dir, REPORT_COLUMNS, table) as sales:
        return _sections(spark, sales, f"{out}/sections", REPORT_SECTIONS)


# What a section's rows are called and measured by, where sections of any shape share a table.
SECTION_ITEMS = {
    "monthly_revenue": ("month", "revenue"), "top_products": ("product_name", "revenue"), "category_breakdown": ("category", "revenue"),
    "regional_performance": ("region", "revenue"), "top_customers": ("customer_id", "total_spent"), "campaign_roas": ("campaign", "revenue"),
    "forecast": ("date", "predicted"), "association_rules": ("concat(product_a, ' + ', product_b)", "lift"),
    "at_risk_customers": ("customer_id", "total_spent"), "fast_movers": ("product", "revenue"), "revenue_anomalies": ("day", "value"),
}


def section_rows(section: str, rows: DataFrame) -> DataFrame:
    """A section as ``section``, ``item`` and ``amount``; the KPI row gives one row for each number."""
    if section == "kpis":
        pairs = ", ".join(f"'{c}', double({c})" for c in KPI_ORDER)
        rows = rows.selectExpr(f"stack({len(KPI_ORDER)}, {pairs}) as (item, amount)")
        item, amount = "item", "amount"
    else:
        item, amount = SECTION_ITEMS[section]
    return rows.selectExpr(f"'{section}' as section", f"string({item}) as item", f"double({amount}) as amount")


def channel_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    tables: tuple[str, ...] = EXPORT_TABLES) -> DataFrame:
    """The whole report of every sales export, side by side: ``table_name``,
    ``section``, ``item``, ``amount``.

    Each export is validated, bound by its own headers and cleaned once, and
    each of its sections written as a table (with a note where it lacks
    something) before the comparable rows are read back from them.
    """
    out = _out(spark, out_dir, "channel_reports", tables_dir)
    parts = [spark.createDataFrame([], "table_name string, section string, item string, amount double")]
    # Small exports fill the cores that a large one leaves idle between its sections.
    reports = _concurrently([lambda t=t: export_report_tables(spark, tables_dir, f"{out}/{t}", t) for t in tables])
    for table, status in zip(tables, reports):
        # One row per section, a fixed dozen.
        for row in status.where("available").collect():
            rows = spark.read.parquet(f"{out}/{table}/sections/{row['section']}")
            parts.append(section_rows(row["section"], rows).select(F.lit(table).alias("table_name"), "section", "item", "amount"))
    return reduce(DataFrame.unionByName, parts)


def advanced_sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast, basket rules, churn, anomalies and inventory from one
    cleaned read of the export, each written as a table."""
    out = _out(spark, out_dir, "advanced_report", tables_dir)
    plan = [
        ("forecast", timeseries.forecast_revenue, _forecast_history),
        ("basket", basket.association_rules, _multi_item_order),
        ("churn", lambda s: customers.at_risk_customers(customers.churn_risk_scores(s)),
         _roles("customer_id", "date")),
        ("anomalies", timeseries.revenue_anomalies, _anomaly_history),
        ("inventory", _inventory, _roles("product")),
    ]
    with cleaned_once(spark, tables_dir, PREDICTIVE_COLUMNS) as sales:
        return _sections(spark, sales, f"{out}/sections", plan)


DESCRIPTIVE_SECTIONS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("kpis", kpis.kpi_summary),
    ("monthly_revenue", breakdowns.monthly_revenue),
    ("top_products", breakdowns.top_products),
    ("category_breakdown", breakdowns.category_breakdown),
    ("regional_performance", breakdowns.regional_performance),
    ("top_customers", customers.top_customers),
]


def write_sections(sales: DataFrame, folder: str) -> dict[str, str]:
    """Write the descriptive sections as tables (a note where a column is
    missing); return the paths of those with results."""
    def run(name: str, build: Callable[[DataFrame], DataFrame]) -> tuple[str, str | None]:
        path = f"{folder}/{name}"
        try:
            df = build(sales)
        except MissingRoleError as missing:
            write_note(sales.sparkSession, str(missing), path)
            return name, None
        df.write.mode("overwrite").parquet(path)
        return name, path

    done = _concurrently([lambda p=p: run(*p) for p in DESCRIPTIVE_SECTIONS])
    return {name: path for name, path in done if path is not None}


def snapshot(spark: SparkSession, sections: dict[str, str], run_id: str, history: str) -> DataFrame:
    """Put the written sections under ``run_id`` into the history: their
    rows, as JSON, into ``<history>_rows`` and a row count per section into
    ``history``. Returns (run_id, section, rows). The sections are read back
    from their tables, not recomputed."""
    tables = {name: spark.read.parquet(path) for name, path in sections.items()}
    rows = reduce(DataFrame.unionByName, [json_rows(t).withColumn("section", F.lit(n)) for n, t in tables.items()])
    counts = reduce(DataFrame.unionByName, [t.agg(F.count(F.lit(1)).alias("rows")).withColumn("section", F.lit(n))
                                            for n, t in tables.items()])
    write_history(rows, f"{history}_rows", run_id)
    write_history(counts, history, run_id)
    return (spark.read.schema("rows bigint, section string, run_id string").parquet(history)
            .where(F.col("run_id") == run_id).select("run_id", "section", "rows"))


def run_snapshot(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Persist this run's descriptive results as history under ``run_id``;
    rerunning the same run replaces it and leaves other runs alone."""
    out = _out(spark, out_dir, "history", tables_dir)
    run_id = run_id or default_run_id(tables_dir)
    with cleaned_once(spark, tables_dir, DESCRIPTIVE_COLUMNS) as sales:
        sections = write_sections(sales, f"{out}/sections/{run_id}")
    return snapshot(spark, sections, run_id, f"{out}/runs")


def analyze_sales_export(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The whole descriptive job: validate, bind roles by header, clean
    once, write the KPI row and breakdown tables, append them to the run
    history, and return the headline KPI row. Without a ``run_id``, every
    call is a run of its own."""
    out = _out(spark, out_dir, "analyze", tables_dir)
    run_id = run_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    with cleaned_once(spark, tables_dir, DESCRIPTIVE_COLUMNS) as sales:
        sections = write_sections(sales, f"{out}/tables")
    snapshot(spark, sections, run_id, f"{out}/history")
    return spark.read.parquet(sections["kpis"])


def kpi_metric_rows(sales: DataFrame) -> DataFrame:
    """The KPI row as (metric, value) text rows, the period first."""
    k = kpis.kpi_summary(sales)
    period = F.concat_ws(" → ", F.date_format("start_date", "yyyy-MM-dd"), F.date_format("end_date", "yyyy-MM-dd"))
    rows = [F.struct(F.lit("period").alias("metric"), period.alias("value"))]
    types = dict(k.dtypes)

    def text(m: str):
        # Doubles here carry at most two places; print them without exponent.
        c = F.col(m).cast("decimal(38,2)") if types[m] == "double" else F.col(m)
        return c.cast("string")

    rows += [F.struct(F.lit(m).alias("metric"), text(m).alias("value")) for m in KPI_ORDER]
    return k.select(F.inline(F.array(*rows)))


def export_kpi_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the headline KPIs as one UTF-8 CSV file (metric,value) and
    return its rows."""
    out = _out(spark, out_dir, "kpi_csv", tables_dir)
    with cleaned_once(spark, tables_dir, KPI_COLUMNS) as sales:
        write_csv(kpi_metric_rows(sales), f"{out}/kpis.csv")
    return spark.read.option("header", True).csv(f"{out}/kpis.csv")

