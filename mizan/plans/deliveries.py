"""Audit of delivered export files: which lines came before, and what they distort.

A file that lands twice gives copies of its lines, and a line may be exported
again in a later file. Both would count twice in every report. The audit
marks them, writes every line once under what it is (usable lines, repeats,
and lines without a readable date), and sums up each file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizan.functions.numeric import money
from mizan.functions.parsing import is_order_date, is_plain_decimal, measure, plain_decimal
from mizan.plans.prepare import BOOKKEEPING, MissingRoleError, bind_roles
from mizan.session import default_output
from mizan.sinks.writers import write_partitioned
from mizan.sources.exports import read_table

STATUSES = KEPT, UNDATED, REEXPORTED, COPY = "kept", "undated", "reexported", "copy"

# The summary of ``order_lines`` in plain SQL (DuckDB dialect), independent of the code below.
DELIVERY_AUDIT_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, count(*) - 1 AS copies, any_value(landed_at) AS landed_at, any_value(order_id) AS order_id,
         any_value(order_date) AS order_date, any_value(total_price) AS total_price,
         any_value([customer_id, customer_name, product_name, category, quantity, unit_price, total_price, region, order_status,
                    payment_method, discount, refund_reason, traffic_source, campaign, ad_spend, stock]) AS content
  FROM order_lines GROUP BY file_name, line_no),
judged AS (
  SELECT *, order_id IS NOT NULL AND EXISTS (
             SELECT 1 FROM lines b WHERE b.order_id = a.order_id AND b.content IS NOT DISTINCT FROM a.content
                AND b.file_name <> a.file_name AND (b.landed_at, b.file_name) < (a.landed_at, a.file_name)) AS reexported,
         coalesce(CASE
           WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
           WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')
         END IS NOT NULL, false) AS dated,
         regexp_full_match(total_price, '-?[0-9]+(\.[0-9]+)?') AS plain,
         CASE WHEN plain THEN CAST(total_price AS DECIMAL(18,4)) ELSE 0 END AS total,
         regexp_replace(total_price, '[$,]', '', 'g') AS bare
  FROM lines a)
SELECT file_name, count(*) AS lines, CAST(sum(copies) AS BIGINT) AS copies, count(*) FILTER (reexported) AS reexported,
       count(*) FILTER (NOT dated) AS undated, count(*) FILTER (NOT plain) AS unread_totals,
       CAST(round(coalesce(sum(total * (copies + CAST(reexported AS INTEGER))) FILTER (dated), 0), 2) AS DOUBLE) AS repeated_revenue,
       CAST(round(coalesce(sum(TRY_CAST(bare AS DECIMAL(18,4))) FILTER (dated AND NOT reexported AND NOT plain
                               AND regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?')), 0), 2) AS DOUBLE) AS unread_revenue
FROM judged GROUP BY file_name
"""


def _roles(raw: DataFrame) -> list[Column]:
    """The order id, order date and line total of an export."""
    mapping = bind_roles(raw)
    missing = [role for role in ("order_id", "date", "total") if role not in mapping]
    if missing:
        raise MissingRoleError(f"input has no column for role(s): {', '.join(missing)}")
    return [F.col(f"`{mapping.get(role)}`") for role in ("order_id", "date", "total")]


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every delivered row with its ``status``.

    ``copy``: a further row of the same file and line number. ``reexported``: a
    line with an order id that an earlier file (by landing time, then name)
    holds too, equal in every column but the order date, whose format varies by
    file; nulls are equal. Equal lines within one file are separate purchases.
    ``undated``: any other line whose date can't be read. ``kept``: the rest.

    Equal lines meet by their whole content, so one shuffle finds copies and
    re-exports; lines without an order id meet only their own copies. Every
    window starts with the same columns, the content's hash first, which also
    makes sorting by content cheap.
    """
    order, date, _ = _roles(raw)
    header = bind_roles(raw).get("date")
    content = [F.col(f"`{c}`") for c in raw.columns if c not in BOOKKEEPING and c != header]
    own = F.when(order.isNull(), F.struct("file_name", "line_no"))
    delivery = F.struct("landed_at", "file_name")
    keys = ["_hash", *content, "_own"]
    same = Window.partitionBy(*keys)
    copy = F.row_number().over(Window.partitionBy(*keys, "file_name", "line_no").orderBy("landed_at")) > 1
    first = F.min(delivery).over(same)
    # The earliest line in any file but the first one's: lines of that file are repeats only if they come after it.
    rival = F.min(F.when(F.col("file_name") != F.col("_first.file_name"), delivery)).over(same)
    repeated = order.isNotNull() & F.coalesce(
        (F.col("file_name") != F.col("_first.file_name")) | (F.col("_rival") < delivery), F.lit(False))
    status = (F.when(F.col("_copy"), COPY).when(repeated, REEXPORTED).when(~F.coalesce(is_order_date(date), F.lit(False)), UNDATED)
              .otherwise(KEPT))
    keyed = raw.withColumn("_own", own).withColumn("_hash", F.xxhash64(*content, "_own"))
    return (keyed.withColumn("_first", first).withColumn("_rival", rival).withColumn("_copy", copy)
            .withColumn("status", status).drop("_hash", "_own", "_first", "_rival", "_copy"))


def delivery_summary(classified: DataFrame) -> DataFrame:
    """One row per file: its lines and repeats, dates and totals that can't be
    read, the revenue that repeats add, and the revenue that hides in totals
    written with a currency sign or thousands separators."""
    _, date, total = _roles(classified.drop("status"))
    status, dated = F.col("status"), F.coalesce(is_order_date(date), F.lit(False))
    line, unread = status != COPY, total.isNotNull() & ~is_plain_decimal(total)
    hidden = plain_decimal(F.regexp_replace(total, "[$,]", ""))
    zero = F.lit(0).cast("decimal(18,4)")
    return classified.groupBy("file_name").agg(
        F.count_if(line).alias("lines"), F.count_if(~line).alias("copies"), F.count_if(status == REEXPORTED).alias("reexported"),
        F.count_if(line & ~dated).alias("undated"), F.count_if(line & unread).alias("unread_totals"),
        money(F.sum(F.when(dated & status.isin(COPY, REEXPORTED), measure(total)).otherwise(zero))).alias("repeated_revenue"),
        money(F.sum(F.when((status == KEPT) & unread, F.coalesce(hidden, zero)).otherwise(zero))).alias("unread_revenue"))


def export_delivery_audit(spark: SparkSession, tables_dir: str, table: str = "order_lines", out_dir: str | None = None) -> DataFrame:
    """Classify an export's lines, write them, and return the summary by file.

    The lines go to a new folder of each run under ``out_dir``, one subfolder
    per status: ``status=kept`` is the export free of repeats, and
    ``status=undated`` holds the lines set aside. The summary reads
    a few columns of what was written, so lines are compared once.
    """
    out = f"{out_dir or default_output(spark, 'delivery_audit', f'{tables_dir}/{table}')}/{uuid.uuid4().hex}"
    write_partitioned(classify_lines(read_table(spark, tables_dir, table)), out, "status", len(STATUSES), mode="error")
    return delivery_summary(spark.read.parquet(out))
