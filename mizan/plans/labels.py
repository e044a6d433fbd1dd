"""One spelling per product, region and other label across all exports.

The exports write the same label in several ways: other case, spare spaces,
accents composed or not. Every report groups by exact text, so such a
product's sales are split. Here the spellings of one label meet under the
one that most rows use; the lines are written with it.
"""

from __future__ import annotations

import unicodedata
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mizan.plans.prepare import bind_roles
from mizan.session import default_output, saved
from mizan.sources.exports import EXPORT_TABLES, read_table

LABEL_ROLES = ("product", "category", "region", "order_status", "payment_method", "refund_reason", "traffic_source", "campaign")

# Unicode's White_Space characters.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


@F.pandas_udf(StringType())
def _composed(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


@F.pandas_udf(StringType())
def _caseless(values: pd.Series) -> pd.Series:
    # Lower case can leave a letter and its accent apart that compose only now.
    return values.map(lambda v: unicodedata.normalize("NFC", v.lower()), na_action="ignore")


def _label_headers(raw: DataFrame) -> dict[str, str]:
    mapping = bind_roles(raw)
    return {role: mapping.get(role) for role in LABEL_ROLES if role in mapping}


def _column(header: str) -> Column:
    return F.col("`" + header.replace("`", "``") + "`")


def label_values(raw: DataFrame) -> DataFrame:
    """Rows per role and exact value of one export; nulls are no values."""
    headers = _label_headers(raw)
    if not headers:
        return raw.sparkSession.createDataFrame([], "role string, value string, rows bigint")
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), _column(h).cast("string").alias("value")) for role, h in headers.items()])
    return raw.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("role", "value").agg(F.count(F.lit(1)).alias("rows"))


def unify_labels(values: DataFrame) -> DataFrame:
    """The ``label`` of every ``role`` and ``value``, given their ``rows``.

    A value's clean form is composed (NFC), trimmed, and has single spaces.
    Values whose clean forms differ in case only share the clean form with
    most rows, at a tie the first in binary order. Only distinct values reach
    this point, so Python sees no lines.
    """
    spaced = F.regexp_replace(_composed("value"), WHITE_SPACE, " ")
    clean = values.groupBy("role", "value").agg(F.sum("rows").alias("rows")).withColumn("clean", F.trim(spaced))
    forms = clean.groupBy("role", "clean").agg(F.sum("rows").alias("form_rows")).withColumn("group", _caseless("clean"))
    first = Window.partitionBy("role", "group").orderBy(F.desc("form_rows"), "clean")
    labels = forms.select("role", "clean", F.first("clean").over(first).alias("label"))
    return clean.join(labels, ["role", "clean"]).select("role", "value", "rows", "label")


def with_labels(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """An export with labels in place of values; ``<column>_original`` keeps each value.

    The list of labels is a written table of known size, so Spark sends it to
    the lines where it is small and splits frequent values where it isn't.
    """
    headers = _label_headers(raw)
    role_of = {header: role for role, header in headers.items()}
    out = raw
    for role, header in headers.items():
        own = labels.where(F.col("role") == role).select(F.col("value").alias(f"_value_{role}"), F.col("label").alias(f"_label_{role}"))
        out = out.join(own, _column(header).cast("string") == F.col(f"_value_{role}"), "left")
    return out.select(*[F.col(f"_label_{role_of[c]}").alias(c) if c in role_of else _column(c) for c in raw.columns],
                      *[_column(header).alias(f"{header}_original") for header in role_of])


def standardize_labels(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = EXPORT_TABLES,
                       out_dir: str | None = None) -> DataFrame:
    """Unify the labels of all exports, write each export with them, and return the list.

    Each run writes a new folder under ``out_dir``, with one table per export.
    """
    out = f"{out_dir or default_output(spark, 'standard_labels', tables_dir)}/{uuid.uuid4().hex}"
    exports = {t: read_table(spark, tables_dir, t) for t in tables}
    values = None
    for raw in exports.values():
        found = label_values(raw)
        values = found if values is None else values.unionByName(found)
    labels = saved(unify_labels(values))
    for name, raw in exports.items():
        with_labels(raw, labels).write.parquet(f"{out}/{name}")
    return labels
