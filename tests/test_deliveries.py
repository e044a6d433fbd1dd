"""The delivery audit against its SQL, its revenue law, and made-up repeats."""

import os

import pytest
from pyspark.sql import functions as F

from mizan.functions.parsing import is_order_date, measure
from mizan.plans import deliveries
from tests.helpers import duckdb_rows, rows_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_summary_and_written_lines(spark, data_root, scratch, dataset):
    tables = f"{data_root}/{dataset}"
    summary = deliveries.export_delivery_audit(spark, tables, out_dir=scratch).cache()
    assert rows_of(summary.collect()) == duckdb_rows(tables, deliveries.DELIVERY_AUDIT_SQL)

    # All revenue without the repeats' is the revenue of the lines kept.
    def revenue(lines):
        return lines.where(is_order_date("order_date")).agg(F.sum(measure("total_price"))).first()[0]
    raw = spark.read.parquet(f"{tables}/order_lines.parquet")
    kept = spark.read.parquet(f"{scratch}/{os.listdir(scratch)[0]}").where("status = 'kept'")
    repeated = summary.agg(F.sum("repeated_revenue")).first()[0]
    assert abs(float(revenue(raw)) - repeated - float(revenue(kept))) < 0.01 * summary.count()
    assert set(raw.columns) < set(kept.columns)


def test_repeats_by_file_and_content(spark):
    rows = [("o1", "2024-01-01", "5", "a", 1, 1), ("o1", "01/01/2024", "5", "b", 1, 2), ("o1", "2024-01-01", "5", "a", 2, 1),
            ("o1", "2024-01-01", "5", "a", 1, 1), ("o1", "2024-01-01", None, "c", 1, 3), ("o1", "soon", None, "d", 1, 4),
            (None, "2024-01-01", "5", "b", 2, 2), (None, "2024-01-01", "5", "c", 2, 3), ("o2", "soon", "$1,000.50", "c", 3, 3),
            # Lines of one file that landed before and after the same line of another file.
            ("o3", "2024-01-01", "7", "x", 1, 5), ("o3", "2024-01-01", "7", "y", 1, 6), ("o3", "2024-01-01", "7", "x", 2, 7)]
    lines = spark.createDataFrame(rows, "order_id string, order_date string, total_price string, file_name string, line_no long, landed_at int")
    found = sorted((r.file_name, r.line_no, r.status) for r in deliveries.classify_lines(lines).collect())
    assert found == [("a", 1, "copy"), ("a", 1, "kept"), ("a", 2, "kept"), ("b", 1, "reexported"), ("b", 2, "kept"),
                     ("c", 1, "kept"), ("c", 2, "kept"), ("c", 3, "undated"), ("d", 1, "reexported"),
                     ("x", 1, "kept"), ("x", 2, "reexported"), ("y", 1, "reexported")]
    assert deliveries.delivery_summary(deliveries.classify_lines(lines.where("false"))).count() == 0
