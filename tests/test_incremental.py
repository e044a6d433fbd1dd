"""The incremental summary against one pass over everything."""

import pytest
from pyspark.sql import functions as F

from mizan.plans import incremental, shop_sql
from tests.helpers import duckdb_rows, rows_of


@pytest.mark.parametrize("dataset", ["odd"])
def test_monthly_runs_equal_one_pass(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    expected = duckdb_rows(tables, shop_sql._with(incremental.SUMMARY_SQL))
    assert rows_of(incremental.incremental_sales_summary(spark, tables).collect()) == expected


def stop(*_):
    raise RuntimeError("the run stops here")


def test_repeated_files_stops_and_merges(spark, data_root, scratch, monkeypatch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/order_lines.parquet").cache()
    whole, path = f"{scratch}/whole", f"{scratch}/parts"
    incremental.add_lines(spark, raw, whole)
    expected = rows_of(incremental.sales_summary(spark, whole).collect())
    parts = [raw.where(F.pmod(F.xxhash64("file_name", "line_no"), F.lit(3)) == i) for i in range(3)]
    for i, part in enumerate(parts):
        if i == 1:
            # A run that stops before its version is written leaves the summary as it was.
            before = rows_of(incremental.sales_summary(spark, path).collect())
            with monkeypatch.context() as patch, pytest.raises(RuntimeError):
                patch.setattr(incremental, "_finish", stop)
                incremental.add_lines(spark, part, path)
            assert rows_of(incremental.sales_summary(spark, path).collect()) == before
        # Every run gets one delivered part again.
        incremental.add_lines(spark, part.union(parts[0]), path, merge_after=1)
    assert rows_of(incremental.sales_summary(spark, path).collect()) == expected
    version, folders, until = incremental._latest(spark, path)
    assert (version, len(folders)) == (3, 1) and until is not None
    incremental.add_lines(spark, raw, path)
    incremental.add_lines(spark, raw.where("false"), path)
    assert rows_of(incremental.sales_summary(spark, path).collect()) == expected
    assert incremental.sales_summary(spark, f"{scratch}/none").count() == 0
    # A cached table would stand in for later reads of the same file.
    raw.unpersist()
