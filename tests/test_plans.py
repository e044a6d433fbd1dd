"""Plan shape: no Cartesian products or Python evaluation in the hot path,
pushed-down scans, and results independent of partitioning."""

import pytest

from mizan.plans import deliveries, shop
from mizan.sources.exports import read_table
from tests.helpers import rows_of

HOT = ["kpi_row", "monthly_revenue", "top_products", "churn_risk_scores", "product_pair_counts",
       "forecast_daily", "revenue_anomalies", "fast_movers", "sales_insights", "alert_feed"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HOT)
def test_no_cartesian_or_python(spark, data_root, name):
    plan = _plan(getattr(shop, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(shop.monthly_revenue(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<order_date:string,total_price:string>" in scan


def test_partitioning_changes_nothing(spark, data_root):
    tables = f"{data_root}/sf0.01"
    before = rows_of(shop.churn_risk_scores(spark, tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of(shop.churn_risk_scores(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


@pytest.mark.parametrize("name", ["daily_revenue", "monthly_revenue", "product_pair_counts"])
def test_lines_are_read_once(spark, data_root, name):
    assert _plan(getattr(shop, name)(spark, f"{data_root}/sf0.001")).count("FileScan parquet") == 1


def test_delivered_lines_are_shuffled_once(spark, data_root):
    plan = _plan(deliveries.classify_lines(read_table(spark, f"{data_root}/sf0.001", "order_lines")))
    assert plan.count("Exchange") == 1


def test_association_rules_read_saved_baskets(spark, data_root):
    plan = _plan(shop.association_rules(spark, f"{data_root}/sf0.001"))
    assert "FileScan parquet" in plan and "order_lines" not in plan
