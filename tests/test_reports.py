"""Report jobs: sections, CSV export and run history."""

import csv
import glob

from mizan.plans import reports


def test_report_tables_and_kpi_csv(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    sections = {r.section: (r.available, r.rows) for r in
                reports.export_report_tables(spark, tables, scratch + "/t").collect()}
    assert list(sections) == ["kpis", "monthly_revenue", "top_products", "category_breakdown",
                              "regional_performance", "top_customers", "campaign_roas", "forecast",
                              "association_rules", "at_risk_customers", "fast_movers", "revenue_anomalies"]
    assert sections["kpis"] == (True, 1) and sections["forecast"] == (True, 90)
    rows = {r.metric: r.value for r in reports.export_kpi_csv(spark, tables, scratch + "/c").collect()}
    with open(glob.glob(f"{scratch}/c/kpis.csv/*.csv")[0], encoding="utf-8") as fh:
        written = list(csv.reader(fh))
    assert written[0] == ["metric", "value"] and len(written) == 12
    assert written[1][0] == "period" and " → " in written[1][1]
    assert dict(written[1:]) == rows


def test_run_history_is_replaced_per_run(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    out = scratch + "/h"
    first = {(r.section, r.rows) for r in reports.run_snapshot(spark, tables, "r1", out).collect()}
    reports.run_snapshot(spark, tables, "r1", out).collect()
    reports.run_snapshot(spark, tables, "r2", out).collect()
    history = spark.read.parquet(f"{out}/runs")
    assert {r.run_id: r["count"] for r in history.groupBy("run_id").count().collect()} == {"r1": 6, "r2": 6}
    assert len(first) == 6


def test_invalid_table_is_rejected(spark, scratch):
    import pytest
    bad = spark.createDataFrame([("x", "y")], "foo string, bar string")
    with pytest.raises(reports.InvalidInputError):
        reports.validate(bad)


def test_a_section_that_is_no_longer_available_leaves_a_note(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/order_lines.parquet")
    lines.write.parquet(f"{scratch}/full/order_lines.parquet")
    lines.drop("product_name").write.parquet(f"{scratch}/less/order_lines.parquet")
    out = f"{scratch}/out"
    assert all(r.available for r in reports.advanced_sales_report(spark, f"{scratch}/full", out).collect())
    status = {r.section: (r.available, r.rows)
              for r in reports.advanced_sales_report(spark, f"{scratch}/less", out).collect()}
    assert status["basket"] == status["inventory"] == (False, 0) and status["forecast"] == (True, 90)
    notes = {r.section: r.note for r in spark.read.parquet(f"{out}/sections/status").collect()}
    assert notes["basket"] == "no column for product" and notes["forecast"] is None
    assert [r.note for r in spark.read.parquet(f"{out}/sections/basket").collect()] == ["no column for product"]


def test_each_analysis_is_a_run_of_its_own(spark, data_root, scratch):
    for _ in range(2):
        assert reports.analyze_sales_export(spark, f"{data_root}/sf0.001", out_dir=scratch).count() == 1
    assert spark.read.parquet(f"{scratch}/history").select("run_id").distinct().count() == 2
    rows = spark.read.parquet(f"{scratch}/history_rows")
    assert rows.where("section = 'top_products'").count() == 20
