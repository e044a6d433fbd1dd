"""Reasons for anomalies, and the reports of all channels in one table."""

import pytest

from mizan.operators import timeseries
from mizan.plans import reports, shop


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_causes_add_up_to_the_day(spark, data_root, dataset):
    sales = shop.sales_of(spark, f"{data_root}/{dataset}").cache()
    days = {r.day: r for r in timeseries.revenue_anomalies(sales).collect()}
    rows = timeseries.anomaly_causes(sales).collect()
    assert {(r.day, r.dimension) for r in rows} == {(d, c) for d in days for c in timeseries.CAUSES}
    assert len({(r.day, r.dimension, r.item) for r in rows}) == len(rows)
    for day, whole in days.items():
        for dimension in timeseries.CAUSES:
            mine = [r for r in rows if (r.day, r.dimension) == (day, dimension)]
            assert abs(sum(r.value for r in mine) - whole.value) < 0.006
            assert abs(sum(r.expected for r in mine) - whole.expected) < 0.006
    assert timeseries.anomaly_causes(sales.limit(3)).count() == 0


def test_channel_reports_equal_the_single_reports(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    rows = reports.channel_reports(spark, tables, scratch).collect()
    found = {}
    for r in rows:
        found.setdefault((r.table_name, r.section), {})[r.item] = r.amount
    assert {name for name, _ in found} == {"order_lines", "shop_export", "arabic_lines"}
    assert sum(map(len, found.values())) == len(rows)
    main = {section: items for (name, section), items in found.items() if name == "order_lines"}
    assert main["monthly_revenue"] == {r.month: r.revenue for r in shop.monthly_revenue(spark, tables).collect()}
    assert main["association_rules"] == {f"{r.product_a} + {r.product_b}": r.lift for r in shop.association_rules(spark, tables).collect()}
    assert main["revenue_anomalies"] == {str(r.day): r.value for r in shop.revenue_anomalies(spark, tables).collect()}
    kpi = shop.kpi_row(spark, tables).first()
    assert main["kpis"] == {c: float(kpi[c]) for c in reports.KPI_ORDER}
