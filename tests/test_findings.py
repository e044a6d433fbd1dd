"""Optional roles, return rate, alerts and findings."""

import datetime as dt

from mizan.operators import breakdowns, findings
from tests.helpers import sales_frame

COLS = ["order_ts", "order_status", "payment_method", "refund_reason", "traffic_source", "campaign", "total",
        "ad_spend"]
DAY = dt.datetime(2024, 1, 1)
ROWS = [(DAY, "Completed", "card", None, "ads", "x", 100, 20), (DAY, "CANCELLED", "card", "late", "ads", "x", 50, 20),
        (DAY, "مرتجع", None, None, "email", "y", 30, 0), (DAY, None, "cash", None, None, None, 10, 5)]


def test_optional_role_breakdowns(spark):
    sales = sales_frame(spark, COLS, ROWS)
    assert {r.status: r.orders for r in breakdowns.order_status_breakdown(sales).collect()}["Unknown"] == 1
    assert {r.payment_method: r.orders for r in breakdowns.payment_method_breakdown(sales).collect()}["Unknown"] == 1
    assert {r.source: r.revenue for r in breakdowns.traffic_source_performance(sales).collect()} == {
        "ads": 150.0, "email": 30.0}
    assert {r.campaign: r.roas for r in breakdowns.campaign_roas(sales).collect()} == {"x": 3.75, "y": None}


def test_return_rate_by_status_then_reason(spark):
    sales = sales_frame(spark, COLS, ROWS)
    assert tuple(findings.return_rate(sales).first()) == ("status", 50.0)
    assert tuple(findings.return_rate(sales.drop("order_status")).first()) == ("refund_reason", 25.0)


def _orders(spark, per_category):
    rows = []
    for i, (cat, region, amount) in enumerate(per_category):
        rows.append((f"o{i}", dt.datetime(2024, 1 + i % 3, 1 + i), f"c{i % 2}", f"p{i}", cat, region, amount, 1))
    return sales_frame(spark, ["order_id", "order_ts", "customer_id", "product", "category", "region", "total",
                               "quantity"], rows)


def test_dimension_extremes_flags(spark):
    sales = _orders(spark, [("A", "N", 301), ("B", "S", 100), ("A", "N", 0)])
    got = {r.dimension: (r.best, r.worst, r.flagged) for r in findings.dimension_extremes(sales).collect()}
    assert got == {"category": ("A", "B", True), "region": ("N", "S", True)}
    sales = _orders(spark, [("A", "N", 300), ("B", "S", 100)])
    got = {r.dimension: r.flagged for r in findings.dimension_extremes(sales).collect()}
    assert got == {"category": False, "region": True}


def test_alert_feed_all_clear(spark):
    rows = [("o1", DAY, "c1", 10), ("o2", DAY, "c2", 10)]
    sales = sales_frame(spark, ["order_id", "order_ts", "customer_id", "total"], rows)
    assert [tuple(r) for r in findings.alert_feed(sales).collect()] == [("ok", "ok", None)]


def _churn_sales(spark, inactive, active):
    late = dt.datetime(2024, 3, 1)
    rows = [(f"i{k}", DAY, f"i{k}", 10) for k in range(inactive)]
    rows += [(f"a{k}", late, f"a{k}", 10) for k in range(active)]
    return sales_frame(spark, ["order_id", "order_ts", "customer_id", "total"], rows)


def test_alert_feed_churn_levels(spark):
    assert [tuple(r) for r in findings.alert_feed(_churn_sales(spark, 1, 1)).collect()] == [
        ("churn", "critical", 50.0)]
    assert [tuple(r) for r in findings.alert_feed(_churn_sales(spark, 2, 3)).collect()] == [
        ("churn", "warning", 40.0)]
    assert [tuple(r) for r in findings.alert_feed(_churn_sales(spark, 1, 2)).collect()] == [("ok", "ok", None)]


def test_concentration_and_growth(spark):
    sales = _orders(spark, [("A", "N", 50), ("B", "S", 30), ("A", "N", 20), ("B", "S", 100)])
    c = findings.revenue_concentration(sales).first()
    assert (c.top_product, c.top_revenue, c.top3_revenue, c.top3_pct) == ("p3", 100.0, 180.0, 90.0)
    g = findings.latest_month_growth(sales).collect()
    assert [(r.month, r.revenue, r.previous, r.change_pct, r.direction) for r in g] == [
        ("2024-03", 20.0, 30.0, 33.3, "down")]


def test_insights_have_three_sections(spark):
    sales = _orders(spark, [("A", "N", 50), ("B", "S", 30), ("A", "N", 20), ("B", "S", 100)])
    rows = findings.sales_insights(sales).collect()
    assert {r.section for r in rows} == {"insights", "problems", "actions"}
    assert {r.code for r in rows if r.section == "actions"} >= {"win_back", "cross_sell"}


def test_share_of_segments_and_tiers(spark):
    from tests.test_customers import _sales as customer_sales
    from mizan.operators import customers
    sales = customer_sales(spark)
    tiers = customers.churn_tier_distribution(customers.churn_risk_scores(sales))
    got = {r.risk_tier: r.share_pct for r in breakdowns.share_of(tiers, "risk_tier", "customers").collect()}
    assert got == {"high": 50.0, "medium": 25.0, "low": 25.0}
    segments = customers.rfm_segment_counts(sales)
    got = {r.segment: r.share_pct for r in breakdowns.share_of(segments, "segment", "customers").collect()}
    assert got == {"at_risk": 25.0, "loyal_high_value": 25.0, "regular": 50.0}


def test_rules_without_their_columns_are_left_out(spark):
    sales = _orders(spark, [("A", "N", 50), ("B", "S", 30), ("A", "N", 20), ("B", "S", 100)])

    def codes(*missing):
        return {r.code for r in findings.sales_insights(sales.drop(*missing)).collect()}
    everything = codes()
    assert {"small_baskets", "revenue_per_customer", "repeat_rate_strong", "win_back", "cross_sell"} <= everything
    assert everything - codes("quantity") == {"small_baskets", "cross_sell"}
    assert {"revenue_per_customer", "repeat_rate_strong", "win_back"} <= everything - codes("customer_id")
    assert codes("customer_id", "order_id", "quantity", "product", "category", "region", "order_ts") == {"none"}
    assert findings.dimension_extremes(sales.drop("category", "region")).count() == 0


def test_composite_reports_read_the_lines_once(spark, scratch):
    path = f"{scratch}/sales"
    _orders(spark, [("A", "N", 50), ("B", "S", 30), ("A", "N", 20)]).write.parquet(path)
    lines = spark.read.parquet(path)
    for report in (findings.alert_feed(lines), findings.sales_insights(lines)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert path not in plan and report.count() > 0
        assert not any(path in file for file in report.inputFiles())


def test_drop_and_returns_alerts(spark):
    # Steady made-up days, then one almost without sales; a fifth of the lines is returned.
    rows = [(f"o{i}", DAY + dt.timedelta(days=i), f"c{i % 3}", 100 + i % 3 if i != 20 else 1, "Returned" if i % 5 == 0 else None)
            for i in range(25)]
    sales = sales_frame(spark, ["order_id", "order_ts", "customer_id", "total", "order_status"], rows)
    found = {r.code: (r.level, r.value) for r in findings.alert_feed(sales).collect()}
    assert found.keys() == {"revenue_drop", "returns"}
    assert found["revenue_drop"][0] == "critical" and found["revenue_drop"][1] < -3.5 and found["returns"] == ("warning", 20.0)
