"""Customer activity, RFM and churn risk on hand-worked orders."""

import pytest

from mizan.operators import customers, findings, kpis
from tests.helpers import sales_frame, ts

ORDERS = {
    "c1": [("2024-01-01", 100), ("2024-01-11", 100), ("2024-01-21", 100)],
    "c2": [("2024-03-01", 50), ("2024-03-31", 50)],
    "c3": [("2024-03-16", 20)],
    "c4": [("2024-03-01", 10)],
}


def _sales(spark, shift=None):
    shift = shift or {}
    rows = []
    for c, orders in ORDERS.items():
        for i, (day, amount) in enumerate(orders):
            stamp = shift.get((c, i), day + " 00:00:00")
            rows.append((f"{c}-{i}", ts(stamp), c, amount))
    return sales_frame(spark, ["order_id", "order_ts", "customer_id", "total"], rows)


def test_activity_and_repeat(spark):
    k = kpis.kpi_summary(_sales(spark)).first()
    assert (k.active_customers, k.inactive_customers, k.churn_rate, k.repeat_customer_rate) == (3, 1, 25.0, 50.0)


def test_rfm(spark):
    got = {r.customer_id: (r.recency, r.segment) for r in customers.rfm_customers(_sales(spark)).collect()}
    assert got == {"c1": (71, "at_risk"), "c2": (1, "loyal_high_value"), "c3": (16, "regular"),
                   "c4": (31, "regular")}


def test_churn_scores(spark):
    sales = _sales(spark)
    assert customers.median_purchase_gap(sales).first().median_gap_days == 10.0
    got = {r.customer_id: (r.recency_days, r.avg_gap_days, r.risk_score, r.risk_tier)
           for r in customers.churn_risk_scores(sales).collect()}
    assert got == {"c1": (70, 10.0, 100.0, "high"), "c2": (0, 30.0, 0.0, "low"),
                   "c3": (15, 10.0, 50.0, "medium"), "c4": (30, 10.0, 100.0, "high")}
    s = customers.churn_summary(customers.churn_risk_scores(sales)).first()
    assert (s.total_customers, s.high_risk, s.high_risk_pct, s.revenue_at_risk) == (4, 2, 50.0, 310.0)
    tiers = {r.risk_tier: r.customers for r in customers.churn_tier_distribution(
        customers.churn_risk_scores(sales)).collect()}
    assert tiers == {"high": 2, "medium": 1, "low": 1}
    top = [r.customer_id for r in customers.at_risk_customers(customers.churn_risk_scores(sales)).collect()]
    assert top == ["c1", "c4"]


def test_three_recency_definitions_differ_within_a_day(spark):
    sales = _sales(spark, {("c2", 1): "2024-03-31 01:00:00", ("c3", 0): "2024-03-16 23:00:00"})
    k = kpis.kpi_summary(sales).first()
    assert (k.active_customers, k.inactive_customers) == (2, 2)
    rfm = {r.customer_id: r.recency for r in customers.rfm_customers(sales).collect()}
    assert rfm["c3"] == 15
    churn = {r.customer_id: (r.recency_days, r.avg_gap_days, r.risk_score, r.risk_tier)
             for r in customers.churn_risk_scores(sales).collect()}
    assert churn == {"c1": (70, 10.0, 100.0, "high"), "c2": (0, 30.0, 0.0, "low"),
                     "c3": (15, 10.0, 50.0, "medium"), "c4": (30, 10.0, 100.0, "high")}


def test_empty_tier_is_zero_filled(spark):
    sales = _sales(spark).where("customer_id = 'c2'")
    tiers = {r.risk_tier: r.customers for r in customers.churn_tier_distribution(
        customers.churn_risk_scores(sales)).collect()}
    assert tiers == {"high": 0, "medium": 0, "low": 1}


def test_top_customer_name_is_first_line_in_file_order(spark):
    rows = [("o1", ts("2024-01-02 00:00:00"), "c1", "Late Name", 5, 2),
            ("o2", ts("2024-01-01 00:00:00"), "c1", None, 5, 1),
            ("o3", ts("2024-01-01 00:00:00"), "c2", "Other", 1, 3)]
    sales = sales_frame(spark, ["order_id", "order_ts", "customer_id", "customer_name", "total", "row_seq"], rows)
    got = {r.customer_id: r.customer_name for r in customers.top_customers(sales).collect()}
    assert got == {"c1": None, "c2": "Other"}


@pytest.mark.parametrize("repeat, churn, statuses", [
    (30.0, 40.0, ("warn", "good")), (30.1, 40.1, ("good", "warn")),
])
def test_health_badge_thresholds(spark, repeat, churn, statuses):
    from pyspark.sql import functions as F
    row = spark.range(1).select(F.lit(repeat).alias("repeat_customer_rate"), F.lit(churn).alias("churn_rate"))
    got = {r.metric: r.status for r in findings.health_badges(row).collect()}
    assert (got["repeat_customer_rate"], got["churn_rate"]) == statuses
