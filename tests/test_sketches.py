"""Estimated customers of every span of months against exact counts."""

from mizan.operators import sketches
from mizan.plans import shop
from tests.helpers import sales_frame, ts


def exact(spark, sales):
    months = [r[0] for r in sales.selectExpr("date_format(order_ts, 'yyyy-MM') m").distinct().orderBy("m").collect()]
    seen = {m: set() for m in months}
    for r in sales.selectExpr("date_format(order_ts, 'yyyy-MM') m", "customer_id").distinct().collect():
        seen[r.m] |= {r.customer_id} - {None}
    return {(a, b): len(set().union(*(seen[m] for m in months if a <= m <= b))) for a in months for b in months if a <= b}


def test_every_span_is_close(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    found = {(r.first_month, r.last_month): r.customers_estimate
             for r in shop.active_customers_by_period(spark, tables, f"{scratch}/sketches").collect()}
    counts = exact(spark, shop.sales_of(spark, tables))
    assert found.keys() == counts.keys()
    assert all(abs(found[span] - n) <= 0.05 * n for span, n in counts.items())


def test_new_months_and_repeats_leave_the_others(spark, scratch):
    rows = [(ts("2024-01-05"), "a"), (ts("2024-01-06"), "b"), (ts("2024-03-01"), "a"), (ts("2024-04-01"), None)]
    path = f"{scratch}/sketches"
    sales = sales_frame(spark, ["order_ts", "customer_id"], rows)
    sketches.add_customer_sketches(sales.where("order_ts < '2024-02-01'"), path)
    first = sketches.active_customers_by_period(spark, path).collect()
    assert [tuple(r) for r in first] == [("2024-01", "2024-01", 2.0)]
    for _ in range(2):
        sketches.add_customer_sketches(sales, path)
    sketches.add_customer_sketches(sales_frame(spark, ["order_ts", "customer_id"], [(ts("2024-01-09"), "late")]), path)
    found = {tuple(r)[:2]: round(r[2]) for r in sketches.active_customers_by_period(spark, path).collect()}
    assert found == {("2024-01", "2024-01"): 3, ("2024-01", "2024-03"): 3, ("2024-01", "2024-04"): 3,
                     ("2024-03", "2024-03"): 1, ("2024-03", "2024-04"): 1, ("2024-04", "2024-04"): 0}
