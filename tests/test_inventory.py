"""Velocity, momentum and stock cover on hand-worked lines."""

import datetime as dt

from mizan.operators import inventory as I
from tests.helpers import sales_frame

ROWS = [(1, 1, "p1", 10, 50), (4, 31, "p1", 20, 6), (2, 11, "p2", 12, 9), (5, 21, "p2", 3, None),
        (3, 15, "p3", 3, 30)]


def _sales(spark, stock=True):
    cols = ["row_seq", "order_ts", "product", "quantity"] + (["stock"] if stock else [])
    rows = [(s, dt.datetime(2024, 1, d), p, q) + ((st,) if stock else ()) for s, d, p, q, st in ROWS]
    return sales_frame(spark, cols, rows)


def test_velocity_momentum_cover(spark):
    sales = _sales(spark)
    assert {r.product: (r.velocity, r.span_days) for r in I.product_velocity(sales).collect()} == {
        "p1": (1.0, 30), "p2": (0.5, 30), "p3": (0.1, 30)}
    assert {r.product: r.momentum_pct for r in I.demand_momentum(sales).collect()} == {
        "p1": 100.0, "p2": -75.0, "p3": 0.0}
    assert {r.product: (r.stock_on_hand, r.days_of_cover) for r in I.stock_cover(sales).collect()} == {
        "p1": (6.0, 6.0), "p2": (9.0, 18.0), "p3": (30.0, 300.0)}
    assert [(r.product, r.risk) for r in I.stockout_risk(sales).collect()] == [("p1", "critical"), ("p2", "medium")]


def test_restock_without_stock(spark):
    assert [r.product for r in I.restock_priority(_sales(spark, stock=False)).collect()] == ["p1"]


def test_movers(spark):
    fast = I.fast_movers(_sales(spark)).collect()
    assert [r.product for r in fast] == ["p1", "p2", "p3"] and all(r.is_fast_mover for r in fast)
    assert [r.product for r in I.slow_movers(_sales(spark)).collect()] == ["p3", "p2", "p1"]
