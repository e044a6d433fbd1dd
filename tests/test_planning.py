"""Demand forecasts and repurchase chances: held-out accuracy, and no look ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mizan.operators import demand, repurchase
from mizan.plans import planning, shop
from tests.helpers import sales_frame, ts


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_forecast_beats_the_flat_rate(spark, data_root, scratch, dataset):
    tables = f"{data_root}/{dataset}"
    plan = {r["product"]: r for r in planning.reorder_plan(spark, tables, scratch).collect()}
    stock = {r["product"]: r.stock_on_hand for r in shop.stock_cover(spark, tables).collect()}
    assert {p: r.stock_on_hand for p, r in plan.items()} == stock
    error = spark.read.parquet(f"{scratch}/forecast_error").first()
    assert abs(error.forecast / error.sold - 1) < 0.3 and error.error < 0.9 * error.flat_error
    for r in plan.values():
        assert r.test_forecast >= 0 and r.next_forecast >= 0
        assert r.to_order == (None if r.stock_on_hand is None else max(r.next_forecast - r.stock_on_hand, 0))
    orders = spark.read.parquet(f"{scratch}/order_list").collect()
    assert {r["product"]: r.to_order for r in orders} == {p: r.to_order for p, r in plan.items() if r.to_order}


def _without_latest(sales, days):
    """The lines up to ``days`` before the last one, and the last one."""
    last = sales.agg(F.max("order_ts")).first()[0]
    return sales.where((F.col("order_ts") < last - dt.timedelta(days=days)) | (F.col("order_ts") == last))


def test_later_lines_change_no_earlier_forecast(spark, data_root):
    sales = shop.sales_of(spark, f"{data_root}/sf0.01").cache()
    cut = _without_latest(sales, 31)
    forecasts = [{r["product"]: r.test_forecast for r in demand.demand_forecast(demand.product_days(s)).collect()
                  if r.test_forecast} for s in (sales.where(F.to_date("order_ts") <= "2024-12-01").unionByName(cut.where("order_ts > '2024-12-02'")), sales)]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) > 100

    chances = []
    for s in (cut, sales.where(F.col("order_ts") <= sales.agg(F.max("order_ts")).first()[0])):
        visits = repurchase.customer_visits(s).where("age >= 31 OR age = 0").cache()
        rows = repurchase.score_repurchase(visits, repurchase.learn_repurchase(visits, 1), 1).collect()
        chances.append({r.customer_id: r.probability for r in rows})
    assert chances[0] == pytest.approx(chances[1], abs=1e-6)


def test_small_tables(spark):
    columns = ["order_ts", "customer_id", "product", "quantity", "total", "stock", "row_seq"]
    day = "2024-05-01 10:00:00"
    rows = [(ts(day), "a", "pen", 30, 5, 10, 1), (ts("2024-05-10 10:00:00"), None, None, 1, 5, None, 2),
            (ts(day), "b", "cup", -4, -5, None, 3), (ts(day), "b", "pen", 0, 0, 4, 4)]
    days = demand.product_days(sales_frame(spark, columns, rows))
    got = {r["product"]: r for r in demand.reorder_quantities(demand.demand_forecast(days)).collect()}
    # 26 units in ten days, all of them pens: 78 in thirty. Nothing was known thirty days before.
    assert (got["pen"].next_forecast, got["pen"].test_forecast, got["pen"].to_order) == (78, 0, 74)
    assert (got["cup"].next_forecast, got["cup"].stock_on_hand, got["cup"].to_order) == (0, None, None)

    visits = repurchase.customer_visits(sales_frame(spark, columns, rows))
    assert repurchase.learn_repurchase(visits, 1) is None
    assert {(r.customer_id, r.probability) for r in repurchase.score_repurchase(visits, None, 0).collect()} == {("a", 0.5), ("b", 0.5)}
    empty = sales_frame(spark, columns, [])
    assert demand.demand_forecast(demand.product_days(empty)).count() == 0
    assert repurchase.score_repurchase(repurchase.customer_visits(empty), None, 1).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_buyers_get_the_higher_chance(spark, data_root, scratch, dataset):
    rows = planning.repurchase_scores(spark, f"{data_root}/{dataset}", scratch).collect()
    ranked = sorted(rows, key=lambda r: r.probability)
    others = pairs = 0
    for r in ranked:
        pairs += others if r.bought else 0
        others += not r.bought
    bought = len(rows) - others
    assert pairs / (bought * others) > 0.63
    assert abs(sum(r.probability for r in rows) / len(rows) - bought / len(rows)) < 0.08
    following = spark.read.parquet(f"{scratch}/next_chances")
    assert following.where("probability BETWEEN 0 AND 1").count() == following.count() >= len(rows)
