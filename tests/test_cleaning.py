"""Dirty text input: dates that fail drop the line, bad measures count 0."""

import pytest

from mizan.operators import breakdowns, kpis
from mizan.plans.prepare import prepare_sales


@pytest.fixture()
def dirty(spark):
    # Made-up export rows with junk values.
    rows = [("o1", "2024-01-05", "A", "10.50"), ("o2", "soon", "A", "99"), ("o3", "2024-01-06", "A", "1,200"),
            ("o4", "2024-01-07", None, "5"), (None, "2024-01-08", "B", "-2")]
    return spark.createDataFrame(rows, "order_id string, order_date string, category string, total string")


def test_bad_dates_drop_and_bad_totals_are_zero(spark, dirty):
    sales = prepare_sales(dirty)
    assert sorted((r.order_id, float(r.total)) for r in sales.collect() if r.order_id) == [
        ("o1", 10.5), ("o3", 0.0), ("o4", 5.0)]
    k = kpis.kpi_summary(sales).first()
    assert (k.total_revenue, k.total_orders, k.avg_order_value) == (13.5, 3, 4.5)
    assert k.total_customers == 0


def test_category_breakdown_skips_null_category(spark, dirty):
    got = {r.category: (r.revenue, r.orders) for r in breakdowns.category_breakdown(prepare_sales(dirty)).collect()}
    assert got == {"A": (10.5, 2), "B": (-2.0, 0)}


@pytest.mark.parametrize("text, parsed", [
    ("2024-01-05 10:11:12", "2024-01-05 10:11:12"), ("2024-01-05", "2024-01-05 00:00:00"),
    ("01/05/2024", "2024-01-05 00:00:00"), ("2024-13-45", None), ("31/12/2024", None), ("2024-02-30", None),
    ("soon", None), ("", None), (None, None), (" 2024-01-05", None),
])
def test_order_date_formats(spark, text, parsed):
    from mizan.functions.parsing import order_timestamp
    df = spark.createDataFrame([(text,)], "d string")
    got = df.select(order_timestamp("d").alias("t")).first().t
    assert (None if got is None else str(got)) == parsed


@pytest.mark.parametrize("text, value", [
    ("2.0", 2.0), ("-3.5", -3.5), ("1,250.00", 0.0), ("$5", 0.0), ("5%", 0.0), ("two", 0.0), ("N/A", 0.0),
    ("", 0.0), (None, 0.0), ("1O", 0.0), ("+5", 0.0),
])
def test_measures(spark, text, value):
    from mizan.functions.parsing import measure
    df = spark.createDataFrame([(text,)], "m string")
    assert float(df.select(measure("m").alias("v")).first().v) == value


def test_dates_at_the_edges_of_the_formats(spark):
    from mizan.functions.parsing import order_timestamp
    # Made-up texts: a cast alone would take several of them.
    good = {"2024-02-29": "2024-02-29 00:00:00", "2024-02-29 23:59:59": "2024-02-29 23:59:59", "12/31/2023": "2023-12-31 00:00:00"}
    bad = ["2023-02-29", "2024-01-01 24:00:00", "2024-01-01 10:60:00", "2024-01-01\n", " 2024-01-01", "2024-1-1", "2024-01",
           "2024-01-01T10:00:00", "2024-01-01 10:00:00Z", "13/01/2023", "02/30/2023", "", None]
    frame = spark.createDataFrame([(x,) for x in [*good, *bad]], "text string")
    found = frame.select("text", order_timestamp("text").cast("string").alias("time")).collect()
    assert {r.text: r.time for r in found} == {**good, **dict.fromkeys(bad)}
