"""Trend, seasonality, forecasts and z-scores on hand-worked series."""

import datetime as dt

from pyspark.sql import functions as F

from mizan.operators import timeseries as T
from tests.helpers import sales_frame


def _daily(spark, values, start=dt.date(2024, 1, 1), days=None):
    days = days or list(range(len(values)))
    rows = [(dt.datetime.combine(start + dt.timedelta(days=d), dt.time()), v) for d, v in zip(days, values)]
    return sales_frame(spark, ["order_ts", "total"], rows)


def test_linear_series(spark):
    sales = _daily(spark, [100 + 10 * i for i in range(21)])
    t = T.revenue_trend(sales).first()
    assert round(t.slope, 9) == 10 and t.trend_pct == 5.0 and t.trend_direction == "up"
    assert round(t.resid_std, 6) == 0
    assert [r.factor for r in T.weekday_seasonality(sales).orderBy("weekday").collect()] == [1.0] * 7
    f = T.forecast_daily(sales).orderBy("date").collect()
    assert len(f) == 90 and f[0].date == dt.date(2024, 1, 22) and f[0].predicted == 310.0
    assert all(r.lower == r.predicted == r.upper for r in f)
    assert {r.horizon: r.revenue for r in T.forecast_horizons(sales).collect()} == {
        7: 2380.0, 30: 13650.0, 90: 67950.0}
    assert {r.granularity for r in T.forecast_revenue(sales).collect()} == {"daily"}


def test_short_history_gives_no_forecast(spark):
    sales = _daily(spark, [100 + 10 * i for i in range(20)])
    assert T.forecast_revenue(sales).count() == 0


def test_sparse_days_forecast_but_no_scores(spark):
    sales = _daily(spark, [100, 300], days=[0, 20])
    assert T.forecast_revenue(sales).count() == 90
    assert T.rolling_zscore(sales).count() == 0
    assert T.daily_revenue(sales).count() == 21


def test_monthly_forecast(spark):
    rows = [(dt.datetime(2024, m, 1), v) for m, v in zip(range(1, 5), [100, 200, 300, 400])]
    sales = sales_frame(spark, ["order_ts", "total"], rows)
    got = [(r.date, r.predicted) for r in T.forecast_monthly(sales).orderBy("date").collect()]
    assert got == [(dt.date(2024, 5, 1), 500.0), (dt.date(2024, 6, 1), 600.0), (dt.date(2024, 7, 1), 700.0)]
    # Four observed months always span at least 21 days, so the report
    # shows the daily forecast; the monthly one is used directly.
    assert {r.granularity for r in T.forecast_revenue(sales).collect()} == {"daily"}


def test_spike_needs_the_prior_baseline(spark):
    values = [90 if i % 2 == 0 else 110 for i in range(13)] + [500]
    sales = _daily(spark, values)
    last = T.rolling_zscore(sales).orderBy("day").collect()[-1]
    assert last.z_score == 2.26
    prior = T.rolling_zscore(sales, baseline="prior").orderBy("day").collect()[-1]
    assert (prior.expected, prior.z_score) == (98.57, 37.55)
    a = T.revenue_anomalies(sales).collect()
    assert [(r.day, r.direction, r.severity) for r in a] == [(dt.date(2024, 1, 14), "spike", "high")]
    assert T.revenue_anomalies(sales, baseline="inclusive").count() == 0


def test_regional_forecast_runs_per_region(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), r, 100 + i) for i in range(25) for r in ("N", "S")]
    rows += [(dt.datetime(2024, 1, 1), "W", 5)]
    sales = sales_frame(spark, ["order_ts", "region", "total"], rows)
    got = T.forecast_daily(sales, by=["region"], min_days=21)
    assert {r.region: r["count"] for r in got.groupBy("region").count().collect()} == {"N": 90, "S": 90}


def test_regional_anomalies_score_each_region_alone(spark):
    values = [90 if i % 2 == 0 else 110 for i in range(13)] + [500]
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), "N", v) for i, v in enumerate(values)]
    rows += [(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), "S", 1000 + i) for i in range(14)]
    sales = sales_frame(spark, ["order_ts", "region", "total"], rows)
    got = [(r.region, r.day, r.direction) for r in T.revenue_anomalies(sales, by=["region"]).collect()]
    assert got == [("N", dt.date(2024, 1, 14), "spike")]


def test_backtest_repeats_the_forecast_of_each_month_end(spark):
    # A made-up series with weekly ups and downs, sales on most days, and a growing trend.
    values = [(50 + i // 3) * (1 + i % 7) for i in range(150)]
    days = [i for i in range(150) if i % 11]
    sales = _daily(spark, [values[i] for i in days], start=dt.date(2024, 1, 4), days=days)
    found = {r.cutoff: r for r in T.forecast_backtest(sales).collect()}
    assert sorted(found) == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]
    for cutoff, row in found.items():
        past = sales.where(F.to_date("order_ts") <= F.lit(cutoff))
        steps = {r.date: r for r in T.forecast_steps(past, horizon=30).collect()}
        if max(steps) != cutoff + dt.timedelta(days=30):
            continue  # No sale on the cutoff itself: the shorter series ends before it.
        actual = {dt.date(2024, 1, 4) + dt.timedelta(days=i): values[i] if i % 11 else 0 for i in range(150)}
        assert abs(row.predicted - sum(s.predicted for s in steps.values())) < 0.006
        assert row.actual == sum(actual[d] for d in steps)
        assert row.days_in_band == sum(s.lower <= actual[d] <= s.upper for d, s in steps.items())
        assert row.error_pct == round((row.predicted - row.actual) / row.actual * 100, 1)


def test_later_lines_never_change_a_backtest(spark):
    early = _daily(spark, [100 + i % 5 for i in range(100)])
    more = early.unionByName(_daily(spark, [9999] * 40, start=dt.date(2024, 4, 10)))
    before, after = ({r.cutoff: r.predicted for r in T.forecast_backtest(s).collect()} for s in (early, more))
    assert before and before.items() <= after.items() and len(after) > len(before)
    assert T.forecast_backtest(early.where("false")).count() == 0
    assert T.forecast_backtest(early.limit(40)).count() == 0


def test_backtest_runs_per_group(spark):
    one = _daily(spark, [100 + i % 5 for i in range(70)]).withColumn("region", F.lit("N"))
    both = one.unionByName(_daily(spark, [9] * 20).withColumn("region", F.lit("S")))
    assert [(r.region, r.cutoff) for r in T.forecast_backtest(both, by=["region"]).collect()] == [("N", dt.date(2024, 1, 31))]
