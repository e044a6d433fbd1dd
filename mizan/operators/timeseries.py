"""Daily and monthly revenue series, trend, seasonality, forecasts and
anomaly scores.

Every function takes an optional group key ``by`` (for example
``["region"]``) and then runs independently per group; with no key the
whole table is one group. Series are calendar-sized (one row per day or
month of each group), so the windows and joins here are over small frames
no matter how many lines the table holds: the only pass over the lines is
the first daily aggregation, which Spark pre-aggregates per partition.

Least squares uses Spark's ``regr_slope`` and ``regr_intercept``; the
residual spread is the population standard deviation of y minus the fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizan.operators.common import non_null, scalar, top_k
from mizan.plans.prepare import require

GROUP = "_group"
BAND_Z = 1.96


def _keys(by: list[str] | None) -> list[str]:
    return list(by) if by else [GROUP]


def _grouped(sales: DataFrame, by: list[str] | None) -> DataFrame:
    if by:
        return non_null(sales, *by)
    return sales.withColumn(GROUP, F.lit(0))


def _finish(df: DataFrame, by: list[str] | None) -> DataFrame:
    return df if by else df.drop(GROUP)


def _attach(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``right`` (one row per group) to each row of
    ``left`` of the same group. With a single group, ``right`` is one row
    and comes in as a scalar subquery instead of a join on a constant."""
    if keys != [GROUP]:
        return left.join(right, keys)
    cols = [c for c in right.columns if c != GROUP]
    row = scalar(right.select(F.struct(*cols)))
    return left.select("*", *[row[c].alias(c) for c in cols]).where(row.isNotNull())


def daily_series(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue per day for every date from each group's first to last sale.

    Columns: keys, ``day``, ``y`` (DECIMAL sum, 0 on empty days), ``x``
    (0-based day index), ``n`` (filled days) and ``days_with_lines``.
    """
    require(sales, "date", "total")
    keys = _keys(by)
    daily = _grouped(sales, by).groupBy(*keys, F.to_date("order_ts").alias("day")).agg(
        F.sum("total").alias("y"))
    # Every sold day also stands for the empty days up to the next one, so the
    # lines are read once and nothing is joined.
    group = Window.partitionBy(*keys)
    known = daily.where("day IS NOT NULL").select(
        *keys, "y", F.col("day").alias("sold"), F.lead("day").over(group.orderBy("day")).alias("next"),
        F.min("day").over(group).alias("first_day"), F.max("day").over(group).alias("last_day"),
        F.count(F.lit(1)).over(group).alias("days_with_lines"))
    until = F.coalesce(F.date_sub("next", 1), F.col("sold"))
    filled = known.select("*", F.explode(F.sequence("sold", until)).alias("day"))
    return filled.select(
        *keys, "day",
        F.when(F.col("day") == F.col("sold"), F.coalesce("y", F.lit(0))).otherwise(F.lit(0))
        .cast("decimal(28,4)").alias("y"),
        F.datediff("day", "first_day").alias("x"),
        (F.datediff("last_day", "first_day") + 1).alias("n"), "days_with_lines")


def daily_revenue(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Filled daily revenue, rounded half up to 2 places."""
    s = daily_series(sales, by)
    return _finish(s.select(*_keys(by), "day", F.round("y", 2).cast("double").alias("revenue")), by)


def _fit_model(series: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares fit per group: slope, intercept, n, mean of y."""
    return series.groupBy(*keys).agg(
        F.regr_slope(F.col("y").cast("double"), F.col("x").cast("double")).alias("slope"),
        F.regr_intercept(F.col("y").cast("double"), F.col("x").cast("double")).alias("intercept"),
        F.max("n").alias("n"),
        F.max("day").alias("last_day"),
        F.avg(F.col("y").cast("double")).alias("mean_y"),
    )


def _weekday_factors() -> Column:
    """The mean ratios ``w0`` to ``w6`` (1 where a weekday has none), divided by their mean."""
    raw = F.array(*[F.coalesce(F.col(f"w{k}"), F.lit(1.0)) for k in range(7)])
    mean_f = F.aggregate(raw, F.lit(0.0), lambda acc, v: acc + v) / 7
    return F.when(mean_f > 0, F.transform(raw, lambda v: v / mean_f)).otherwise(raw)


def trend_model(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group: slope, intercept, resid_std, n, last_day, mean_y and the
    seven normalised (unrounded) weekday factors as ``factors[0..6]``,
    Monday first. Groups with fewer than two filled days are absent.
    """
    keys = _keys(by)
    series = daily_series(sales, by)
    fit = _fit_model(series, keys).where(F.col("n") >= 2)
    # The fit's columns ride along into the residual aggregate, so the
    # series and the fit are each computed once.
    joined = _attach(series, fit.drop("n"), keys)
    fitted = F.col("slope") * F.col("x") + F.col("intercept")
    y = F.col("y").cast("double")
    wd = F.weekday("day")
    per_weekday = [
        F.avg(F.when((wd == k) & (fitted > 0), y / fitted)).alias(f"w{k}") for k in range(7)
    ]
    carried = [F.first(c).alias(c) for c in ("slope", "intercept", "n", "last_day", "mean_y")]
    model = joined.groupBy(*keys).agg(*carried, F.stddev_pop(y - fitted).alias("resid_std"), *per_weekday)
    return model.select(*keys, "slope", "intercept", "n", "last_day", "mean_y", "resid_std",
                        _weekday_factors().alias("factors"))


def revenue_trend(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Slope, intercept and residual spread (unrounded), the slope as a
    percent of mean daily revenue (2 places) and its direction."""
    m = trend_model(sales, by)
    pct = F.when(F.col("mean_y") > 0, F.round(F.col("slope") / F.col("mean_y") * 100, 2)).otherwise(0.0)
    direction = (F.when(F.col("slope") > 0, "up").when(F.col("slope") < 0, "down").otherwise("flat"))
    return _finish(m.select(*_keys(by), "slope", "intercept", "resid_std",
                            pct.alias("trend_pct"), direction.alias("trend_direction")), by)


def weekday_seasonality(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Seven rows per group: weekday (Monday 0), factor (3 places) and the
    best and worst weekday by rounded factor, ties to the lower weekday."""
    m = trend_model(sales, by)
    rounded = F.transform("factors", lambda v: F.round(v, 3))
    m = m.select(*_keys(by), rounded.alias("r"))
    best = F.array_position("r", F.array_max("r")) - 1
    worst = F.array_position("r", F.array_min("r")) - 1
    rows = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda i: F.struct(
        i.cast("int").alias("weekday"), F.col("r")[i].alias("factor"),
        (i == best).alias("is_best"), (i == worst).alias("is_worst")))
    return _finish(m.select(*_keys(by), F.inline(rows)), by)


def forecast_steps(sales: DataFrame, by: list[str] | None = None, horizon: int = 90) -> DataFrame:
    """Unrounded daily forecast: keys, step, date, predicted, lower, upper.

    predicted = max(trend at x = n - 1 + step times the unrounded factor of
    the date's weekday, 0); the band is predicted -/+ 1.96 resid_std with
    the lower bound floored at 0.
    """
    m = trend_model(sales, by)
    steps = m.select(*_keys(by), "slope", "intercept", "resid_std", "n", "last_day", "factors",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    date = F.date_add("last_day", F.col("step"))
    x = (F.col("n") - 1 + F.col("step")).cast("double")
    trend = F.col("slope") * x + F.col("intercept")
    predicted = F.greatest(trend * F.element_at("factors", F.weekday(date) + 1), F.lit(0.0))
    band = F.lit(BAND_Z) * F.col("resid_std")
    return steps.select(
        *_keys(by), "step", "n", date.alias("date"), predicted.alias("predicted"),
        F.greatest(predicted - band, F.lit(0.0)).alias("lower"),
        (predicted + band).alias("upper"))


def _round_forecast(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, "date", *[F.round(c, 2).alias(c) for c in ("predicted", "lower", "upper")])


def forecast_daily(sales: DataFrame, by: list[str] | None = None, horizon: int = 90,
                   min_days: int = 2) -> DataFrame:
    """Daily forecast for ``horizon`` days, rounded to 2 places. Groups
    whose filled series has fewer than ``min_days`` days give no rows."""
    f = forecast_steps(sales, by, horizon).where(F.col("n") >= min_days)
    return _finish(_round_forecast(f, _keys(by)), by)


def forecast_horizons(sales: DataFrame, horizons: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Sum of the unrounded daily predictions over each horizon."""
    f = forecast_steps(sales, None, max(horizons))
    sums = f.agg(*[F.sum(F.when(F.col("step") <= h, F.col("predicted"))).alias(f"h{h}") for h in horizons])
    rows = F.array(*[F.struct(F.lit(h).alias("horizon"), F.round(F.col(f"h{h}"), 2).alias("revenue"))
                     for h in horizons])
    return sums.select(F.inline(rows))


def forecast_backtest(sales: DataFrame, by: list[str] | None = None, horizon: int = 30,
                      min_days: int = 21) -> DataFrame:
    """How good the daily forecast would have been at every past month end.

    A cutoff is a month's last day with at least ``min_days`` days of the
    filled series up to it and ``horizon`` after it. The model is fitted
    again for each cutoff from the days up to it alone, and its forecast for
    the next ``horizon`` days is compared with their revenue: the two sums,
    the error in percent of the actual sum, and the days inside the band.

    The lines are read once. Every day of the series then goes to the cutoffs
    that learn from it or are judged by it, one small group for each cutoff.
    """
    keys = _keys(by)
    series = daily_series(sales, by).select(*keys, "day", F.col("y").alias("exact"), F.col("y").cast("double").alias("y"),
                                            F.col("x").cast("double").alias("x"), "n")
    earliest = F.date_sub("day", horizon)
    latest = F.date_add("day", (F.col("n") - 1 - F.col("x") - horizon).cast("int"))
    months = F.sequence(F.trunc(earliest, "month"), F.trunc(latest, "month"), F.expr("interval 1 month"))
    rows = (series.where(latest >= F.trunc(earliest, "month")).withColumn("latest", latest)
            .withColumn("cutoff", F.explode(months)).withColumn("cutoff", F.last_day("cutoff"))
            .where((F.col("cutoff") >= F.date_sub("day", horizon)) & (F.col("cutoff") <= F.col("latest")))
            .where(F.datediff("cutoff", "day") + F.col("x") + 1 >= min_days))
    past = F.col("day") <= F.col("cutoff")
    group = Window.partitionBy(*keys, "cutoff")
    fit = [f(F.when(past, F.col("y")), F.when(past, F.col("x"))).over(group) for f in (F.regr_slope, F.regr_intercept)]
    fitted = rows.withColumn("fitted", fit[0] * F.col("x") + fit[1])
    ratio = F.when(past & (F.col("fitted") > 0), F.col("y") / F.col("fitted"))
    model = fitted.select("*", F.stddev_pop(F.when(past, F.col("y") - F.col("fitted"))).over(group).alias("resid_std"),
                          *[F.avg(F.when(F.weekday("day") == k, ratio)).over(group).alias(f"w{k}") for k in range(7)])
    predicted = F.greatest(F.col("fitted") * F.element_at(_weekday_factors(), F.weekday("day") + 1), F.lit(0.0))
    band = F.lit(BAND_Z) * F.col("resid_std")
    judged = model.where(~past).withColumn("predicted", predicted)
    inside = F.col("y").between(F.greatest(F.col("predicted") - band, F.lit(0.0)), F.col("predicted") + band)
    sums = judged.groupBy(*keys, "cutoff").agg(
        F.sum("predicted").alias("predicted"), F.sum("exact").alias("actual"), F.count_if(inside).alias("days_in_band"))
    actual = F.col("actual").cast("double")
    return _finish(sums.select(
        *keys, "cutoff", F.round("predicted", 2).alias("predicted"), F.round("actual", 2).cast("double").alias("actual"),
        F.when(actual > 0, F.round((F.col("predicted") - actual) / actual * 100, 1)).alias("error_pct"), "days_in_band"), by)


def revenue_history(sales: DataFrame, days: int = 60) -> DataFrame:
    """The latest ``days`` rows of the filled daily revenue."""
    return top_k(daily_revenue(sales), days, F.desc("day"))


def monthly_model(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trend over observed months: x is the month's position, so gaps
    collapse. Per group: slope, intercept, resid_std, m, last month, mean."""
    require(sales, "date", "total")
    keys = _keys(by)
    monthly = _grouped(sales, by).groupBy(*keys, F.trunc("order_ts", "month").alias("month")).agg(
        F.sum("total").cast("double").alias("y"))
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("month")) - 1
    series = monthly.withColumn("x", pos.cast("double"))
    fit = series.groupBy(*keys).agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("m"), F.max("month").alias("last_month"), F.avg("y").alias("mean_y"))
    resid = _attach(series, fit.select(*keys, "slope", "intercept"), keys).groupBy(*keys).agg(
        F.stddev_pop(F.col("y") - (F.col("slope") * F.col("x") + F.col("intercept"))).alias("resid_std"))
    return _attach(fit, resid, keys)


def forecast_monthly(sales: DataFrame, by: list[str] | None = None, months: int = 3,
                     min_months: int = 4) -> DataFrame:
    """Forecast for the ``months`` calendar months after the last observed
    one, from the monthly trend alone (no seasonality)."""
    keys = _keys(by)
    m = monthly_model(sales, by).where(F.col("m") >= min_months)
    steps = m.select(*keys, "slope", "intercept", "resid_std", "m", "last_month", "mean_y",
                     F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
    predicted = F.greatest(F.col("slope") * (F.col("m") - 1 + F.col("k")) + F.col("intercept"), F.lit(0.0))
    band = F.lit(BAND_Z) * F.col("resid_std")
    pct = F.when(F.col("mean_y") > 0, F.round(F.col("slope") / F.col("mean_y") * 100, 2)).otherwise(0.0)
    direction = F.when(F.col("slope") > 0, "up").when(F.col("slope") < 0, "down").otherwise("flat")
    out = steps.select(
        *keys, F.add_months("last_month", F.col("k")).alias("date"),
        F.round(predicted, 2).alias("predicted"),
        F.round(F.greatest(predicted - band, F.lit(0.0)), 2).alias("lower"),
        F.round(predicted + band, 2).alias("upper"),
        pct.alias("trend_pct"), direction.alias("trend_direction"))
    return _finish(out, by)


def forecast_revenue(sales: DataFrame, min_days: int = 21, min_months: int = 4) -> DataFrame:
    """The forecast a report shows: daily when the filled daily series has
    at least ``min_days`` days, else monthly with ``min_months`` observed
    months, else no rows."""
    daily = forecast_steps(sales).where(F.col("n") >= min_days)
    daily = daily.select(F.lit("daily").alias("granularity"), "date",
                         *[F.round(c, 2).alias(c) for c in ("predicted", "lower", "upper")])
    # Observed months span at least the whole months between the first and the
    # last: if those are enough days, the monthly forecast can never be needed.
    if min_days <= 28 * (min_months - 2) + 2:
        return daily
    span = daily_series(sales).agg(F.max("n")).scalar()
    monthly = forecast_monthly(sales, min_months=min_months).where(
        F.coalesce(span, F.lit(0)) < min_days)
    monthly = monthly.select(F.lit("monthly").alias("granularity"), "date", "predicted", "lower", "upper")
    return daily.unionByName(monthly)


def _scored(sales: DataFrame, frame: tuple[int, int], by: list[str] | None,
            min_days_with_lines: int, min_window: int) -> DataFrame:
    keys = _keys(by)
    series = daily_series(sales, by).where(F.col("days_with_lines") >= min_days_with_lines)
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(*frame)
    y = F.col("y").cast("double")
    scored = series.select(*keys, "day", y.alias("value"),
                           F.avg(y).over(w).alias("mean"), F.stddev_samp(y).over(w).alias("sd"),
                           F.count(y).over(w).alias("cnt"))
    enough = F.col("cnt") >= min_window
    z = F.when(enough & (F.col("sd") > 0), (F.col("value") - F.col("mean")) / F.col("sd"))
    return scored.select(*keys, "day", "value", F.when(enough, F.col("mean")).alias("expected"),
                         z.alias("z"))


def rolling_zscore(sales: DataFrame, by: list[str] | None = None, baseline: str = "inclusive",
                   min_days_with_lines: int = 14, min_window: int = 3) -> DataFrame:
    """Each day's revenue against a trailing 7-row window: ``inclusive``
    (this day and the 6 before) or ``prior`` (the 7 days before). Needs
    ``min_days_with_lines`` days that have lines, counted before filling."""
    frame = (-6, 0) if baseline == "inclusive" else (-7, -1)
    s = _scored(sales, frame, by, min_days_with_lines, min_window)
    return _finish(s.select(*_keys(by), "day", F.round("value", 2).alias("value"),
                            F.round("expected", 2).alias("expected"),
                            F.round("z", 2).alias("z_score")), by)


def revenue_anomalies(sales: DataFrame, threshold: float = 2.5, high: float = 3.5, k: int = 15,
                      baseline: str = "prior", by: list[str] | None = None) -> DataFrame:
    """Days whose |z| against the baseline window reaches ``threshold``:
    severity high from ``high``, spike or drop by sign; the ``k`` largest
    rounded |z| (per group when ``by`` is given), ties to the earlier day."""
    frame = (-6, 0) if baseline == "inclusive" else (-7, -1)
    keys = _keys(by)
    s = _scored(sales, frame, by, 14, 3).where(F.abs("z") >= threshold)
    out = s.select(
        *keys, "day", F.round("value", 2).alias("value"), F.round("expected", 2).alias("expected"),
        F.round("z", 2).alias("z_score"),
        F.when(F.col("z") > 0, "spike").otherwise("drop").alias("direction"),
        F.when(F.abs("z") >= high, "high").otherwise("medium").alias("severity"))
    if not by:
        return top_k(out.drop(GROUP), k, F.desc(F.abs("z_score")), F.asc("day"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(F.abs("z_score")), F.asc("day")))
    return out.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


CAUSES = ("product", "category", "region", "traffic_source", "campaign")


def anomaly_causes(sales: DataFrame, baseline_days: int = 7, k: int = 15) -> DataFrame:
    """What sold more or less than before on each anomalous day: for every
    item of every dimension, its revenue on the day (``value``) and its average
    over the up to ``baseline_days`` days before (``expected``). Items without a
    name are ``Unknown``; the items of a dimension add up to the whole day.
    """
    first_day = scalar(sales.agg(F.to_date(F.min("order_ts"))))
    # At most ``k`` anomalies, each with its few days before: small enough to broadcast.
    known = F.least(F.lit(baseline_days), F.datediff("day", first_day))
    days = revenue_anomalies(sales, k=k).select("day", known.alias("known"), F.explode(
        F.sequence(F.date_sub("day", known), "day")).alias("order_day"))
    items = F.array(*[F.struct(F.lit(c).alias("dimension"), F.coalesce(c, F.lit("Unknown")).alias("item"))
                      for c in CAUSES if c in sales.columns])
    lines = sales.withColumn("order_day", F.to_date("order_ts")).join(F.broadcast(days), "order_day")
    today = F.col("order_day") == F.col("day")
    sums = lines.select("day", "known", "total", today.alias("today"), F.inline(items)).groupBy("day", "known", "dimension", "item").agg(
        F.sum(F.when(F.col("today"), F.col("total"))).alias("value"), F.sum(F.when(~F.col("today"), F.col("total"))).alias("before"))
    return sums.select("day", "dimension", "item", F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("value"),
                       (F.coalesce(F.col("before").cast("double"), F.lit(0.0)) / F.col("known")).alias("expected"))
