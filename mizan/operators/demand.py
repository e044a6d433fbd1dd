"""Demand per product: what the next thirty days will sell, season included.

All products share one season, and a single product sells too little to show
its own. So the forecast has two parts: the units that all products together
will sell, and each product's share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.operators.common import scalar
from mizan.plans.prepare import require

HORIZON = 30
# The level of sales is that of these last days: a quarter, so that weekdays and month ends even out.
HISTORY = 91
YEAR = 365
# A sale a year ago counts half as much for a product's share as one of today.
HALF_LIFE = 365


def product_days(sales: DataFrame) -> DataFrame:
    """Units and last known stock per product and date; ``age`` counts the
    dates back from the latest one of the whole table.

    This is the only pass over the lines. Lines without a product stay in, as
    they too may be the latest ones.
    """
    require(sales, "date", "product")
    units = F.sum("quantity") if "quantity" in sales.columns else F.count(F.lit(1))
    aggs = [units.cast("double").alias("units")]
    if "stock" in sales.columns:
        position = F.col("row_seq") if "row_seq" in sales.columns else F.col("order_ts")
        aggs.append(F.max(F.when(F.col("stock").isNotNull(), F.struct(position.alias("position"), "stock"))).alias("last_stock"))
    return sales.groupBy("product", F.to_date("order_ts").alias("day")).agg(*aggs)


def with_age(days: DataFrame) -> DataFrame:
    """Adds ``age``: how many dates before the latest one a row lies."""
    return days.withColumn("age", F.datediff(scalar(days.agg(F.max("day"))), "day"))


def season_lift(days: DataFrame, amount: Column, since: int) -> Column:
    """What the ``HORIZON`` days after age ``since`` sell per day, relative to
    the ``HISTORY`` days before them, as seen one year earlier (a scalar).

    1 where the table doesn't reach back that far. Only rows of age ``since``
    or more count.
    """
    age, start = F.col("age"), since + YEAR
    after = F.sum(F.when(age.between(start - HORIZON, start - 1), amount)) / HORIZON
    before = F.sum(F.when(age.between(start, start + HISTORY - 1), amount)) / HISTORY
    known = (F.max("age") >= start + HISTORY - 1) & (after > 0) & (before > 0)
    return scalar(days.agg(F.when(known, after / before).otherwise(1.0).cast("double")))


def _forecast(days: DataFrame, products: DataFrame, since: int, weight: str) -> Column:
    """Units of the ``HORIZON`` days after age ``since``, from rows of that age or more."""
    known = days.where(F.col("age") >= since)
    length = F.least(F.lit(HISTORY), F.max("age") - since + 1)
    level = scalar(known.agg(F.sum(F.when(F.col("age") < since + HISTORY, F.col("units"))) / length))
    whole = scalar(products.agg(F.sum(weight)))
    units = F.col(weight) / F.when(whole > 0, whole) * F.greatest(level, F.lit(0.0)) * HORIZON * season_lift(days, F.col("units"), since)
    return F.round(F.coalesce(units, F.lit(0.0)), 2)


def demand_forecast(days: DataFrame) -> DataFrame:
    """One row per product of :func:`product_days`.

    ``sold``: units of the last 30 dates. ``test_forecast``: what would have
    been forecast for them on the day before, from earlier lines alone.
    ``flat_forecast``: the same at the product's average rate until then.
    ``next_forecast``: the forecast for the 30 dates to come. Forecasts are
    never negative; a product not sold before has a forecast of 0.
    """
    days = with_age(days).where("product IS NOT NULL")
    age, units = F.col("age"), F.col("units")

    def weight(since: int) -> Column:
        faded = F.sum(F.when(age >= since, units * F.pow(F.lit(0.5), (age - since) / HALF_LIFE)))
        return F.greatest(F.coalesce(faded, F.lit(0.0)), F.lit(0.0))

    dates = scalar(days.agg(F.max("age") - HORIZON + 1))
    flat = F.coalesce(F.sum(F.when(age >= HORIZON, units)), F.lit(0.0)) * HORIZON
    stock = F.max("last_stock")["stock"] if "last_stock" in days.columns else F.lit(None)
    products = days.groupBy("product").agg(
        F.coalesce(F.sum(F.when(age < HORIZON, units)), F.lit(0.0)).alias("sold"),
        weight(HORIZON).alias("_before"), weight(0).alias("_now"), flat.alias("_flat"),
        stock.cast("double").alias("stock_on_hand"))
    return products.select(
        "product", "sold", _forecast(days, products, HORIZON, "_before").alias("test_forecast"),
        F.coalesce(F.col("_flat") / F.when(dates > 0, dates), F.lit(0.0)).alias("flat_forecast"),
        _forecast(days, products, 0, "_now").alias("next_forecast"), "stock_on_hand")


def reorder_quantities(forecast: DataFrame) -> DataFrame:
    """Adds ``to_order``: the units to come that the stock on hand doesn't
    cover, null for a product without a known stock."""
    missing = F.greatest(F.col("next_forecast") - F.col("stock_on_hand"), F.lit(0.0))
    return forecast.withColumn("to_order", F.when(F.col("stock_on_hand").isNotNull(), missing))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: how far the test forecast was off, in all and summed over
    products, beside the error of the flat forecast."""
    def off(column: str) -> Column:
        return F.coalesce(F.sum(F.abs(F.col(column) - F.col("sold"))), F.lit(0.0))
    return forecast.agg(F.sum("sold").alias("sold"), F.sum("test_forecast").alias("forecast"),
                        off("test_forecast").alias("error"), off("flat_forecast").alias("flat_error"))
