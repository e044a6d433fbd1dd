"""Inventory and demand signals per product.

One aggregation per product computes units, revenue, early and late units
and the last known stock; the table-wide time span comes in as a scalar
subquery. Velocity is units per whole day of the span, 3 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizan.functions.numeric import money, ratio
from mizan.operators.common import non_null, scalar, top_k
from mizan.plans.prepare import require


def _units(sales: DataFrame) -> Column:
    # Without a quantity column each line is one unit.
    return F.col("quantity") if "quantity" in sales.columns else F.lit(1).cast("decimal(18,4)")


def product_signals(sales: DataFrame) -> DataFrame:
    """Unrounded per-product figures behind every inventory report.

    Columns: product, units, revenue (DECIMAL), span_days, velocity
    (DECIMAL, 3 places), momentum_pct (1 place), stock_on_hand (DECIMAL,
    last known in file order, when the table has stock).
    """
    require(sales, "product")
    cols = set(sales.columns)
    units = _units(sales)
    aggs = [F.sum(units).alias("units")]
    if "total" in cols:
        aggs.append(F.sum("total").alias("revenue"))
    if "order_ts" in cols:
        bounds = scalar(sales.agg(F.struct(
            F.unix_micros(F.min("order_ts").cast("timestamp")).alias("t0"),
            F.unix_micros(F.max("order_ts").cast("timestamp")).alias("t1"),
            F.timestamp_diff("DAY", F.min("order_ts"), F.max("order_ts")).alias("days"))))
        t = F.unix_micros(F.col("order_ts").cast("timestamp"))
        width = bounds["t1"] - bounds["t0"]
        # First and last third of the timeline, bounds inclusive, compared
        # exactly in microseconds: t <= t0 + w/3  <=>  3 (t - t0) <= w.
        aggs += [F.sum(F.when(3 * (t - bounds["t0"]) <= width, units)).alias("early"),
                 F.sum(F.when(3 * (bounds["t1"] - t) <= width, units)).alias("late")]
        span = F.greatest(bounds["days"], F.lit(1))
        moving = width > 0
    else:
        span = None
        moving = F.lit(False)
    if "stock" in cols:
        order_key = F.col("row_seq") if "row_seq" in cols else F.col("order_ts")
        aggs.append(F.max_by("stock", F.when(F.col("stock").isNotNull(), order_key)).alias("stock_on_hand"))
    per = non_null(sales, "product").groupBy("product").agg(*aggs)

    out = [F.col("product"), F.col("units")]
    if "revenue" in per.columns:
        out.append(F.col("revenue"))
    if span is not None:
        out.append(span.cast("bigint").alias("span_days"))
        velocity = F.round(F.col("units").cast("decimal(24,4)") / span, 3)
    else:
        velocity = F.round(F.col("units"), 3)
    out.append(velocity.alias("velocity"))
    if "early" in per.columns:
        e = F.coalesce("early", F.lit(0))
        late = F.coalesce("late", F.lit(0))
        mom = (F.when(e > 0, ratio(late - e, e, 1, 100))
               .when(late > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
        out.append(F.when(moving, mom).otherwise(F.lit(0.0)).alias("momentum_pct"))
    else:
        out.append(F.lit(0.0).alias("momentum_pct"))
    if "stock_on_hand" in per.columns:
        out.append(F.col("stock_on_hand"))
    return per.select(*out)


def product_velocity(sales: DataFrame) -> DataFrame:
    """Units, rounded revenue and units per day over the whole timeline."""
    s = product_signals(sales)
    cols = [F.col("product"), F.col("units").cast("double").alias("units")]
    if "revenue" in s.columns:
        cols.append(money("revenue").alias("revenue"))
    cols.append(F.col("velocity").cast("double").alias("velocity"))
    if "span_days" in s.columns:
        cols.append("span_days")
    return s.select(*cols)


def demand_momentum(sales: DataFrame) -> DataFrame:
    """Percent change in units from the first to the last third of the
    timeline: 100 when only the last third sold, 0 when neither did."""
    return product_signals(sales).select("product", "momentum_pct")


def _cover(s: DataFrame) -> Column:
    return F.when((F.col("velocity") > 0) & F.col("stock_on_hand").isNotNull(),
                  ratio("stock_on_hand", "velocity", 1))


def stock_cover(sales: DataFrame) -> DataFrame:
    """Last known stock per product (file order) and the days it lasts at
    the rounded velocity; null without stock or sales."""
    require(sales, "stock")
    s = product_signals(sales)
    return s.select("product", F.col("stock_on_hand").cast("double").alias("stock_on_hand"),
                    _cover(s).alias("days_of_cover"))


def _movers(sales: DataFrame) -> DataFrame:
    s = product_signals(sales)
    has_stock = "stock_on_hand" in s.columns
    return s.select(
        "product", F.col("units").cast("double").alias("units"),
        money("revenue").alias("revenue") if "revenue" in s.columns else F.lit(None).cast("double").alias("revenue"),
        F.col("velocity").cast("double").alias("velocity"), "momentum_pct",
        (F.col("stock_on_hand").cast("double") if has_stock else F.lit(None).cast("double")).alias("stock_on_hand"),
        (_cover(s) if has_stock else F.lit(None).cast("double")).alias("days_of_cover"))


_MOVER_FLOATS = ("units", "revenue", "velocity", "momentum_pct", "stock_on_hand", "days_of_cover")


def fast_movers(sales: DataFrame, k: int = 10, flagged: int = 5) -> DataFrame:
    """The ``k`` fastest products by velocity; the first ``flagged`` are
    fast movers. Values are re-rounded to 2 places after sorting."""
    top = top_k(_movers(sales), k, F.desc("velocity"), F.asc("product"))
    # ``top`` has at most ``k`` rows, so one partition ranks it.
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("velocity"), F.asc("product")))
    return top.select("product", *[F.round(c, 2).alias(c) for c in _MOVER_FLOATS],
                      (pos <= flagged).alias("is_fast_mover"))


def slow_movers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest products among those that sold units."""
    low = top_k(_movers(sales).where(F.col("units") > 0), k, F.asc("velocity"), F.asc("product"))
    return low.select("product", *[F.round(c, 2).alias(c) for c in _MOVER_FLOATS])


def stockout_risk(sales: DataFrame, k: int = 10, critical_days: float = 7, horizon_days: float = 21) -> DataFrame:
    """Products whose stock lasts at most ``horizon_days``: the ``k``
    lowest covers, critical within ``critical_days``."""
    require(sales, "stock")
    s = product_signals(sales)
    cover = s.select("product", F.col("stock_on_hand").cast("double").alias("stock_on_hand"),
                     F.col("velocity").cast("double").alias("velocity"), _cover(s).alias("days_of_cover"))
    risky = top_k(cover.where(F.col("days_of_cover") <= horizon_days), k,
                  F.asc("days_of_cover"), F.asc("product"))
    return risky.withColumn("risk", F.when(F.col("days_of_cover") <= critical_days, "critical")
                            .otherwise("medium"))


def restock_priority(sales: DataFrame, k: int = 10, min_momentum: float = 10) -> DataFrame:
    """Selling and rising products (momentum at least ``min_momentum``),
    fastest first; the restock list used when no stock figures exist."""
    s = product_signals(sales).select("product", F.col("velocity").cast("double").alias("velocity"),
                                      "momentum_pct")
    hot = top_k(s.where((F.col("velocity") > 0) & (F.col("momentum_pct") >= min_momentum)), k,
                F.desc("velocity"), F.desc("momentum_pct"), F.asc("product"))
    return hot.select("product", F.round("velocity", 2).alias("velocity"),
                      F.round("momentum_pct", 1).alias("momentum_pct"), F.lit("restock").alias("risk"))


def has_stock_values(sales: DataFrame) -> Column:
    """Whether any line carries a parseable stock figure (a scalar)."""
    if "stock" not in sales.columns:
        return F.lit(False)
    return scalar(sales.agg(F.count("stock") > 0))
