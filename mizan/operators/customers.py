"""Customer value, segments and churn risk.

Three notions of "days since last purchase" coexist on purpose, each from a
different report: activity (30 days before the latest order time), RFM
recency (whole 24-hour periods, plus one) and churn recency (calendar days).

``max_ts`` is the latest order time in the data (lines without a customer
included), never the clock. It is a scalar subquery over a global ``max``:
partial maxima per partition and one tiny final step, no keyed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizan.functions.numeric import money, ratio
from mizan.operators.common import MONTH_FORMAT, non_null, scalar, top_k
from mizan.plans.prepare import require

DAY_MICROS = 86_400_000_000


def customer_rollup(sales: DataFrame, *aggs: Column) -> tuple[DataFrame, Column]:
    """Group lines by customer and return the non-null customers with
    ``last_order`` and the given aggregates, plus ``max_ts``.
    """
    require(sales, "customer_id", "date")
    grouped = non_null(sales, "customer_id").groupBy("customer_id").agg(
        F.max("order_ts").alias("last_order"), *aggs)
    max_ts = scalar(sales.agg(F.max("order_ts")))
    return grouped, max_ts


def _orders(sales: DataFrame) -> Column:
    if "order_id" in sales.columns:
        return F.count_distinct("order_id")
    return F.count(F.lit(1))


def customer_stats(sales: DataFrame) -> DataFrame:
    """One profile per customer: rounded spend, distinct orders, first and
    last order time."""
    require(sales, "customer_id", "total")
    aggs = [money(F.sum("total")).alias("total_spent")]
    if "order_id" in sales.columns:
        aggs.append(F.count_distinct("order_id").alias("order_count"))
    if "order_ts" in sales.columns:
        aggs += [F.min("order_ts").alias("first_order"), F.max("order_ts").alias("last_order")]
    return non_null(sales, "customer_id").groupBy("customer_id").agg(*aggs)


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend, with the name on their
    first line in file order (even a null one) and first and last order day."""
    require(sales, "customer_id", "total")
    aggs = [money(F.sum("total")).alias("total_spent")]
    if "order_id" in sales.columns:
        aggs.append(F.count_distinct("order_id").alias("order_count"))
    if "order_ts" in sales.columns:
        aggs += [F.to_date(F.min("order_ts")).alias("first_order"),
                 F.to_date(F.max("order_ts")).alias("last_order")]
    best = (F.desc("total_spent"), F.asc("customer_id"))
    top = top_k(non_null(sales, "customer_id").groupBy("customer_id").agg(*aggs), k, *best)
    if "customer_name" not in sales.columns:
        return top
    # Text in an aggregate makes Spark sort its input, so names are looked up
    # for the ``k`` customers found, which are few enough to broadcast.
    order_key = "row_seq" if "row_seq" in sales.columns else "order_ts"
    named = sales.join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.min_by("customer_name", order_key).alias("customer_name"))
    rest = [c for c in top.columns if c != "customer_id"]
    return top_k(top.join(named, "customer_id").select("customer_id", "customer_name", *rest), k, *best)


def customer_activity(sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Active customers bought on or after ``max_ts - window_days`` (full
    timestamps); churn rate = inactive / customers x 100, 1 place."""
    cust, max_ts = customer_rollup(sales)
    cutoff = max_ts - F.make_dt_interval(F.lit(window_days))
    row = cust.agg(F.count(F.lit(1)).alias("customers"),
                   F.count_if(F.col("last_order") >= cutoff).alias("active_customers"))
    return row.select(
        "active_customers",
        (F.col("customers") - F.col("active_customers")).alias("inactive_customers"),
        ratio(F.col("customers") - F.col("active_customers"), "customers", 1, 100,
              F.lit(0.0)).alias("churn_rate"),
    )


def rfm_customers(sales: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and a rule-based segment.

    Recency counts whole 24-hour periods from the last order to
    ``max_ts`` plus one day, so it is at least 1. Frequency is distinct
    orders. Monetary value plays no part in the segment.
    """
    require(sales, "customer_id", "date", "total")
    cust, max_ts = customer_rollup(
        sales, _orders(sales).alias("frequency"), F.sum("total").alias("spent"))
    recency = F.timestamp_diff("DAY", F.col("last_order"), max_ts) + 1
    segment = (F.when((F.col("recency") <= 30) & (F.col("frequency") >= 2), "loyal_high_value")
               .when(F.col("recency") > 60, "at_risk").otherwise("regular"))
    return (cust.select("customer_id", recency.cast("bigint").alias("recency"),
                        F.col("frequency").cast("bigint").alias("frequency"),
                        money("spent").alias("monetary"))
            .withColumn("segment", segment))


def rfm_segment_counts(sales: DataFrame) -> DataFrame:
    """Customers per segment; empty segments are absent."""
    return rfm_customers(sales).groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Day gaps between each customer's consecutive distinct purchase days.

    Lines collapse to distinct (customer, day) first, so even a customer
    holding a large share of all lines contributes at most one row per
    calendar day to the window.
    """
    require(sales, "customer_id", "date")
    days = non_null(sales, "customer_id").select(
        "customer_id", F.to_date("order_ts").alias("day")).distinct()
    prev = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return days.select(F.datediff("day", prev).alias("gap")).where(F.col("gap").isNotNull())


def median_purchase_gap(sales: DataFrame, default: float = 30.0) -> DataFrame:
    """Pooled median of all customers' purchase gaps (interpolated);
    ``default`` when no customer bought on two days."""
    gaps = purchase_gaps(sales)
    return gaps.agg(F.coalesce(F.median("gap").cast("double"), F.lit(default)).alias("median_gap_days"))


def churn_risk_scores(sales: DataFrame) -> DataFrame:
    """Churn risk per customer: calendar days since the last purchase
    against the customer's usual gap between purchase days.

    The usual gap is the mean gap over the customer's distinct purchase
    days, or the pooled median for a single purchase day, and at least 1.
    ratio = recency / gap; score = min(ratio / 3, 1) x 100; tier high at a
    ratio of 2, medium at 1.
    """
    require(sales, "customer_id", "date")
    day = F.to_date("order_ts")
    spent = F.sum("total") if "total" in sales.columns else F.lit(0).cast("decimal(18,4)")
    cust, max_ts = customer_rollup(
        sales,
        F.min(day).alias("first_day"),
        F.count_distinct(day).alias("days"),
        _orders(sales).alias("orders"),
        spent.alias("spent"),
    )
    median_gap = scalar(median_purchase_gap(sales))
    last_day = F.to_date("last_order")
    mean_gap = F.datediff(last_day, F.col("first_day")) / (F.col("days") - 1)
    gap = F.greatest(F.when(F.col("days") >= 2, mean_gap).otherwise(median_gap), F.lit(1.0))
    scored = cust.select(
        "customer_id",
        F.datediff(F.to_date(max_ts), last_day).cast("bigint").alias("recency_days"),
        gap.alias("gap"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("spent"),
    ).withColumn("ratio", F.col("recency_days") / F.col("gap"))
    tier = (F.when(F.col("ratio") >= 2, "high").when(F.col("ratio") >= 1, "medium")
            .otherwise("low"))
    return scored.select(
        "customer_id", "recency_days",
        F.round("gap", 1).alias("avg_gap_days"),
        "orders",
        money("spent").alias("total_spent"),
        F.round(F.least(F.col("ratio") / 3, F.lit(1.0)) * 100, 1).alias("risk_score"),
        tier.alias("risk_tier"),
    )


def churn_tier_distribution(scores: DataFrame) -> DataFrame:
    """Customers per tier: always the three rows high, medium, low."""
    counts = scores.agg(*[F.count_if(F.col("risk_tier") == t).alias(t) for t in ("high", "medium", "low")])
    rows = F.array(*[F.struct(F.lit(t).alias("risk_tier"), F.col(t).alias("customers"))
                     for t in ("high", "medium", "low")])
    return counts.select(F.inline(rows))


def at_risk_customers(scores: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest-spending high-tier customers (by spend, not score)."""
    return top_k(scores.where(F.col("risk_tier") == "high"), k,
                 F.desc("total_spent"), F.asc("customer_id"))


def churn_summary(scores: DataFrame) -> DataFrame:
    """Size and lifetime spend of the high-risk tier."""
    high = F.col("risk_tier") == "high"
    row = scores.agg(F.count(F.lit(1)).alias("total_customers"),
                     F.count_if(high).alias("high_risk"),
                     F.sum(F.when(high, F.col("total_spent").cast("decimal(18,2)"))).alias("at_risk"))
    return row.select(
        "total_customers", "high_risk",
        ratio("high_risk", "total_customers", 1, 100, F.lit(0.0)).alias("high_risk_pct"),
        money(F.coalesce("at_risk", F.lit(0))).alias("revenue_at_risk"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """For the customers won in each month, how many bought again in every
    later month up to the latest one, and for how much.

    The lines shrink to one row per customer and month first; a cohort is
    then one row holding a map as long as the calendar, from which its months
    without purchases are filled in."""
    require(sales, "customer_id", "date", "total")
    spent = non_null(sales, "customer_id").groupBy("customer_id", F.trunc("order_ts", "month").alias("month")).agg(
        F.sum("total").alias("revenue"))
    won = spent.withColumn("won", F.min("month").over(Window.partitionBy("customer_id")))
    cells = won.groupBy("won", F.months_between("month", "won").cast("int").alias("since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    cohorts = cells.groupBy("won").agg(F.map_from_entries(F.collect_list(
        F.struct("since", F.struct("active", "revenue")))).alias("months"))
    latest = scalar(sales.agg(F.trunc(F.max("order_ts"), "month")))
    filled = cohorts.select("won", "months", F.col("months")[0]["active"].alias("cohort_size"), F.explode(
        F.sequence(F.lit(0), F.months_between(latest, "won").cast("int"))).alias("months_since"))
    cell = F.col("months")[F.col("months_since")]
    active = F.coalesce(cell["active"], F.lit(0))
    return filled.select(
        F.date_format("won", MONTH_FORMAT).alias("cohort"), "months_since", "cohort_size",
        active.alias("active_customers"), ratio(active, "cohort_size", 1, 100).alias("retention_pct"),
        F.coalesce(money(cell["revenue"]), F.lit(0.0)).alias("revenue"))
