"""What customers do next: the products of their following order, and whether
the customers that a source or campaign won pay back their advertising."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mizan.functions.numeric import money
from mizan.operators.common import non_null, scalar
from mizan.plans.prepare import require


def order_successors(sales: DataFrame) -> DataFrame:
    """Each order with its customer's next one: ``customer_id``, ``order_id``,
    ``next_order_id`` and ``days`` between their dates.

    Orders follow each other by their earliest time, then id. They are sorted
    within each customer's day, and only the days of a customer are sorted as a
    whole, so a guest account with a large share of all orders is spread out.
    """
    require(sales, "date", "customer_id", "order_id")
    orders = non_null(sales, "customer_id", "order_id").groupBy("customer_id", "order_id").agg(F.min("order_ts").alias("ts"))
    orders = orders.withColumn("day", F.to_date("ts"))
    today = Window.partitionBy("customer_id", "day").orderBy("ts", "order_id")
    placed = orders.withColumn("later", F.lead("order_id").over(today))
    days = orders.groupBy("customer_id", "day").agg(F.min(F.struct("ts", "order_id"))["order_id"].alias("first_order"))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    days = days.select("customer_id", "day", F.lead("first_order").over(in_order).alias("next_first"), F.lead("day").over(in_order).alias("next_day"))
    return placed.join(days, ["customer_id", "day"]).select(
        "customer_id", "order_id", F.coalesce("later", "next_first").alias("next_order_id"),
        F.when(F.col("later").isNotNull(), 0).otherwise(F.datediff("next_day", "day")).alias("days")).where("next_order_id is not null")


def next_order_products(sales: DataFrame, min_count: int = 2) -> DataFrame:
    """How often an order with ``product`` is directly followed by one of the
    same customer with ``next_product``: the ``count``, its ``share`` of the
    orders with the product that were followed by any, and the median days
    between the two. Pairs seen less than ``min_count`` times are left out."""
    require(sales, "product")
    items = non_null(sales, "customer_id", "order_id", "product").select("customer_id", "order_id", "product").distinct()
    followed = items.join(order_successors(sales), ["customer_id", "order_id"])
    following = items.select("customer_id", F.col("order_id").alias("next_order_id"), F.col("product").alias("next_product"))
    pairs = followed.join(following, ["customer_id", "next_order_id"]).groupBy("product", "next_product").agg(
        F.count(F.lit(1)).alias("count"), F.median("days").alias("median_days")).where(F.col("count") >= min_count)
    chances = followed.groupBy("product").agg(F.count(F.lit(1)).alias("chances"))
    return pairs.join(chances, "product").select("product", "next_product", "count", (F.col("count") / F.col("chances")).alias("share"), "median_days")


def acquisition_payback(sales: DataFrame, days: int = 90) -> DataFrame:
    """For each traffic source and campaign: the customers whose first line
    names it, the ad cost of their first day, their revenue within ``days``
    days of the first purchase, and the one divided by the other.

    Only customers won at least ``days`` days before the latest order count.
    ``basis`` tells sources from campaigns; customers without one are left out.
    """
    require(sales, "date", "customer_id", "total", "ad_spend")
    bases = [c for c in ("traffic_source", "campaign") if c in sales.columns]
    known = non_null(sales, "customer_id")
    order = F.struct("order_ts", *[c for c in ("row_seq",) if c in sales.columns])
    won = known.groupBy("customer_id").agg(F.min_by(F.struct(F.col("order_ts").alias("won_at"), *bases), order).alias("first")).select("customer_id", "first.*")
    span = F.make_dt_interval(F.lit(days))
    won = won.where(F.col("won_at") <= scalar(sales.agg(F.max("order_ts"))) - span)
    named = won.select("customer_id", "won_at", F.explode(F.array(
        *[F.struct(F.lit(c).alias("basis"), F.col(c).alias("name")) for c in bases])).alias("by")).select("customer_id", "won_at", "by.*").where("name is not null")
    sizes = named.groupBy("basis", "name").agg(F.count(F.lit(1)).alias("new_customers"))
    first_day = F.to_date("order_ts") == F.to_date("won_at")
    # Summed by name right after the join, so a customer with very many lines can be split over tasks.
    sums = known.select("customer_id", "order_ts", "total", "ad_spend").join(named, "customer_id").groupBy("basis", "name").agg(
        F.round(F.sum(F.when(first_day, F.col("ad_spend")).otherwise(0)), 2).alias("spend"),
        F.round(F.sum(F.when(F.col("order_ts") < F.col("won_at") + span, F.col("total")).otherwise(0)), 2).alias("revenue"))
    spend, revenue = money("spend"), money("revenue")
    return sizes.join(sums, ["basis", "name"]).select(
        "basis", "name", "new_customers", spend.alias("ad_spend"), revenue.alias(f"revenue_{days}d"),
        F.when(spend > 0, revenue / spend).alias("payback"))
