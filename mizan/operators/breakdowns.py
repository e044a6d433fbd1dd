"""Revenue breakdowns by month, product, category, region and channel.

Every breakdown is one hash aggregation: partial sums per partition, one
shuffle on the key, final sums. Null keys form no group. Money is summed as
DECIMAL and rounded half up to 2 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mizan.functions.numeric import OPERAND, money, ratio
from mizan.operators.common import month_of, non_null, scalar, small_sorted, top_k
from mizan.plans.prepare import require


def _revenue():
    return F.sum("total")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per observed month (``yyyy-MM``), in month order."""
    require(sales, "date", "total")
    out = sales.groupBy(month_of().alias("month")).agg(money(_revenue()).alias("revenue"))
    return small_sorted(out, "month")


def revenue_restatement(sales: DataFrame) -> DataFrame:
    """How each month's revenue grew as its lines landed: what every landing
    month added, what was known by then, and its percentage of the month's
    whole revenue (null when that is 0)."""
    require(sales, "date", "total")
    landed = sales.groupBy(month_of().alias("month"), month_of("landed_at").alias("as_of")).agg(
        _revenue().alias("added"))
    month = Window.partitionBy("month")
    known = landed.select("*", F.sum("added").over(month.orderBy("as_of")).cast(OPERAND).alias("known"),
                          F.sum("added").over(month).cast(OPERAND).alias("whole"))
    return known.select("month", "as_of", money("added").alias("added"), money("known").alias("known"),
                        money(F.try_divide(F.col("known") * 100, F.col("whole"))).alias("known_pct"))


def monthly_orders(sales: DataFrame) -> DataFrame:
    """Distinct non-null orders per observed month; an order whose lines
    fall in two months counts in both."""
    require(sales, "date", "order_id")
    out = sales.groupBy(month_of().alias("month")).agg(
        F.count_distinct("order_id").alias("orders"))
    return small_sorted(out, "month")


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest rounded revenue, with units sold;
    ties go to the lower product name."""
    require(sales, "product", "total")
    aggs = [money(_revenue()).alias("revenue")]
    if "quantity" in sales.columns:
        aggs.append(F.sum("quantity").cast("double").alias("units_sold"))
    out = non_null(sales, "product").groupBy(F.col("product").alias("product_name")).agg(*aggs)
    return top_k(out, k, F.desc("revenue"), F.asc("product_name"))


def category_breakdown(sales: DataFrame) -> DataFrame:
    """Revenue and distinct orders per category."""
    require(sales, "category", "total")
    aggs = [money(_revenue()).alias("revenue")]
    if "order_id" in sales.columns:
        aggs.append(F.count_distinct("order_id").alias("orders"))
    return non_null(sales, "category").groupBy("category").agg(*aggs)


def regional_performance(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per region."""
    require(sales, "region", "total")
    aggs = [money(_revenue()).alias("revenue")]
    if "order_id" in sales.columns:
        aggs.append(F.count_distinct("order_id").alias("orders"))
    if "customer_id" in sales.columns:
        aggs.append(F.count_distinct("customer_id").alias("customers"))
    return non_null(sales, "region").groupBy("region").agg(*aggs)


def _lines_per_value(sales: DataFrame, role: str, name: str) -> DataFrame:
    require(sales, role)
    key = F.coalesce(F.col(role), F.lit("Unknown")).alias(name)
    return sales.groupBy(key).agg(F.count(F.lit(1)).alias("orders"))


def order_status_breakdown(sales: DataFrame) -> DataFrame:
    """Lines (not distinct orders) per exact status; null shows as Unknown."""
    return _lines_per_value(sales, "order_status", "status")


def payment_method_breakdown(sales: DataFrame) -> DataFrame:
    """Lines per exact payment method; null shows as Unknown."""
    return _lines_per_value(sales, "payment_method", "payment_method")


def top_refund_reasons(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent exact refund reasons."""
    require(sales, "refund_reason")
    out = non_null(sales, "refund_reason").groupBy("refund_reason").agg(
        F.count(F.lit(1)).alias("count"))
    return top_k(out, k, F.desc("count"), F.asc("refund_reason"))


def traffic_source_performance(sales: DataFrame) -> DataFrame:
    """Revenue per traffic source."""
    require(sales, "traffic_source", "total")
    return non_null(sales, "traffic_source").groupBy(F.col("traffic_source").alias("source")).agg(
        money(_revenue()).alias("revenue"))


def campaign_roas(sales: DataFrame) -> DataFrame:
    """Revenue, ad spend and return on ad spend per campaign.

    ROAS divides the rounded revenue by the rounded spend and is null unless
    the spend is positive.
    """
    require(sales, "campaign", "total")
    if "ad_spend" not in sales.columns:
        return non_null(sales, "campaign").groupBy("campaign").agg(money(_revenue()).alias("revenue"))
    agg = non_null(sales, "campaign").groupBy("campaign").agg(
        F.round(_revenue(), 2).alias("rev"), F.round(F.sum("ad_spend"), 2).alias("spend"))
    return agg.select(
        "campaign",
        F.col("rev").cast("double").alias("revenue"),
        F.col("spend").cast("double").alias("ad_spend"),
        ratio("rev", "spend", 2).alias("roas"),
    )


def share_of(breakdown: DataFrame, key: str, measure: str, places: int = 2) -> DataFrame:
    """Each member's percent share of the summed ``measure`` of a breakdown
    (categories by revenue, segments or churn tiers by customers): the
    grand total is a scalar subquery, null when it is 0."""
    grand = scalar(breakdown.agg(F.sum(measure)))
    share = F.when(grand != 0, F.round(
        F.try_divide(F.col(measure).cast("decimal(24,4)") * F.lit(100), grand.cast("decimal(24,4)")),
        places).cast("double"))
    return breakdown.select(key, measure, share.alias("share_pct"))


def share_of_total(sales: DataFrame, dimension: str = "category") -> DataFrame:
    """Each member's rounded revenue and its percent share of the members'
    summed rounded revenue (2 places); null when that sum is 0."""
    require(sales, dimension, "total")
    per = non_null(sales, dimension).groupBy(dimension).agg(F.round(_revenue(), 2).alias("rev"))
    out = share_of(per, dimension, "rev")
    return out.select(dimension, F.col("rev").cast("double").alias("revenue"), "share_pct")


def category_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per category and observed month."""
    require(sales, "category", "date", "total")
    return non_null(sales, "category").groupBy("category", month_of().alias("month")).agg(
        money(_revenue()).alias("revenue"))
