"""The headline KPI row and its approximate variant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.functions.numeric import money, ratio
from mizan.operators.common import month_of, scalar, small_sorted
from mizan.operators.customers import customer_rollup
from mizan.plans.prepare import require

KPI_COLUMNS = ["start_date", "end_date", "total_revenue", "total_orders", "total_customers",
               "total_products", "avg_order_value", "avg_items_per_order",
               "repeat_customer_rate", "churn_rate", "active_customers", "inactive_customers"]


def kpi_summary(sales: DataFrame, active_days: int = 30) -> DataFrame:
    """One row of headline KPIs.

    Revenue counts every kept line (cancelled, returned and repeated ones
    too). Distinct counts skip nulls. The average order value divides the
    rounded revenue by the orders; items per order is the mean over orders
    of their summed quantity. A customer is active when their last order is
    at most ``active_days`` before the latest order time in the data.
    Missing roles give 0 for the KPIs that need them.
    """
    require(sales, "total")
    cols = set(sales.columns)
    has_order = "order_id" in cols
    zero = F.lit(0).cast("bigint")

    glob = sales.agg(
        F.to_date(F.min("order_ts")).alias("start_date") if "order_ts" in cols else F.lit(None).cast("date").alias("start_date"),
        F.to_date(F.max("order_ts")).alias("end_date") if "order_ts" in cols else F.lit(None).cast("date").alias("end_date"),
        F.round(F.sum("total"), 2).alias("revenue"),
        (F.count_distinct("order_id") if has_order else F.count(F.lit(1))).alias("total_orders"),
        (F.count_distinct("product") if "product" in cols else zero).alias("total_products"),
        (F.sum(F.when(F.col("order_id").isNotNull(), F.col("quantity")))
         if has_order and "quantity" in cols else F.lit(None)).alias("items_in_orders"),
        (F.count_distinct("order_id") if has_order else zero).alias("distinct_orders"),
    )

    if "customer_id" in cols and "order_ts" in cols:
        cust, max_ts = customer_rollup(
            sales, (F.count_distinct("order_id") if has_order else F.count(F.lit(1))).alias("n_orders"))
        cutoff = max_ts - F.make_dt_interval(F.lit(active_days))
        c = scalar(cust.agg(F.struct(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("n_orders") > 1).alias("repeaters"),
            F.count_if(F.col("last_order") >= cutoff).alias("active"),
        )))
        customers, repeaters, active = c["customers"], c["repeaters"], c["active"]
    else:
        customers = repeaters = active = zero

    return glob.select(
        "start_date", "end_date",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        customers.cast("bigint").alias("total_customers"),
        F.col("total_products").cast("bigint").alias("total_products"),
        ratio("revenue", "total_orders", 2, default=F.lit(0.0)).alias("avg_order_value"),
        ratio(F.coalesce("items_in_orders", F.lit(0)), "distinct_orders", 2,
              default=F.lit(0.0)).alias("avg_items_per_order"),
        ratio(repeaters, customers, 1, 100, F.lit(0.0)).alias("repeat_customer_rate"),
        ratio(customers - active, customers, 1, 100, F.lit(0.0)).alias("churn_rate"),
        active.cast("bigint").alias("active_customers"),
        (customers - active).cast("bigint").alias("inactive_customers"),
    )


def approx_kpi_summary(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact revenue with HyperLogLog++ estimates of the distinct orders,
    customers and products: one pass with fixed-size sketches instead of
    the shuffles that exact distinct counts need."""
    require(sales, "total")
    cols = set(sales.columns)

    def est(c: str):
        return (F.approx_count_distinct(c, rsd) if c in cols else F.lit(0)).cast("double")

    return sales.agg(
        money(F.sum("total")).alias("total_revenue"),
        est("order_id").alias("orders_estimate"),
        est("customer_id").alias("customers_estimate"),
        est("product").alias("products_estimate"),
    )


def approx_monthly_active_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per observed month: a fixed-size
    HyperLogLog++ sketch per month instead of shuffling customer ids."""
    require(sales, "date", "customer_id")
    out = sales.groupBy(month_of().alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    return small_sorted(out, "month")
