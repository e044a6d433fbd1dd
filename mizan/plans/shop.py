"""Jobs over the shop's export tables, one per report.

Each job takes a session and the folder holding the tables
(``order_lines``, ``shop_export``, ``arabic_lines``, ``upload_files``),
prepares the canonical sales table and returns the report as a lazy
DataFrame. Jobs that write (report tables, history, streams) take an output
folder, by default under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mizan.operators import basket, breakdowns, customers, findings, inventory, journeys, kpis, sketches, timeseries
from mizan.plans.prepare import line_dates, line_measures, prepare_sales
from mizan.session import default_output
from mizan.sources.exports import read_table
from mizan.streaming import revenue as streams

MAIN_EXPORT = "order_lines"
# As a pattern, the path may name one file or a folder of part files to a stream.
MAIN_EXPORT_PATTERN = f"{MAIN_EXPORT}[.]parquet"


def sales_of(spark: SparkSession, tables_dir: str, table: str = MAIN_EXPORT) -> DataFrame:
    """The cleaned canonical sales table of one export."""
    return prepare_sales(read_table(spark, tables_dir, table))


# -- cleaning --------------------------------------------------------------

def clean_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export line's parsed order time and whether it is kept."""
    return line_dates(read_table(spark, tables_dir, MAIN_EXPORT))


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export line's measures as numbers, whatever its date."""
    return line_measures(read_table(spark, tables_dir, MAIN_EXPORT))


# -- descriptive ----------------------------------------------------------

def kpi_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_summary(sales_of(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.monthly_revenue(sales_of(spark, tables_dir))


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.revenue_restatement(sales_of(spark, tables_dir))


def monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.monthly_orders(sales_of(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.top_products(sales_of(spark, tables_dir))


def category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.category_breakdown(sales_of(spark, tables_dir))


def regional_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.regional_performance(sales_of(spark, tables_dir))


def order_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.order_status_breakdown(sales_of(spark, tables_dir))


def payment_method_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.payment_method_breakdown(sales_of(spark, tables_dir))


def top_refund_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.top_refund_reasons(sales_of(spark, tables_dir))


def traffic_source_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.traffic_source_performance(sales_of(spark, tables_dir))


def campaign_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.campaign_roas(sales_of(spark, tables_dir))


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.share_of_total(sales_of(spark, tables_dir))


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.category_monthly_revenue(sales_of(spark, tables_dir))


def approx_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_kpi_summary(sales_of(spark, tables_dir))


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_monthly_active_customers(sales_of(spark, tables_dir))


# -- customers ------------------------------------------------------------

def active_customers_by_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated customers of every span of months, from monthly sketches that
    the job stores in a new folder, or adds to those in ``out_dir``."""
    path = out_dir or f"{default_output(spark, 'customer_sketches', tables_dir)}/{uuid.uuid4().hex}"
    sketches.add_customer_sketches(sales_of(spark, tables_dir), path)
    return sketches.active_customers_by_period(spark, path)


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_stats(sales_of(spark, tables_dir))


def next_order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.next_order_products(sales_of(spark, tables_dir))


def acquisition_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.acquisition_payback(sales_of(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(sales_of(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers(sales_of(spark, tables_dir))


def rfm_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_customers(sales_of(spark, tables_dir))


def rfm_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_segment_counts(sales_of(spark, tables_dir))


def median_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.median_purchase_gap(sales_of(spark, tables_dir))


def churn_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churn_risk_scores(sales_of(spark, tables_dir))


def churn_tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churn_tier_distribution(churn_risk_scores(spark, tables_dir))


def at_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.at_risk_customers(churn_risk_scores(spark, tables_dir))


def churn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churn_summary(churn_risk_scores(spark, tables_dir))


# -- time series ----------------------------------------------------------

def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.daily_revenue(sales_of(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.revenue_trend(sales_of(spark, tables_dir))


def weekday_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.weekday_seasonality(sales_of(spark, tables_dir))


def forecast_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_daily(sales_of(spark, tables_dir))


def forecast_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_horizons(sales_of(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_backtest(sales_of(spark, tables_dir))


def revenue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.revenue_history(sales_of(spark, tables_dir))


def forecast_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_monthly(sales_of(spark, tables_dir))


def forecast_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.forecast_revenue(sales_of(spark, tables_dir))


def rolling_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.rolling_zscore(sales_of(spark, tables_dir))


def revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.revenue_anomalies(sales_of(spark, tables_dir))


def anomaly_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.anomaly_causes(sales_of(spark, tables_dir))


def regional_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue anomalies per region, each region against its own seven
    prior days: a drop in one region can hide inside the total."""
    return timeseries.revenue_anomalies(sales_of(spark, tables_dir), by=["region"])


def regional_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90-day daily forecast per region, each from its own series;
    regions whose series spans fewer than 21 days give no rows."""
    return timeseries.forecast_daily(sales_of(spark, tables_dir), by=["region"], min_days=21)


# -- market basket ---------------------------------------------------------

def basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.basket_summary(sales_of(spark, tables_dir))


def product_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.product_order_counts(sales_of(spark, tables_dir))


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.product_pair_counts(sales_of(spark, tables_dir))


def product_pair_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.product_pair_counts_by_month(sales_of(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.association_rules(sales_of(spark, tables_dir))


def customer_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.customer_recommendations(sales_of(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.product_recommendations(sales_of(spark, tables_dir))


# -- inventory -------------------------------------------------------------

def product_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.product_velocity(sales_of(spark, tables_dir))


def demand_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.demand_momentum(sales_of(spark, tables_dir))


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.stock_cover(sales_of(spark, tables_dir))


def fast_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.fast_movers(sales_of(spark, tables_dir))


def slow_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.slow_movers(sales_of(spark, tables_dir))


def stockout_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.stockout_risk(sales_of(spark, tables_dir))


def restock_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.restock_priority(sales_of(spark, tables_dir))


# -- findings --------------------------------------------------------------

def return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.return_rate(sales_of(spark, tables_dir))


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.alert_feed(sales_of(spark, tables_dir))


def kpi_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.kpi_health(sales_of(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.revenue_concentration(sales_of(spark, tables_dir))


def latest_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.latest_month_growth(sales_of(spark, tables_dir))


def dimension_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.dimension_extremes(sales_of(spark, tables_dir))


def inactive_revenue_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.inactive_revenue_exposure(sales_of(spark, tables_dir))


def sales_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.sales_insights(sales_of(spark, tables_dir))


# -- streams ---------------------------------------------------------------

def streaming_daily_revenue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily revenue kept by a restartable stream over the export."""
    out = (out_dir or default_output(spark, "daily_revenue_stream", tables_dir)).rstrip("/")
    return streams.stream_daily_revenue(spark, f"{tables_dir}/{MAIN_EXPORT_PATTERN}", out)


def streaming_monthly_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue and distinct orders kept by a restartable stream."""
    out = (out_dir or default_output(spark, "monthly_orders_stream", tables_dir)).rstrip("/")
    return streams.stream_monthly_orders(spark, f"{tables_dir}/{MAIN_EXPORT_PATTERN}", out)
