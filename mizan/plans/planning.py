"""Jobs that plan ahead: what to reorder, and which customers to win back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.operators import demand, repurchase
from mizan.plans.shop import sales_of
from mizan.session import default_output, saved


def reorder_plan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units to order of every product for the next thirty days.

    Writes ``order_list`` (products to order, most units first) and
    ``forecast_error`` (how the same forecast did for the last thirty days)
    and returns the whole plan.
    """
    out = out_dir or default_output(spark, "reorder_plan", tables_dir)
    plan = saved(demand.reorder_quantities(demand.demand_forecast(saved(demand.product_days(sales_of(spark, tables_dir))))))
    demand.forecast_error(plan).write.mode("overwrite").parquet(f"{out}/forecast_error")
    plan = plan.drop("flat_forecast").select("product", "sold", "test_forecast", "next_forecast", "stock_on_hand", "to_order")
    (plan.where("to_order > 0").select("product", "to_order", "stock_on_hand", "next_forecast")
     .orderBy(F.desc("to_order"), "product").write.mode("overwrite").parquet(f"{out}/order_list"))
    return plan


def repurchase_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each customer's learned chance to buy within thirty days, tested on the latest thirty.

    Writes ``next_chances`` (for the thirty days after the latest order) with
    the ``model`` behind them, and returns the test: the chance as it would
    have been given thirty days ago, beside who bought.
    """
    out = out_dir or default_output(spark, "repurchase_scores", tables_dir)
    visits = saved(repurchase.customer_visits(sales_of(spark, tables_dir)))
    latest = repurchase.learn_repurchase(visits, 0)
    if latest is not None:
        latest.write().overwrite().save(f"{out}/model")
    repurchase.score_repurchase(visits, latest, 0).drop("bought").write.mode("overwrite").parquet(f"{out}/next_chances")
    return repurchase.score_repurchase(visits, repurchase.learn_repurchase(visits, 1), 1)
