"""Rule-based alerts, badges and business findings.

The rules read one-row facts (the KPI row, the churn summary, the return
rate, the strongest revenue drop, the breakdown extremes). The lines are read
once, into a saved summary (see :mod:`mizan.operators.summaries`); each fact is
a scalar subquery over it. The rules are a fixed array of conditional structs
that is compacted and expanded into rows, so nothing is collected to the
driver between the aggregates and the findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.functions.numeric import ratio
from mizan.operators import breakdowns, customers, kpis, timeseries
from mizan.operators.common import scalar
from mizan.operators.summaries import dimension_totals, order_days, totals_by
from mizan.plans.prepare import has
from mizan.session import saved

# Status words that mark a returned, refunded or cancelled line (lower-cased
# contains), in English and Arabic.
RETURN_PATTERN = "return|refund|cancel|مرتجع|إلغاء|استرجاع"

_DEC = "decimal(24,4)"


def returned_line(sales: DataFrame) -> tuple[str, Column] | None:
    """Whether a line was returned, refunded or cancelled, and the column
    that tells: the status, else a refund reason; None without either."""
    if has(sales, "order_status"):
        return "status", F.lower(F.coalesce("order_status", F.lit(""))).rlike(RETURN_PATTERN)
    if has(sales, "refund_reason"):
        return "refund_reason", F.col("refund_reason").isNotNull()
    return None


def return_rate(sales: DataFrame) -> DataFrame:
    """Percent of lines returned, refunded or cancelled by their status;
    with no status column, percent of lines carrying a refund reason."""
    found = returned_line(sales)
    if found is None:
        return sales.limit(0).select(F.lit(None).cast("string").alias("basis"),
                                     F.lit(None).cast("double").alias("rate_pct"))
    basis, hit = found
    row = sales.agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("lines"))
    return row.select(F.lit(basis).alias("basis"),
                      ratio("hits", "lines", 1, 100, F.lit(0.0)).alias("rate_pct"))


def _alert(code: str, level: Column | str, value: Column) -> Column:
    lvl = F.lit(level) if isinstance(level, str) else level
    return F.struct(F.lit(code).alias("code"), lvl.alias("level"), value.cast("double").alias("value"))


def alert_feed(sales: DataFrame, critical_churn: float = 50, warning_churn: float = 35,
               returns_warning: float = 10) -> DataFrame:
    """Alerts on churn, the sharpest revenue drop and returns; one ``ok``
    row when none fires.

    The churn rate is the KPI row's, replaced by the high-risk share of the
    churn scores when it is 0. The drop is the first ``drop`` among the
    revenue anomalies in their order (largest |z| first).
    """
    found = returned_line(sales)
    facts = saved(order_days(sales.withColumn("returned", found[1] if found else F.lit(False)), F.count_if("returned").alias("returned")))
    # Only the churn rate of the KPI row is needed: the activity aggregate.
    activity = customers.customer_activity(facts)
    high_pct = scalar(customers.churn_summary(customers.churn_risk_scores(facts)).select("high_risk_pct"))
    anomalies = timeseries.revenue_anomalies(facts).where(F.col("direction") == "drop")
    drop = scalar(anomalies.agg(F.min_by(F.struct("z_score", "severity"),
                                         F.struct(-F.abs("z_score"), F.col("day")))))
    rate = scalar(facts.agg(F.sum("returned").alias("hits"), F.sum("lines").alias("lines"))
                  .select(ratio("hits", "lines", 1, 100, F.lit(0.0))))

    churn = F.when(F.col("churn_rate") == 0, F.coalesce(high_pct, F.lit(0.0))).otherwise(F.col("churn_rate"))
    rules = F.array(
        F.when(churn >= critical_churn, _alert("churn", "critical", churn))
         .when(churn >= warning_churn, _alert("churn", "warning", churn)),
        F.when(drop.isNotNull(), _alert(
            "revenue_drop", F.when(drop["severity"] == "high", "critical").otherwise("warning"),
            drop["z_score"])),
        F.when(rate >= returns_warning, _alert("returns", "warning", rate)),
    )
    fired = F.array_compact(rules)
    ok = F.array(_alert("ok", "ok", F.lit(None)))
    return activity.select(F.inline(F.when(F.size(fired) > 0, fired).otherwise(ok)))


def health_badges(kpi_row: DataFrame, good_repeat: float = 30, warn_churn: float = 40) -> DataFrame:
    """Badges for a KPI row: repeat rate good above ``good_repeat``; churn a
    warning above ``warn_churn``."""
    rows = F.array(
        F.struct(F.lit("repeat_customer_rate").alias("metric"), F.col("repeat_customer_rate").alias("value"),
                 F.when(F.col("repeat_customer_rate") > good_repeat, "good").otherwise("warn").alias("status")),
        F.struct(F.lit("churn_rate").alias("metric"), F.col("churn_rate").alias("value"),
                 F.when(F.col("churn_rate") > warn_churn, "warn").otherwise("good").alias("status")))
    return kpi_row.select(F.inline(rows))


def kpi_health(sales: DataFrame, good_repeat: float = 30, warn_churn: float = 40) -> DataFrame:
    """Dashboard badges for the repeat rate and the churn rate."""
    return health_badges(kpis.kpi_summary(sales), good_repeat, warn_churn)


def _top_products_facts(sales: DataFrame) -> DataFrame:
    """One row over the ten best products: how many, the first and second,
    and the top three's summed rounded revenue."""
    top = breakdowns.top_products(sales)
    order = F.struct(-F.col("revenue"), F.col("product_name"))
    # At most ten rows: the list is bounded by the top-k above it.
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(order.alias("o"), "product_name", "revenue")))
                     .alias("r"))
    top3 = F.aggregate(F.slice("r", 1, 3), F.lit(0).cast(_DEC),
                       lambda acc, x: (acc + x["revenue"].cast(_DEC)).cast(_DEC))
    return ranked.select(
        F.size("r").alias("n"),
        F.col("r")[0]["product_name"].alias("top_product"),
        F.col("r")[0]["revenue"].alias("top_revenue"),
        F.col("r")[1]["product_name"].alias("second_product"),
        top3.alias("top3"))


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """The best product and the top three's share of total revenue; no row
    with fewer than three products."""
    facts = _top_products_facts(sales)
    total = scalar(sales.agg(F.round(F.sum("total"), 2)))
    return facts.where(F.col("n") >= 3).select(
        "top_product", "top_revenue", F.col("top3").cast("double").alias("top3_revenue"),
        ratio("top3", total, 1, 100, F.lit(0.0)).alias("top3_pct"))


def latest_month_growth(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """The last observed month against the one before it (rounded
    revenues); no row with fewer than ``min_months`` months or no change."""
    months = breakdowns.monthly_revenue(sales)
    # One row per observed month: a calendar-sized list.
    arr = months.agg(F.sort_array(F.collect_list(F.struct("month", "revenue"))).alias("m"))
    n = F.size("m")
    last, prev = F.col("m")[n - 1], F.col("m")[n - 2]
    out = arr.where(n >= min_months).select(
        last["month"].alias("month"), last["revenue"].alias("revenue"), prev["revenue"].alias("previous"))
    return out.where(F.col("revenue") != F.col("previous")).select(
        "month", "revenue", "previous",
        ratio(F.abs(F.col("revenue").cast(_DEC) - F.col("previous").cast(_DEC)), "previous", 1, 100,
              F.lit(0.0)).alias("change_pct"),
        F.when(F.col("revenue") > F.col("previous"), "up").otherwise("down").alias("direction"))


def _extremes(members: DataFrame, key: str, dimension: str, flag: Column) -> DataFrame:
    order = F.struct(-F.col("revenue"), F.col(key))
    row = members.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(key, order).alias("best"), F.min_by("revenue", order).alias("best_revenue"),
        F.max_by(key, order).alias("worst"), F.max_by("revenue", order).alias("worst_revenue"))
    return row.where(F.col("n") >= 2).select(
        F.lit(dimension).alias("dimension"), "best", "best_revenue", "worst", "worst_revenue",
        flag.alias("flagged"))


def dimension_extremes(sales: DataFrame, category_gap: float = 3.0) -> DataFrame:
    """Best and worst category and region by rounded revenue. Categories
    are flagged when the best earns over ``category_gap`` times the worst;
    regions always are."""
    parts = [_extremes(sales.limit(0).select(F.lit("").alias("x"), F.lit(0.0).alias("revenue")), "x", "", F.lit(True))]
    if has(sales, "category"):
        parts.append(_extremes(breakdowns.category_breakdown(sales), "category", "category",
                               F.col("best_revenue") > F.col("worst_revenue") * category_gap))
    if has(sales, "region"):
        parts.append(_extremes(breakdowns.regional_performance(sales), "region", "region", F.lit(True)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _exposure(winback_share: float = 0.1) -> tuple[Column, Column, Column]:
    """Revenue per customer, potential loss and win-back estimate, as
    columns over a KPI row (decimal arithmetic, 2 places each)."""
    rpc = F.when(F.col("total_customers") > 0,
                 F.round(F.col("total_revenue").cast(_DEC) / F.col("total_customers"), 2)).otherwise(0)
    loss = F.round(rpc * F.col("inactive_customers"), 2)
    winback = F.round(loss * F.lit(winback_share).cast("decimal(4,2)"), 2)
    return rpc.cast("double"), loss.cast("double"), winback.cast("double")


def inactive_revenue_exposure(sales: DataFrame, winback_share: float = 0.1) -> DataFrame:
    """Revenue per customer, times the inactive customers, and the share a
    win-back campaign might recover."""
    rpc, loss, winback = _exposure(winback_share)
    return kpis.kpi_summary(sales).select(rpc.alias("revenue_per_customer"), loss.alias("potential_loss"),
                                          winback.alias("winback_estimate"))


def _finding(section: str, code: str, subject: Column | None, value: Column | None,
             priority: str | None = None) -> Column:
    return F.struct(
        F.lit(section).alias("section"), F.lit(code).alias("code"),
        (subject if subject is not None else F.lit(None)).cast("string").alias("subject"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        F.lit(priority).cast("string").alias("priority"))


def sales_insights(sales: DataFrame) -> DataFrame:
    """Findings in three sections, as typed rows instead of prose.

    insights: revenue per customer, average order value, repeat rate
    (strong above 30), the best product and the top three's share, the last
    month's change, the strongest and weakest category. problems: churn
    above 50 (severe, with the revenue at stake) or above 30, repeat rate
    under 25, under 1.5 items per order, a category gap over 3x, the region
    gap; or one ``none`` row. actions: win back inactive customers and
    cross-sell (high priority), then promote the top two products and
    develop the weakest category and region (medium). Rules whose columns the
    table lacks are left out.
    """
    known = {role for role in ("date", "customer_id", "order_id", "quantity", "product", "category", "region") if has(sales, role)}
    totals = saved(dimension_totals(sales))
    k = kpis.kpi_summary(totals_by(totals, "order"))
    churn, repeat = F.col("churn_rate"), F.col("repeat_customer_rate")
    rpc, potential_loss, winback = _exposure()
    insights, problems, actions = [], [], []
    if {"customer_id", "date"} <= known:
        insights.append(_finding("insights", "revenue_per_customer", None, rpc))
        problems.append(F.when(churn > 50, _finding("problems", "churn_severe", None, potential_loss))
                        .when(churn > 30, _finding("problems", "churn_moderate", None, churn)))
        actions.append(_finding("actions", "win_back", None, winback, "high"))
        if "order_id" in known:
            insights.append(F.when(repeat > 30, _finding("insights", "repeat_rate_strong", None, repeat))
                            .otherwise(_finding("insights", "repeat_rate_weak", None, repeat)))
            problems.append(F.when(repeat < 25, _finding("problems", "low_repeat_rate", None, repeat)))
    if "order_id" in known:
        insights.append(_finding("insights", "avg_order_value", None, F.col("avg_order_value")))
    if {"order_id", "quantity"} <= known:
        items = F.col("avg_items_per_order")
        problems.append(F.when(items < 1.5, _finding("problems", "small_baskets", None, items)))
        actions.append(_finding("actions", "cross_sell", None, items, "high"))
    if "product" in known:
        top = scalar(_top_products_facts(totals_by(totals, "product")).select(F.struct("*")))
        has_top = top.isNotNull() & (top["n"] >= 1)
        top3_pct = ratio(top["top3"], F.col("total_revenue"), 1, 100, F.lit(0.0))
        insights += [F.when(has_top, _finding("insights", "top_product", top["top_product"], top["top_revenue"])),
                     F.when(has_top & (top["n"] >= 3), _finding("insights", "top3_share", None, top3_pct))]
        actions.append(F.when(has_top & (top["n"] >= 2), _finding(
            "actions", "promote_top_products", F.concat_ws(" | ", top["top_product"], top["second_product"]), None, "medium")))
    if "date" in known:
        growth = scalar(latest_month_growth(totals_by(totals, "month")).select(F.struct("*")))
        insights.append(
            F.when(growth.isNotNull() & (growth["direction"] == "up"),
                   _finding("insights", "revenue_growth", growth["month"], growth["change_pct"]))
            .when(growth.isNotNull(), _finding("insights", "revenue_decline", growth["month"], growth["change_pct"])))
    if "category" in known:
        cat = scalar(dimension_extremes(totals_by(totals, "category")).select(F.struct("*")))
        insights += [F.when(cat.isNotNull(), _finding("insights", "strongest_category", cat["best"], cat["best_revenue"])),
                     F.when(cat.isNotNull(), _finding("insights", "weakest_category", cat["worst"], cat["worst_revenue"]))]
        problems.append(F.when(cat.isNotNull() & cat["flagged"],
                               _finding("problems", "category_concentration", cat["best"], cat["best_revenue"])))
        actions.append(F.when(cat.isNotNull(), _finding("actions", "develop_category", cat["worst"], cat["worst_revenue"], "medium")))
    if "region" in known:
        reg = scalar(dimension_extremes(totals_by(totals, "region")).select(F.struct("*")))
        problems.append(F.when(reg.isNotNull() & reg["flagged"],
                               _finding("problems", "regional_gap", reg["worst"], reg["worst_revenue"])))
        actions.append(F.when(reg.isNotNull(), _finding("actions", "develop_region", reg["worst"], reg["worst_revenue"], "medium")))
    none = _finding("problems", "none", None, None)

    def fired(rules: list[Column]) -> Column:
        # The typed empty row keeps the array's type where no rule applies.
        return F.array_compact(F.array(*rules, F.when(F.lit(False), none)))

    found = fired(problems)
    rows = F.concat(fired(insights), F.when(F.size(found) > 0, found).otherwise(F.array(none)), fired(actions))
    return k.select(F.inline(rows))
