"""The chance that a customer buys again within thirty days, learned from the past.

Time runs backwards in periods of 30 days from the latest order. At the start
of each period every customer who has bought before is one example: what was
known of them then, and whether they bought during the period. A logistic
regression learns from three such periods and is applied to the next one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.operators.common import non_null, scalar
from mizan.operators.demand import season_lift
from mizan.plans.prepare import require

PERIOD = 30
# Three periods are the quarter that the season is measured against.
LEARNED_PERIODS = 3
DAY_MICROS = 86_400_000_000
FEATURES = ("since_last", "since_first", "visits", "recent_visits", "rate", "spend")


def customer_visits(sales: DataFrame) -> DataFrame:
    """Spend per customer and day; ``age`` counts whole 24-hour days back from
    the latest order time of the whole table. A guest account is one customer
    and has one row a day, however many lines it holds."""
    require(sales, "customer_id", "date")
    latest = scalar(sales.agg(F.unix_micros(F.max(F.col("order_ts").cast("timestamp")))))
    age = F.floor((latest - F.unix_micros(F.col("order_ts").cast("timestamp"))) / DAY_MICROS).cast("int")
    spend = F.sum("total") if "total" in sales.columns else F.lit(0)
    return non_null(sales, "customer_id").groupBy("customer_id", age.alias("age")).agg(spend.cast("double").alias("spend"))


def customer_examples(visits: DataFrame, periods: list[int]) -> DataFrame:
    """One row per customer and period start at which they had bought before:
    the features known then and ``bought``, whether they did in the period.

    Period ``k`` starts ``30 * k`` days before the latest order, so the one of
    0 lies ahead and nobody has bought in it yet.
    """
    start = F.col("period") * PERIOD
    age = F.col("age") - start
    seen = visits.withColumn("period", F.explode(F.array(*[F.lit(k) for k in periods]))).where(age >= -PERIOD)
    past = age >= 0
    per = seen.groupBy("customer_id", "period").agg(
        F.min(F.when(past, age)).alias("last"), F.max(F.when(past, age)).alias("first"),
        F.count_if(past).alias("n"), F.count_if(past & (age < 3 * PERIOD)).alias("recent"),
        F.sum(F.when(past, F.col("spend"))).alias("spent"), (F.count_if(~past) > 0).alias("bought"))
    return per.where("n > 0").select(
        "customer_id", "period", "bought",
        F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"), F.log1p("n").alias("visits"),
        F.log1p("recent").alias("recent_visits"), F.log(F.col("n") / (F.col("first") + PERIOD)).alias("rate"),
        F.log1p(F.greatest(F.coalesce("spent", F.lit(0.0)), F.lit(0.0))).alias("spend"))


def learn_repurchase(visits: DataFrame, period: int) -> PipelineModel | None:
    """A model for the period ``period``, from the three before it alone;
    None if no customer had bought before any of those."""
    past = [period + i for i in range(1, LEARNED_PERIODS + 1)]
    examples = customer_examples(visits, past).withColumn("label", F.col("bought").cast("double"))
    if examples.isEmpty():
        return None
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
              LogisticRegression(family="binomial", regParam=1e-4, maxIter=50)]
    return Pipeline(stages=stages).fit(examples)


def _in_season(chance: Column, lift: Column) -> Column:
    """The chance when visits come ``lift`` times as often."""
    return 1 - F.pow(1 - chance, lift)


def score_repurchase(visits: DataFrame, model: PipelineModel | None, period: int) -> DataFrame:
    """Each customer's ``probability`` to buy in a period, and whether they
    ``bought``. The season comes from the same days a year earlier. Without a
    model, for want of history, every chance is 0.5."""
    examples = customer_examples(visits, [period])
    if model is None:
        return examples.select("customer_id", F.lit(0.5).alias("probability"), "bought")
    lift = season_lift(visits, F.lit(1), period * PERIOD)
    chance = vector_to_array("probability")[1]
    return model.transform(examples).select("customer_id", _in_season(chance, lift).alias("probability"), "bought")
