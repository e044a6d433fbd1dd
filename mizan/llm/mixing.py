"""Mix sources to target sizes by entropy balancing.

Every source gets a target number of words. The rates at which its documents
enter the mix are those closest to one copy each (in bounded entropy, between
none and ``CAP`` copies) whose words add up to the target. They have the form
``CAP * sigmoid(tilt * size)``: an exponential tilt of the odds, with one tilt
per source, found by Newton steps on the convex dual. Every step is one
aggregation over (source, size) counts, not over documents.

Rates become whole copies without chance: along a source's documents ordered
by size, copies follow the running sum of rates, so the mix keeps each
source's spread of lengths. What the words then miss of the target is made up
by a copy more or less of the source's shortest documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mizan.llm.graph import saved

CAP = 2
WEIGHTS = (3, 1, 2)
TOTAL = 1.5
RANK_PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """Target of each source: ``total`` times all sizes, shared by weight, no
    more than ``CAP`` times a source's own size; what that leaves goes to the
    others by weight.

    ``sizes`` has ``source_key`` and ``source_size``, one row per source.
    Sources fill up in the order of size by weight, so the share at which the
    others stop follows from running sums."""
    if not 0 <= total <= CAP:
        raise ValueError(f"total must lie between 0 and {CAP}")
    # The key of the null source sorts first but takes its weight last.
    place = F.row_number().over(Window.orderBy(F.col("source_key") == "", "source_key"))
    order = Window.orderBy("full_at", "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((place - 1) % len(weights) + 1).cast("int")))
              .withColumn("full_at", CAP * F.col("source_size") / F.col("weight"))
              .withColumn("level", (total * F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum(CAP * F.col("source_size")).over(before), F.lit(0)))
                          / F.sum("weight").over(onward)))
    stop = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "source_key", "level"))).over(everything)["level"]
    return (shares.withColumn("stop", stop)
            .select("source_key", "source_size",
                    F.least(CAP * F.col("source_size"), F.coalesce(F.col("weight") * F.col("stop"), F.lit(float("inf")))).alias("target")))


def _rate(tilt: Column, size: Column) -> Column:
    return F.when(tilt.isNull(), F.lit(float(CAP))).otherwise(CAP / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), tilt * size)))))


def balance(counts: DataFrame, targets: DataFrame, precision: float = 1e-3, steps: int = 15) -> DataFrame:
    """The tilt of each source for which its rates add up to the target, to
    ``precision`` of its size; sources that need the full number of copies are
    left out. ``counts`` has ``source_key``, ``size`` and ``documents``.

    The steps compare log-odds of what is taken and what is wanted. These run
    nearly straight in the tilt, so a few steps do even for nearly full sources.
    """
    open_targets = targets.where(F.col("target") < CAP * F.col("source_size") * (1 - 1e-9))
    scaled = saved(counts.where("size > 0").join(open_targets, "source_key"))
    tilts = open_targets.select("source_key", F.lit(0.0).alias("tilt"))
    for _ in range(steps):
        size = F.col("size") / F.col("source_size")
        rate = _rate(F.col("tilt"), F.col("size"))
        sums = scaled.join(tilts, "source_key").groupBy("source_key").agg(
            F.first("tilt").alias("tilt"), F.first(F.col("target") / F.col("source_size")).alias("wanted"),
            F.sum(F.col("documents") * rate * size).alias("taken"),
            F.sum(F.col("documents") * rate * (1 - rate / CAP) * size * F.col("size")).alias("slope"))
        odds = F.ln(F.col("wanted") / (CAP - F.col("wanted"))) - F.ln(F.col("taken") / (CAP - F.col("taken")))
        step = odds * F.col("taken") * (CAP - F.col("taken")) / (CAP * F.col("slope"))
        done = F.abs(F.col("wanted") - F.col("taken")) < precision
        tilts = saved(sums.select("source_key", done.alias("done"), F.when(done, F.col("tilt")).otherwise(F.col("tilt") + step).alias("tilt")))
        if tilts.where("not done").isEmpty():
            break
    return tilts.select("source_key", "tilt")


def whole_copies(counts: DataFrame, targets: DataFrame, tilts: DataFrame) -> DataFrame:
    """Copies that the documents of each source and size get together."""
    by_size = Window.partitionBy("source_key").orderBy("size")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    source = Window.partitionBy("source_key")
    size = F.greatest("size", F.lit(1))
    rates = (counts.join(targets, "source_key").join(tilts, "source_key", "left")
             .withColumn("sum", F.sum(F.col("documents") * _rate(F.col("tilt"), F.col("size"))).over(by_size))
             .withColumn("copies", F.round("sum").cast("long") - F.coalesce(F.lag(F.round("sum").cast("long")).over(by_size), F.lit(0)))
             .withColumn("copies", F.greatest(F.lit(0), F.least("copies", CAP * F.col("documents"))))
             .withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
             .withColumn("free", F.when(F.col("missing") > 0, CAP * F.col("documents") - F.col("copies")).otherwise(F.col("copies"))))
    left = F.abs("missing") - F.coalesce(F.sum(F.col("free") * F.col("size")).over(before), F.lit(0))
    change = F.greatest(F.lit(0), F.least("free", F.floor(left / size))) * F.signum("missing").cast("long")
    return rates.select("source_key", "size", "documents", "source_size", "target",
                        F.when(F.col("size") > 0, F.col("copies") + change).otherwise(F.col("copies")).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """How many copies of each document a mix takes in which sources have
    their target sizes.

    Reads ``doc_id``, ``text`` and ``source``. Sources, ordered by code point
    with null last, take ``weights`` in turn. Returns one row per input row:
    ``doc_id``, ``row_key`` (hash of id and text), ``size`` (words), ``source_size``, ``target`` (words of its
    source in the mix), ``copies`` and ``taken`` (words). A null or empty text
    has size 0 and takes no words; repeated rows each count. Reruns agree.
    """
    sized = saved(docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("part", F.pmod("row_key", F.lit(RANK_PARTS))))
    parts = saved(sized.groupBy("source_key", "size", "part").agg(F.count("*").alias("documents")))
    counts = parts.groupBy("source_key", "size").agg(F.sum("documents").alias("documents"))
    targets = saved(source_targets(counts.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights, total))
    copies = whole_copies(counts, targets, balance(saved(counts), targets))
    # Documents of one source and size share its copies evenly; the first few
    # by a running number take one more. The number runs over hash parts, so
    # no task ranks a whole group.
    ahead = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("source_key", "size", "part", F.coalesce(F.sum("documents").over(ahead), F.lit(0)).alias("offset"))
    shares = offsets.join(copies, ["source_key", "size"])
    rank = F.col("offset") + F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("row_key"))
    each = F.floor(F.col("copies") / F.col("documents")) + (rank <= F.col("copies") % F.col("documents")).cast("long")
    return (sized.join(shares, ["source_key", "size", "part"]).withColumn("copies", each)
            .select("doc_id", "row_key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that each document gives to a training mix half as large
    again as the corpus, with sources weighted 3, 1 and 2 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
