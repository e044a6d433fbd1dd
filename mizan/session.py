"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session needs for correct results: UTC wall-clock
# timestamps and no web UI.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Settings that keep the plans adaptive at scale: AQE re-plans joins,
# coalesces small shuffle partitions and splits skewed ones.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "mizan",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist state (stream checkpoints, history tables, report
    tables) default to sub-folders of it, so every executor can reach them.
    Only a local-mode session with no such folder gets a fresh one of its
    own; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mizan-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def default_output(spark: SparkSession, job: str, source: str) -> str:
    """Default output folder of a writing job: under the shared folder, per
    job and per input location, so state such as a stream checkpoint or the
    list of landed files never carries over from one input to another."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/mizan/{job}/{digest}"


def saved(df: DataFrame) -> DataFrame:
    """The frame written once to a new table in the shared folder and read back.

    For summaries that several parts of a report read: they are computed once,
    and a lost executor costs no second pass over the lines."""
    path = f"{shared_dir(df.sparkSession)}/mizan/saved/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_utc(spark: SparkSession) -> None:
    """Order times are wall-clock texts without a zone; every day boundary
    and 24-hour period in the reports is computed in UTC, so the jobs pin
    the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
