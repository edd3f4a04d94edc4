"""Session helpers: building a session, and where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.peakcast.output.dir"


def build_session(master: str = "local[*]", app: str = "peakcast",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE is on so joins whose small side proves small at run time are broadcast
    and skewed shuffle partitions are split; the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``spark.peakcast.output.dir`` when set, else the session's warehouse
    folder; on a cluster both name shared storage.  A ``file:`` address may do
    so too: every machine can have the same folder mounted.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the output root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Later stages then read the saved blocks instead of recomputing the plan,
    and a lost executor costs only a re-read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_tag() -> str:
    """A fresh name for folders one run writes (stream checkpoints, scratch)."""
    return uuid.uuid4().hex[:12]
