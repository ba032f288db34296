"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession


def local_session(app: str = "farthing", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """Build (or reuse) a local session with the settings the pipeline expects.

    The pipeline needs a UTC session clock (instants are only used for the
    load clock and the watermark), ANSI casts (bad fee text must fail, not turn
    into NULL) and adaptive execution (runtime broadcast conversion, partition
    coalescing and skew-join splitting for the busy merchant wallet).
    """
    builder = SparkSession.builder
    if not SparkConf().contains("spark.master"):  # spark-submit names the master of a cluster
        builder = builder.master(f"local[{cores}]")
    return (
        builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .getOrCreate()
    )


def shared_work_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder (``spark.checkpoint.dir``).

    On a cluster this is set by the deployment to a shared file system, and
    every written intermediate or scratch table goes below it. Only when it is
    unset (a local session, a test) is a fresh local folder created and set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="farthing-work-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
