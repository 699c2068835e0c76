"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC.

    Local business days are computed with explicit zones; parsing wall-clock
    text and rendering timestamps assume a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", app: str = "stocksense", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with AQE, UTC and no web UI; used by the command line and tests."""
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return use_utc(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names (``spark.checkpoint.dir``), if any.

    When the setting is present but the context has no folder yet, the
    context is pointed at it so ``checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
    return named


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate tables that the driver and all executors reach.

    It is the one that the cluster names in ``spark.checkpoint.dir``.  Only a
    local session, whose executors share the machine, may go without.
    """
    named = checkpoint_dir(spark)
    if named:
        return named
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("name a folder that all executors share in spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stocksense-"))
    return spark.sparkContext.getCheckpointDir()


def cluster_settings(input_bytes: int, executor_cores: int, target_partition_bytes: int = 128 << 20) -> dict:
    """Session settings sized for a large input.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (never fewer than twice the cores) and AQE coalesces them at run
    time; scans split at the same size, and skewed join partitions are split
    once they exceed five times the median.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    size = f"{target_partition_bytes // (1 << 20)}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def apply_settings(spark: SparkSession, settings: dict) -> SparkSession:
    """Apply runtime SQL settings to a running session."""
    for k, v in settings.items():
        spark.conf.set(k, v)
    return spark
