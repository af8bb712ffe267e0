"""Session settings the jobs rely on.

Jobs receive a session from the caller; ``configure`` only fills in settings
that are unset, so a cluster's own configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.mergeSchema": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # All times are UTC; this one is not optional.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: lineage cuts and streaming checkpoints must go to
    storage every executor and restart can reach, never a node-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return path


def local_session(app: str = "plantledger", cores: int | str = "*", checkpoint: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and local runs.

    ``checkpoint`` is used only when the environment does not already name
    ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # One machine lists files faster itself than through a listing job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if checkpoint and not configured:
        # Only where the environment names no shared checkpoint folder.
        spark.conf.set("spark.checkpoint.dir", checkpoint)
        spark.sparkContext.setCheckpointDir(checkpoint)
    return configure(spark)
