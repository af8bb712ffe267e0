"""Structured Streaming jobs over landing folders of export files.

Each export file is read with the feed's declared schema as it lands. Silver
transforms are row-wise, so the readings and alarms streams keep no state and
accept late rows. The monthly energy stream keeps two pieces of state: the
reading ids seen (each reading counts once however often it is re-sent) and
the running totals. Checkpoints make every stream restartable with no file
lost or loaded twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantledger.functions import measures as M
from plantledger.functions.aggregates import SCALE, scaled
from plantledger.plans import silver_events as SE
from plantledger.schemas import ALARMS, READINGS

log = logging.getLogger(__name__)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, landing_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def readings_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                    max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Clean readings file by file into a Parquet table (exactly-once file sink)."""
    rows = _source(spark, landing_dir, READINGS, max_files)
    silver = SE.clean_readings(rows, run_ts=None).withColumn("_silver_load_ts", F.current_timestamp())
    writer = silver.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink_dir)
    return _trigger(writer.outputMode("append"), available_now).start()


def alarms_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                  metrics_dir: str, max_files: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Clean alarms file by file; count alarms resolved before raised per micro-batch.

    Each micro-batch is written to its own ``batch=<id>`` folder in overwrite
    mode, so a batch replayed after a restart replaces its own output.
    """
    rows = _source(spark, landing_dir, ALARMS, max_files)
    silver = SE.clean_alarms(rows, run_ts=None).withColumn("_silver_load_ts", F.current_timestamp())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")
        reversed_count = SE.reversed_alarms(batch).agg(F.count(F.lit(1)).alias("reversed_alarms"))
        reversed_count.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{metrics_dir}/batch={batch_id}")
        n = reversed_count.first()[0]
        if n:
            log.warning("micro-batch %s: %s alarms resolved before they were raised", batch_id, n)

    writer = silver.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_batches(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows written by a per-batch sink, without the batch folder column."""
    return spark.read.parquet(sink_dir).drop("batch")


def monthly_energy_stream(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running energy per plant and month over distinct readings.

    ``dropDuplicates`` on the reading id keeps every id seen in the state
    store (RocksDB when the session has no other provider), so re-sent and
    late readings count exactly once and late ones still reach their month.
    Totals are sums of scaled integers, exact in any arrival order. Each
    micro-batch writes the updated totals as a new version of the result.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = _source(spark, landing_dir, READINGS, max_files)
    readings = SE.clean_readings(rows, run_ts=None).where(
        F.col("plant_id").isNotNull() & F.col("reading_timestamp").isNotNull()
    ).select("reading_id", "plant_id", M.year_month("reading_timestamp").alias("reading_ym"), "energy_mwh")
    totals = readings.dropDuplicates(["reading_id"]).groupBy("plant_id", "reading_ym").agg(
        F.sum(scaled("energy_mwh")).alias("_e"), F.count(F.lit(1)).alias("readings")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "plant_id", "reading_ym",
            (F.col("_e").cast("double") / F.lit(float(SCALE))).alias("total_energy_mwh"),
            "readings", F.lit(batch_id).cast("bigint").alias("_batch"),
        ).write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_monthly_energy(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current totals: for each plant-month, the row of the latest micro-batch that updated it."""
    updates = spark.read.parquet(result_dir).drop("batch")
    return (
        updates.groupBy("plant_id", "reading_ym")
        .agg(F.max_by(F.struct("total_energy_mwh", "readings"), F.col("_batch")).alias("_r"))
        .select("plant_id", "reading_ym", "_r.total_energy_mwh", "_r.readings")
    )
