"""A live log of plant outages over a stream of export files, corrected as late readings arrive.

Three tables under the store folder, each smaller than the one before:

* ``readings`` holds each reading id once, as the first export that has it states it. A micro-batch looks
  its ids up in that one column and adds those not stored yet, so a reading of any age counts once;
* ``runs`` holds each plant's runs of times up or down within a day. A micro-batch works out anew only the
  days its new readings fall on;
* ``log`` joins the runs of all days into outages. A plant has few runs a day.

Every micro-batch writes its own ``batch=<id>`` folders in overwrite mode and reads none of a later
one, so a batch replayed after a stop replaces what it left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantledger.functions import measures as M
from plantledger.schemas import READINGS
from plantledger.streaming.file_streams import _source, _trigger

READING = "reading_id string, export_file string, plant_id string, at timestamp, up int, batch bigint, day date"
RUN = "plant_id string, day date, first_at timestamp, down boolean, readings bigint, batch bigint"
OUTAGE = "plant_id string, offline_from timestamp, back_at timestamp, offline_readings bigint, batch bigint"


def _runs(rows: DataFrame, part: list[str], at: str) -> DataFrame:
    """Rows of each ``part`` joined while ``down`` stays the same: when a run begins, and its readings."""
    order = Window.partitionBy(*part).orderBy(at)
    turned = rows.withColumn("_turned", ~F.col("down").eqNullSafe(F.lag("down").over(order)))
    return (turned.withColumn("_run", F.count_if("_turned").over(order)).groupBy(*part, "_run")
            .agg(F.min(at).alias("first_at"), F.first("down").alias("down"), F.sum("readings").alias("readings")).drop("_run"))


def first_stated(readings: DataFrame) -> DataFrame:
    """Each reading id once, as the first export by name states it."""
    order = Window.partitionBy("reading_id").orderBy("export_file", "plant_id", "at", "up")
    # Dealt out first, so that whole rows are sorted once only.
    return readings.repartition("reading_id").withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def not_stored(new: DataFrame, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings whose id is not stored yet. Stored ids are first cut down to those of the batch, which Spark broadcasts if it is small."""
    again = stored.select("reading_id").join(batch.select("reading_id"), "reading_id", "left_semi")
    return new.join(again, "reading_id", "left_anti")


def day_runs(readings: DataFrame) -> DataFrame:
    """Each plant's runs within a day. A plant is down at a time if all its readings of that time are offline."""
    times = readings.groupBy("plant_id", "day", "at").agg((F.max("up") == 0).alias("down"), F.count(F.lit(1)).alias("readings"))
    return _runs(times, ["plant_id", "day"], "at")


def joined_outages(runs: DataFrame) -> DataFrame:
    """Outages from the runs of all days; one that nothing ended yet has no ``back_at``."""
    whole = _runs(runs, ["plant_id"], "first_at").withColumn(
        "back_at", F.lead("first_at").over(Window.partitionBy("plant_id").orderBy("first_at")))
    return whole.where("down").select("plant_id", F.col("first_at").alias("offline_from"), "back_at", F.col("readings").alias("offline_readings"))


def outage_log_stream(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the log under ``store`` current with the export files that land in ``landing_dir``.

    Exports have to land in the order of their names, as a reading counts as the first of them
    states it; readings themselves may come as late as they like. Readings without plant or time
    are left out.
    """
    rows = _source(spark, landing_dir, READINGS, max_files).where("plant_id is not null and reading_timestamp is not null").select(
        "reading_id", "export_file", "plant_id", F.col("reading_timestamp").alias("at"), M.availability_flag("status").cast("int").alias("up"))

    def write_batch(batch: DataFrame, number: int) -> None:
        def table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{store}/{name}").where(F.col("batch") <= number)

        new = first_stated(batch)
        if number > 0:
            new = not_stored(new, batch, table("readings", READING).where(F.col("batch") < number))
        # Rebalancing gives a small day one file and splits a large one over several tasks.
        new.withColumn("day", F.to_date("at")).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
            f"{store}/readings/batch={number}")
        stored = table("readings", READING)
        days = [row.day for row in stored.where(F.col("batch") == number).select("day").distinct().collect()]
        known = stored.where(F.col("day").isin(days))
        day_runs(known).write.mode("overwrite").parquet(f"{store}/runs/batch={number}")
        newest = F.max("batch").over(Window.partitionBy("plant_id", "day"))
        runs = table("runs", RUN).withColumn("_newest", newest).where("batch = _newest")
        joined_outages(runs).write.mode("overwrite").parquet(f"{store}/log/batch={number}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_outage_log(spark: SparkSession, store: str) -> DataFrame:
    """The log as the latest micro-batch left it."""
    log = spark.read.schema(OUTAGE).parquet(f"{store}/log")
    latest = log.select(F.max("batch")).first()[0]
    return log.where(F.col("batch") == F.lit(latest)).drop("batch")
