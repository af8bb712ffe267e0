"""Plant outages seen in telemetry, and the equipment alarms raised while a plant went down.

A plant is down at a time if all its readings of that time are offline. An outage is a longest
run of times at which it is down. A busy plant may hold a third of all readings, so runs are
found day by day, and what a day needs to know of the days before comes from a table with one
row per plant and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantledger.functions import measures as M
from plantledger.plans import silver_events as SE


def plant_times(raw_readings: DataFrame) -> DataFrame:
    """Whether each plant was down at each time it reported, and from how many readings.

    Readings without plant or time are left out; a reading sent several times counts as its first export states it.
    """
    rows = raw_readings.where("plant_id is not null and reading_timestamp is not null").select(
        "reading_id", "export_file", "plant_id", F.col("reading_timestamp").alias("at"), M.availability_flag("status").alias("up"))
    return SE.earliest_per_key(rows, "reading_id", "export_file").groupBy("plant_id", "at").agg(
        (F.max("up") == 0).alias("down"), F.count(F.lit(1)).alias("readings"))


def outages(times: DataFrame) -> DataFrame:
    """One row per outage: ``offline_from``, ``last_running`` (the time before), ``back_at`` (the time after) and ``offline_readings``.

    An outage that no later reading ended has no ``back_at``; one that began with the plant's first reading no ``last_running``.
    """
    within = Window.partitionBy("plant_id", "day").orderBy("at")
    rows = times.withColumn("day", F.to_date("at")).withColumns({
        "before": F.lag("at").over(within), "was_down": F.lag("down").over(within)}).withColumn(
        "turned", F.when(F.col("down") != F.col("was_down"), F.col("at")))
    # The state a plant carries from day to day, and since when.
    days = Window.partitionBy("plant_id").orderBy("day")
    carried = rows.groupBy("plant_id", "day").agg(
        F.min("at").alias("first_at"), F.min_by("down", "at").alias("first_down"), F.max("at").alias("last_at"),
        F.max_by("down", "at").alias("last_down"), F.max("turned").alias("last_turn"))
    carried = carried.withColumns({"day_before": F.lag("last_at").over(days), "down_before": F.lag("last_down").over(days)})
    turned = F.when(~F.col("first_down").eqNullSafe(F.col("down_before")), F.col("first_at"))
    carried = carried.withColumn("opening_turn", turned).withColumn("since_before", F.last(
        F.coalesce("last_turn", "opening_turn"), ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)))

    rows = (rows.join(carried.select("plant_id", "day", "day_before", "down_before", "opening_turn", "since_before"), ["plant_id", "day"])
            .withColumns({"before": F.coalesce("before", "day_before"), "was_down": F.coalesce("was_down", "down_before"),
                          "since": F.coalesce(F.last("turned", ignorenulls=True).over(within), "opening_turn", "since_before")}))
    # The first time up again belongs to the outage that it ends.
    rows = rows.withColumn("was_since", F.coalesce(F.lag("since").over(within), "since_before"))
    outage = F.when(F.col("down"), F.col("since")).when(F.col("was_down"), F.col("was_since"))
    return rows.withColumn("offline_from", outage).where("offline_from is not null").groupBy("plant_id", "offline_from").agg(
        F.min_by("before", "at").alias("last_running"), F.min(F.when(~F.col("down"), F.col("at"))).alias("back_at"),
        F.sum(F.when(F.col("down"), F.col("readings"))).alias("offline_readings"))


def outage_alarms(outages: DataFrame, raw_alarms: DataFrame) -> DataFrame:
    """Alarms raised after a plant last ran and up to the start of its outage, and the critical one that came first.

    An alarm counts as its latest export states it. Outages and alarms meet by plant and
    hour; as a plant's outages do not overlap, each takes few hours and no pair is tried twice.
    """
    hour = lambda at: F.floor(F.unix_timestamp(at) / 3600)
    latest = SE.latest_per_key(raw_alarms.select("alarm_id", "export_file", "plant_id", "equipment_id", "alarm_timestamp", "alarm_code", "severity"),
                               "alarm_id", "export_file")
    alarms = latest.select("alarm_id", F.col("plant_id").alias("_plant"), "equipment_id", "alarm_timestamp", "alarm_code",
                           SE.C.canonical_enum("severity", SE.SEVERITIES, "UNKNOWN").alias("severity"),
                           hour("alarm_timestamp").alias("_hour"))
    starts = outages.where("last_running is not null").select(
        "plant_id", "offline_from", "last_running", F.explode(F.sequence(hour("last_running"), hour("offline_from"))).alias("hour"))
    trip = F.when(F.col("severity") == "CRITICAL", F.struct("alarm_timestamp", "alarm_id", "equipment_id", "alarm_code"))
    found = (starts.join(alarms, (F.col("plant_id") == F.col("_plant")) & (F.col("hour") == F.col("_hour"))
                         & (F.col("last_running") < F.col("alarm_timestamp")) & (F.col("alarm_timestamp") <= F.col("offline_from")))
             .groupBy("plant_id", "offline_from").agg(
                 F.count(F.lit(1)).alias("alarms"), F.count_if(F.col("severity") == "CRITICAL").alias("critical_alarms"), F.min(trip).alias("trip")))
    none = F.lit(0).cast("bigint")
    return outages.join(found, ["plant_id", "offline_from"], "left").select(
        "plant_id", "offline_from", "last_running", F.coalesce("alarms", none).alias("alarms"),
        F.coalesce("critical_alarms", none).alias("critical_alarms"), F.col("trip.alarm_id").alias("trip_alarm_id"),
        F.col("trip.equipment_id").alias("trip_equipment_id"), F.col("trip.alarm_code").alias("trip_alarm_code"))
