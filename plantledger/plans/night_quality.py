"""Nightly loading of telemetry with a report of what arrived, what was dropped as late, and how good the data is.

Each night's readings and alarms past the high-water mark are cleaned and appended to their
silver tables. All figures are counted while the rows are written, so nothing is read twice;
totals run on from the report of the night before.

Folders under the root: ``plant_readings`` and ``equipment_alarms`` (one ``landing_date=<night>``
each) and ``report``. A night's report is written last; without it the night is run again, and
what it had written is replaced.
"""

from __future__ import annotations

import logging
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantledger.operators.history import run_timestamp
from plantledger.operators.incremental import watermark_new_rows
from plantledger.plans import silver_events as SE
from plantledger.schemas import FEEDS
from plantledger.sources.feeds import landed_feeds, read_table

log = logging.getLogger(__name__)

READINGS, ALARMS = "scada_plant_hourly", "scada_equipment_alarms"
REPORT = ("landing_date date, new_readings bigint, dropped_readings bigint, new_alarms bigint, dropped_alarms bigint, reversed_alarms bigint, "
          "total_readings bigint, null_heat_rate bigint, offline_pct double, offline bigint, readings_mark timestamp, alarms_mark timestamp")


class TelemetryLoad:
    """Silver telemetry under ``root``, fed from ``<landing>/<feed>/landing_date=<night>/``."""

    def __init__(self, spark: SparkSession, landing: str, root: str):
        self.spark, self.landing, self.root = spark, landing, root
        reports = read_table(spark, f"{root}/report")
        last = None if reports is None else reports.orderBy(F.desc("landing_date")).first()
        self._last = last.asDict() if last else None

    def run_all(self) -> None:
        landed = landed_feeds(self.spark, self.landing, (READINGS, ALARMS))
        self.run_nights({night: feeds for night, feeds in landed.items() if self._last is None or night > str(self._last["landing_date"])})

    def run_nights(self, nights: dict[str, set[str]]) -> None:
        """Load nights, given oldest first with the feeds that landed.

        A table takes one night after the other, as each needs the mark of the one before, but
        tables do not wait for each other. Reports are written in order, each once its night is loaded.
        """
        past = self._last or {}
        # Built once, as that takes longer than to load a small night; a night then reads its own folder only.
        rows = {feed: clean(self.spark.read.schema(FEEDS[feed].schema).parquet(f"{self.landing}/{feed}"), run_timestamp("landing_date"), keep=["landing_date"])
                for feed, clean in ((READINGS, SE.clean_readings), (ALARMS, SE.clean_alarms)) if any(feed in feeds for feeds in nights.values())}
        readings_quality = [F.count_if(F.isnull("heat_rate_btu_kwh")).alias("null_heat_rate"), F.count_if(F.col("is_available") == 0).alias("offline")]
        alarms_quality = [F.count_if(F.col("resolved_timestamp") < F.col("alarm_timestamp")).alias("reversed")]
        readings, alarms, report = Future(), Future(), Future()
        readings.set_result({"mark": past.get("readings_mark")})
        alarms.set_result({"mark": past.get("alarms_mark")})
        report.set_result(past)
        # One thread for each table, and one for a report that waits for them.
        pool = ThreadPoolExecutor(4)
        try:
            reports = []
            for night, feeds in nights.items():
                readings = pool.submit(self._load, READINGS, "plant_readings", rows[READINGS] if READINGS in feeds else None, readings, night, readings_quality)
                alarms = pool.submit(self._load, ALARMS, "equipment_alarms", rows[ALARMS] if ALARMS in feeds else None, alarms, night, alarms_quality)
                report = pool.submit(self._report, night, readings, alarms, report)
                reports.append(report)
            for report in reports:
                self._last = report.result()
        finally:
            pool.shutdown(cancel_futures=True)

    def _report(self, night: str, loaded_readings: Future, loaded_alarms: Future, before: Future) -> dict:
        """Write a night's report, its totals running on from the one before."""
        readings, alarms, past = loaded_readings.result(), loaded_alarms.result(), before.result()
        if alarms.get("reversed"):
            log.warning("%s: %d new alarms are resolved before they were raised", night, alarms["reversed"])
        total, heat, offline = (past.get(name, 0) + readings.get(new, 0) for name, new in (
            ("total_readings", "new"), ("null_heat_rate", "null_heat_rate"), ("offline", "offline")))
        row = (night, readings.get("new", 0), readings.get("dropped", 0), alarms.get("new", 0), alarms.get("dropped", 0), alarms.get("reversed", 0),
               total, heat, offline / total * 100 if total else None, offline, readings["mark"], alarms["mark"])
        names_and_types = [column.strip().split(" ") for column in REPORT.split(",")]
        report = self.spark.range(0, 1, 1, 1).select(*[F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, names_and_types)])
        report.write.mode("overwrite").parquet(f"{self.root}/report/run={night}")
        return dict(zip(report.columns, row))

    def _load(self, feed: str, table: str, rows: DataFrame | None, before: Future, night: str, quality: list[Column]) -> dict:
        """Append a night's rows past the mark of the night before; returns their counts, quality figures and new mark."""
        mark = before.result()["mark"]
        if rows is None:
            return {"mark": mark}
        landed, loaded = Observation(), Observation()
        time = FEEDS[feed].watermark_column
        tonight = rows.where(f"landing_date = date'{night}'").drop("landing_date").observe(landed, F.count(F.lit(1)).alias("rows"))
        (watermark_new_rows(tonight, F.col(time), mark).observe(loaded, F.count(F.lit(1)).alias("new"), F.max(time).alias("mark"), *quality)
         .write.mode("overwrite").parquet(f"{self.root}/{table}/landing_date={night}"))
        counts = loaded.get
        return counts | {"dropped": landed.get["rows"] - counts["new"], "mark": counts["mark"] or mark}

    def report(self) -> DataFrame | None:
        """One row per night."""
        reports = read_table(self.spark, f"{self.root}/report")
        return None if reports is None else reports.drop("offline", "readings_mark", "alarms_mark", "run")
