"""Publish tables month by month, each only after its checks pass.

Every published table is a new folder; a log names the folder that stands. A candidate
that fails its check, or follows one that did, is never written, so readers keep the
last good table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.plans import gold as G
from plantledger.plans import silver_events as SE
from plantledger.plans import silver_history as SH
from plantledger.plans.incremental_jobs import landing_date

LOG_SCHEMA = "as_of date, table_name string, checked bigint, violations bigint, published boolean, standing_as_of date"


def candidates(plants: DataFrame, contracts: DataFrame, readings: DataFrame, as_of) -> list[tuple[str, DataFrame, Column]]:
    """Each table as the feeds up to ``as_of`` give it, with the condition that no row of it may meet.

    The plant history and the dimension are checkpointed, as the later tables are built from them.
    """
    history = SH.plant_history(plants.where(F.col("snapshot_date") <= as_of)).checkpoint()
    terms = SH.contract_history(contracts.where(F.col("snapshot_date") <= as_of))
    dimension = G.dim_plants(history, terms, None).checkpoint()
    fact = G.fact_generation(SE.clean_readings(readings.where(landing_date() <= as_of), None), dimension, None)
    return [("plant_master", history, SH.above_installed()),
            ("dim_plants", dimension, F.col("contract_id").isNull()),
            ("fact_generation", fact, F.col("plant_key").isNull())]


def publish_monthly(spark: SparkSession, plants: DataFrame, contracts: DataFrame, readings: DataFrame, folder: str) -> DataFrame:
    """One run per register snapshot, oldest first; returns the log of all runs and tables.

    The driver holds one log row per snapshot and table.
    """
    dates = [r[0] for r in plants.select("snapshot_date").distinct().where("snapshot_date is not null")
             .orderBy("snapshot_date").collect()]
    standing: dict[str, object] = {}
    for as_of in dates:
        log, passed = [], True
        for name, candidate, fault in candidates(plants, contracts, readings, as_of):
            checked, violations = candidate.agg(F.count(F.lit(1)), F.count_if(fault)).first()
            passed = passed and violations == 0
            if passed:
                candidate.write.parquet(f"{folder}/{name}/{as_of}")
                standing[name] = as_of
            log.append((as_of, name, checked, violations, passed, standing.get(name)))
        spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table that stands after the last run, or None if none ever passed."""
    at = spark.read.parquet(f"{folder}/log").where(F.col("table_name") == name).agg(F.max("standing_as_of")).first()[0]
    return at and spark.read.parquet(f"{folder}/{name}/{at}")
