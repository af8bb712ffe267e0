"""Monthly bills from metered energy and the contract terms in force each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.functions.aggregates import SCALE, scaled
from plantledger.operators.asof import as_of_lookup
from plantledger.plans.reports import terms_in_force

#: Charged a month for each contracted MW.
CAPACITY_RATE_USD = 1000


def monthly_bills(readings: DataFrame, contract_history: DataFrame) -> DataFrame:
    """One row per plant, month and contract version that gave the terms on at least one day.

    ``readings`` are cleaned, each once. A month counts if the plant has a reading in it, and then
    with all its days: the capacity charge is shared out by days, energy is charged on the day it was
    metered. Days without terms are not billed. Readings are summed by day before anything is joined.
    """
    daily = (readings.where("plant_id is not null and reading_date is not null")
             .groupBy("plant_id", F.col("reading_date").alias("day")).agg(F.sum(scaled("energy_mwh")).alias("energy")))
    month = F.trunc("day", "month")
    days = (daily.select("plant_id", month.alias("month")).distinct()
            .select("plant_id", F.explode(F.sequence("month", F.last_day("month"))).alias("day")))
    terms = ["skey", "contract_id", "client_id", "tariff_usd_per_mwh", "contracted_capacity_mw"]
    versions = contract_history.select("plant_id", *terms, "contract_start_date", "contract_end_date", "effective_start_date", "effective_end_date")
    billed = as_of_lookup(days, versions, "plant_id", "day", terms_in_force("day"), prefer=["contract_start_date", "contract_id"], take=terms)
    lines = (billed.where("skey is not null").join(daily, ["plant_id", "day"], "left")
             .groupBy("plant_id", month.alias("month"), *terms)
             .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
                  (F.coalesce(F.sum("energy").cast("double"), F.lit(0.0)) / SCALE).alias("energy_mwh")))
    energy = F.col("energy_mwh") * F.col("tariff_usd_per_mwh")
    capacity = CAPACITY_RATE_USD * F.col("contracted_capacity_mw") * F.col("days") / F.day(F.last_day("month"))
    return lines.select(
        F.date_format("month", "yyyy-MM").alias("ym"), "plant_id", F.col("skey").alias("contract_key"), "contract_id", "client_id",
        "first_day", "last_day", "days", "energy_mwh", "tariff_usd_per_mwh", energy.alias("energy_charge_usd"),
        capacity.alias("capacity_charge_usd"), (energy + capacity).alias("total_usd"))
