"""Reports per plant and calendar month for contracts, billing and month-end closing.

A re-sent reading or delivery counts once, as its latest export states it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantledger.functions import measures as M
from plantledger.functions.aggregates import exact_sum
from plantledger.functions.cleaning import parse_iso_date
from plantledger.plans import silver_events as SE
from plantledger.plans.incremental_jobs import landing_date

#: Capacity charge per contracted megawatt and month, in US dollars.
CAPACITY_CHARGE_USD_PER_MW = 1000.0
#: Versions of readings or deliveries that one task sorts at a time.
VERSIONS_PER_TASK = 250_000
#: Invoices may differ from the contract by this much through rounding.
ROUNDING_USD = 0.01


def latest_readings(raw: DataFrame) -> DataFrame:
    return SE.clean_readings(SE.latest_per_key(raw, "reading_id", "export_file"), None)


def availability_by_hours(raw_readings: DataFrame, slot_hours: int = 3) -> DataFrame:
    """Hours available over all hours of the month; a slot without telemetry counts as unavailable."""
    rows = latest_readings(raw_readings).where("plant_id is not null and reading_timestamp is not null")
    slots = rows.groupBy("plant_id", "reading_date", F.floor(F.col("reading_hour") / slot_hours).alias("slot")).agg(
        (F.avg("is_available") * slot_hours).alias("hours"))
    monthly = slots.groupBy("plant_id", F.trunc("reading_date", "month").alias("month")).agg(
        (F.count(F.lit(1)) * slot_hours).cast("int").alias("reported"), F.sum("hours").alias("available"))
    months = monthly.groupBy("plant_id").agg(
        F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    period = F.dayofmonth(F.last_day("month")) * 24
    available = F.coalesce("available", F.lit(0.0))
    return months.join(monthly, ["plant_id", "month"], "left").select(
        "plant_id", M.year_month("month").alias("ym"), period.alias("period_hours"),
        F.coalesce("reported", F.lit(0)).alias("reported_hours"), available.alias("available_hours"),
        (available / period * 100).alias("availability_pct"))


def output_above_rating(raw_readings: DataFrame, plant_history: DataFrame) -> DataFrame:
    """Readings above the available capacity that the register gave on their day, per plant and month."""
    readings = latest_readings(raw_readings).where("plant_id is not null and reading_date is not null").alias("r")
    versions = plant_history.alias("v")
    in_force = (F.col("r.plant_id") == F.col("v.plant_id")) & (F.col("effective_start_date") <= F.col("reading_date")) \
        & (F.col("reading_date") < F.col("effective_end_date"))
    excess = F.col("mw_output") - F.col("available_capacity_mw")
    over = F.col("mw_output") > F.col("available_capacity_mw")
    return readings.join(versions, in_force, "left").groupBy("r.plant_id", M.year_month("reading_date").alias("ym")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("available_capacity_mw").isNull()).alias("unrated_readings"),
        F.count_if(over).alias("over_readings"),
        F.max(F.when(over, excess)).alias("peak_excess_mw"))


def invoice_price_audit(invoices: DataFrame, contract_history: DataFrame) -> DataFrame:
    """Each invoice beside what the terms in force on the first day of its billing month would charge."""
    i, v = invoices.withColumn("_first_day", parse_iso_date(F.concat("billing_period", F.lit("-01")))).alias("i"), \
        contract_history.alias("v")
    in_force = (F.col("i.contract_id") == F.col("v.contract_id")) & (F.col("effective_start_date") <= F.col("_first_day")) \
        & (F.col("_first_day") < F.col("effective_end_date"))
    charged = F.col("energy_charge_usd") + F.col("capacity_charge_usd")
    expected = (F.col("energy_delivered_mwh") * F.col("tariff_usd_per_mwh")
                + F.lit(CAPACITY_CHARGE_USD_PER_MW) * F.col("contracted_capacity_mw"))
    difference = charged - expected
    return i.join(v, in_force, "left").select(
        "invoice_id", "i.contract_id", "i.plant_id", "billing_period", "tariff_usd_per_mwh", "contracted_capacity_mw",
        charged.alias("charged_usd"), expected.alias("expected_usd"),
        F.when(F.abs(difference) <= ROUNDING_USD, 0.0).otherwise(difference).alias("overcharge_usd"))


def _dealt_out(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt out by key, over more tasks the more rows there are, so that a task's memory does not grow with the table."""
    tasks = -(-rows.count() // VERSIONS_PER_TASK)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, key)
    return rows.repartition(key)


def _closed_and_final(rows: DataFrame, key: str, date: str, value: str, name: str, late: str) -> DataFrame:
    """A value summed per plant and month, as known at the month's close and as known now.

    A month closes with the exports of the next month's first day. A row counts at the
    close if it had landed by then and the next version of the same key had not. One
    shuffle on the key serves both figures.
    """
    versions = Window.partitionBy(key).orderBy("export_file")
    rows = _dealt_out(rows.select(key, "plant_id", date, value, "export_file"), key)
    close = F.add_months(F.trunc(date, "month"), 1)
    flagged = rows.withColumns({"_landed": landing_date(), "_last": F.lead(F.lit(False), 1, True).over(versions)})
    flagged = flagged.withColumn("_next", F.lead("_landed").over(versions)).withColumn(
        "_closed", F.coalesce(F.col("_landed") <= close, F.lit(False)) & F.coalesce(F.col("_next") > close, F.lit(True)))
    per_key = flagged.where(F.col("plant_id").isNotNull() & F.col(date).isNotNull() & (F.col("_closed") | F.col("_last"))) \
        .groupBy(key, "plant_id", M.year_month(date).alias("ym")).agg(
            F.max(F.when(F.col("_closed"), F.col(value))).alias("_at_close"),
            F.max(F.when(F.col("_last"), F.col(value))).alias("_now"),
            (F.bool_or("_last") & ~F.bool_or("_closed")).alias("_late"))
    return per_key.groupBy("plant_id", "ym").agg(
        exact_sum("_at_close").alias(f"closed_{name}"), exact_sum("_now").alias(f"final_{name}"),
        F.count_if("_late").alias(late))


def monthly_close_restatement(raw_readings: DataFrame, raw_fuel: DataFrame) -> DataFrame:
    """Energy and fuel cost of each plant-month at its close and now, and how many rows came late."""
    energy = _closed_and_final(SE.clean_readings(raw_readings, None), "reading_id", "reading_date", "energy_mwh",
                               "energy_mwh", "late_readings")
    fuel = _closed_and_final(SE.clean_fuel(raw_fuel, None), "delivery_id", "delivery_date", "total_cost_usd",
                             "fuel_cost_usd", "late_deliveries")
    figures = ["closed_energy_mwh", "final_energy_mwh", "closed_fuel_cost_usd", "final_fuel_cost_usd"]
    return energy.join(fuel, ["plant_id", "ym"], "full").select(
        "plant_id", "ym", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in figures],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("late_readings", "late_deliveries")])
