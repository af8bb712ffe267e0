"""Gold star schema: plant and contract dimensions, reading and monthly facts.

Every right side of a left join is first made unique on the join key (one
current contract per plant, fuel and invoices summed per plant-month), so
joins never multiply fact rows. How a join runs is left to Spark, which knows
the tables' sizes at run time and splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantledger.functions import measures as M
from plantledger.functions.aggregates import exact_avg, exact_sum
from plantledger.operators.history import current_rows

DIM_PLANT_COLUMNS = [
    "plant_key", "plant_id", "plant_name", "location", "region", "installed_capacity_mw",
    "available_capacity_mw", "fuel_type", "client_id", "client_name", "commissioning_date",
    "last_upgrade_date", "contract_id", "contract_type", "contracted_capacity_mw",
    "tariff_usd_per_mwh", "contract_start_date", "contract_end_date",
    "annual_contracted_revenue_usd", "utilisation_capacity_pct", "_gold_load_ts",
]

DIM_CONTRACT_COLUMNS = [
    "contract_key", "contract_id", "client_id", "client_name", "plant_id", "plant_name",
    "plant_location", "plant_region", "contract_type", "contracted_capacity_mw",
    "tariff_usd_per_mwh", "contract_start_date", "contract_end_date", "contract_duration_years",
    "annual_contracted_revenue_usd", "billing_cycle", "currency", "contract_status",
    "months_remaining", "effective_start_date", "effective_end_date", "is_current", "_gold_load_ts",
]

FACT_COLUMNS = [
    "reading_id", "plant_id", "plant_key", "contract_id", "client_name", "reading_timestamp",
    "reading_date", "reading_year", "reading_month", "reading_hour", "mw_output", "energy_mwh",
    "theoretical_mwh", "contracted_mwh", "load_factor_pct", "load_profile", "heat_rate_btu_kwh",
    "fuel_consumed_mscf", "frequency_hz", "voltage_kv", "status", "is_available",
    "billed_revenue_estimate_usd", "_gold_load_ts",
]

MONTHLY_KEY = ["plant_id", "plant_key", "contract_id", "client_name", "reading_year",
               "reading_month", "reading_ym"]

MONTHLY_COLUMNS = [
    *MONTHLY_KEY, "total_energy_mwh", "total_theoretical_mwh", "total_contracted_mwh",
    "availability_factor_pct", "capacity_factor_pct", "contracted_delivery_pct",
    "avg_load_factor_pct", "avg_heat_rate_btu_kwh", "estimated_revenue_usd", "total_invoice_usd",
    "payment_status", "total_fuel_mscf", "total_fuel_cost_usd", "fuel_cost_per_mwh",
    "_gold_load_ts",
]


def _load_ts(run_ts: str | None):
    return F.lit(run_ts).cast("timestamp") if run_ts else F.lit(None).cast("timestamp")


def plant_contract(contracts_history: DataFrame) -> DataFrame:
    """One current contract per plant: latest term start, then highest contract id."""
    cur = current_rows(contracts_history).where(F.col("plant_id").isNotNull())
    cols = ["contract_id", "contract_type", "contracted_capacity_mw", "tariff_usd_per_mwh",
            "contract_start_date", "contract_end_date", "annual_contracted_revenue_usd"]
    w = Window.partitionBy("plant_id").orderBy(F.col("contract_start_date").desc(), F.col("contract_id").desc())
    return cur.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").select("plant_id", *cols)


def dim_plants(plants_history: DataFrame, contracts_history: DataFrame,
               run_ts: str | None) -> DataFrame:
    plants = current_rows(plants_history)
    joined = plants.join(plant_contract(contracts_history), "plant_id", "left")
    return joined.select(
        F.col("skey").alias("plant_key"), "plant_id", "plant_name", "location", "region",
        "installed_capacity_mw", "available_capacity_mw", "fuel_type", "client_id", "client_name",
        "commissioning_date", "last_upgrade_date", "contract_id", "contract_type",
        "contracted_capacity_mw", "tariff_usd_per_mwh", "contract_start_date", "contract_end_date",
        "annual_contracted_revenue_usd",
        M.ratio_pct("contracted_capacity_mw", "installed_capacity_mw", 1).alias("utilisation_capacity_pct"),
        _load_ts(run_ts).alias("_gold_load_ts"),
    )


def dim_contracts(contracts_history: DataFrame, plants_history: DataFrame, as_of: str,
                  run_ts: str | None) -> DataFrame:
    plants = current_rows(plants_history).select(
        "plant_id", "plant_name", F.col("location").alias("plant_location"),
        F.col("region").alias("plant_region"),
    )
    joined = contracts_history.join(plants, "plant_id", "left")
    return joined.select(
        F.col("skey").alias("contract_key"), "contract_id", "client_id", "client_name", "plant_id",
        "plant_name", "plant_location", "plant_region", "contract_type", "contracted_capacity_mw",
        "tariff_usd_per_mwh", "contract_start_date", "contract_end_date", "contract_duration_years",
        "annual_contracted_revenue_usd", "billing_cycle", "currency",
        M.contract_status("is_current", "contract_end_date", as_of).alias("contract_status"),
        M.months_remaining("is_current", "contract_end_date", as_of).alias("months_remaining"),
        "effective_start_date", "effective_end_date", "is_current",
        _load_ts(run_ts).alias("_gold_load_ts"),
    )


def fact_generation(readings: DataFrame, dim_plant: DataFrame, run_ts: str | None,
                    interval_hours: float = M.INTERVAL_HOURS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per cleaned reading, priced at the plant's current tariff.

    Readings without a current plant (orphans, NULL ids) are kept with NULL
    dimension columns. ``keep`` names further columns of the readings to pass on.
    """
    dim = dim_plant.select(
        "plant_id", "plant_key", "contract_id", F.col("client_name").alias("_client_name"),
        "installed_capacity_mw", "contracted_capacity_mw", "tariff_usd_per_mwh",
    )
    return _fact_rows(readings.join(dim, "plant_id", "left"), run_ts, interval_hours, keep)


def fact_from_histories(readings: DataFrame, plants_history: DataFrame, contracts_history: DataFrame,
                        run_ts: str | None, interval_hours: float = M.INTERVAL_HOURS) -> DataFrame:
    """The same fact without a stored plant dimension.

    Plants and contracts are joined one after the other. Each is a small
    table that Spark sizes by its own register and broadcasts; their join,
    the dimension, it would take for a large one and shuffle all readings.
    """
    plants = current_rows(plants_history).select(
        "plant_id", F.col("skey").alias("plant_key"), F.col("client_name").alias("_client_name"), "installed_capacity_mw")
    terms = ["contract_id", "contracted_capacity_mw", "tariff_usd_per_mwh"]
    joined = (readings.join(plants, "plant_id", "left")
              .join(plant_contract(contracts_history).select("plant_id", *terms), "plant_id", "left")
              # A contract counts only for a plant that the register lists.
              .withColumns({c: F.when(F.col("plant_key").isNotNull(), F.col(c)) for c in terms}))
    return _fact_rows(joined, run_ts, interval_hours)


def _fact_rows(joined: DataFrame, run_ts: str | None, interval_hours: float, keep: Sequence[str] = ()) -> DataFrame:
    return joined.select(
        "reading_id", "plant_id", "plant_key", "contract_id",
        F.col("_client_name").alias("client_name"),
        "reading_timestamp", "reading_date", "reading_year", "reading_month", "reading_hour",
        "mw_output", "energy_mwh",
        M.interval_energy("installed_capacity_mw", interval_hours).alias("theoretical_mwh"),
        M.interval_energy("contracted_capacity_mw", interval_hours).alias("contracted_mwh"),
        "load_factor_pct", "load_profile", "heat_rate_btu_kwh", "fuel_consumed_mscf",
        "frequency_hz", "voltage_kv", "status", "is_available",
        F.round(F.col("energy_mwh") * F.col("tariff_usd_per_mwh"), 2).alias("billed_revenue_estimate_usd"),
        _load_ts(run_ts).alias("_gold_load_ts"),
        *keep,
    )


def monthly_fuel(fuel: DataFrame) -> DataFrame:
    """Fuel delivered per plant and delivery month (NULL ids or dates form groups)."""
    return fuel.groupBy("plant_id", M.year_month("delivery_date").alias("delivery_ym")).agg(
        exact_sum("volume_mscf").alias("total_fuel_mscf"),
        exact_sum("total_cost_usd").alias("total_fuel_cost_usd"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def monthly_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices summed per plant and billing period, with one combined status.

    Outstanding if any invoice is, Paid if all are, otherwise Unknown.
    """
    status = F.col("payment_status")
    return invoices.groupBy("plant_id", "billing_period").agg(
        exact_sum("total_invoice_usd").alias("total_invoice_usd"),
        F.when(F.max(status == "Outstanding"), "Outstanding")
        .when(F.min(status == "Paid"), "Paid")
        .otherwise("Unknown").alias("payment_status"),
    )


def monthly_generation(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        *MONTHLY_KEY[:-1], M.year_month("reading_date").alias("reading_ym")
    ).agg(
        exact_sum("energy_mwh").alias("total_energy_mwh"),
        exact_sum("theoretical_mwh").alias("total_theoretical_mwh"),
        exact_sum("contracted_mwh").alias("total_contracted_mwh"),
        F.sum("is_available").alias("_available"),
        F.count("reading_id").alias("_readings"),
        exact_avg("load_factor_pct").alias("avg_load_factor_pct"),
        exact_avg("heat_rate_btu_kwh").alias("avg_heat_rate_btu_kwh"),
        exact_sum("billed_revenue_estimate_usd").alias("estimated_revenue_usd"),
    )


def fact_monthly_performance(fact: DataFrame, fuel: DataFrame, invoices: DataFrame,
                             run_ts: str | None) -> DataFrame:
    """Monthly plant performance with fuel and invoices joined per plant-month."""
    gen = monthly_generation(fact)
    fuel_m = monthly_fuel(fuel).select(
        "plant_id", F.col("delivery_ym").alias("reading_ym"), "total_fuel_mscf", "total_fuel_cost_usd"
    )
    inv_m = monthly_invoices(invoices).select(
        "plant_id", F.col("billing_period").alias("reading_ym"), "total_invoice_usd", "payment_status"
    )
    joined = gen.join(fuel_m, ["plant_id", "reading_ym"], "left").join(
        inv_m, ["plant_id", "reading_ym"], "left"
    )
    energy = F.col("total_energy_mwh")
    return joined.select(
        *MONTHLY_KEY, "total_energy_mwh", "total_theoretical_mwh", "total_contracted_mwh",
        F.round(F.try_divide(F.col("_available"), F.col("_readings")) * 100, 2)
        .alias("availability_factor_pct"),
        M.ratio_pct(energy, "total_theoretical_mwh", 2).alias("capacity_factor_pct"),
        M.ratio_pct(energy, "total_contracted_mwh", 2).alias("contracted_delivery_pct"),
        "avg_load_factor_pct", "avg_heat_rate_btu_kwh", "estimated_revenue_usd",
        "total_invoice_usd", "payment_status", "total_fuel_mscf", "total_fuel_cost_usd",
        F.when(energy > 0, F.round(F.try_divide(F.col("total_fuel_cost_usd"), energy), 2))
        .alias("fuel_cost_per_mwh"),
        _load_ts(run_ts).alias("_gold_load_ts"),
    )
