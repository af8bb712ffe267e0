"""Reports, audits and checks over the silver and gold layers.

Each function is DataFrame in, DataFrame out, and never collects. Group-bys use
Spark's partial aggregation, so a busy plant is combined inside every task
before the shuffle; windows run over pre-aggregated rows (per plant-day or
plant-month) or over small dimension tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantledger.functions import measures as M
from plantledger.functions.aggregates import exact_avg, exact_sum, scaled, SCALE
from plantledger.functions.cleaning import is_iso_date, parse_iso_date
from plantledger.operators import quality as Q
from plantledger.operators.asof import as_of_lookup
from plantledger.operators.history import as_of_rows, current_rows
from plantledger.operators.intervals import merge_intervals
from plantledger.operators.ordering import global_position, top_k
from plantledger.plans.silver_events import PAYMENT_STATUSES, SEVERITIES

SLOT_HOURS = 3
SLOTS_PER_DAY = 8


# ---------------------------------------------------------------- readings

def daily_plant_energy(readings: DataFrame) -> DataFrame:
    """Energy, readings, available readings and peak output per plant and day."""
    return (
        readings.where(F.col("plant_id").isNotNull() & F.col("reading_date").isNotNull())
        .groupBy("plant_id", "reading_date")
        .agg(
            exact_sum("energy_mwh").alias("energy_mwh"),
            F.count(F.lit(1)).alias("readings"),
            F.sum("is_available").cast("bigint").alias("available_readings"),
            F.max("mw_output").alias("max_mw"),
        )
    )


def rolling_30d_energy(daily: DataFrame, days: int = 30) -> DataFrame:
    """Trailing calendar-window energy per plant, over the daily rows.

    The window holds at most one row per plant-day, so a busy plant costs no
    more than any other.
    """
    w = (
        Window.partitionBy("plant_id")
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "plant_id", "reading_date", "energy_mwh",
        (F.sum(scaled("energy_mwh")).over(w).cast("double") / F.lit(float(SCALE))).alias("rolling_30d_mwh"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"),
    )


def hourly_output_profile(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("plant_id").isNotNull() & F.col("reading_hour").isNotNull()
                       & F.col("mw_output").isNotNull())
        .groupBy("plant_id", "reading_hour")
        .agg(exact_avg("mw_output").alias("mean_mw"), F.count(F.lit(1)).alias("readings"))
    )


def load_profile_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("plant_id", "load_profile").agg(F.count(F.lit(1)).alias("readings"))


def reading_quality(readings: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    offline = F.count_if(F.col("is_available") == 0)
    return readings.agg(
        total.alias("total_readings"),
        F.count_if(F.col("heat_rate_btu_kwh").isNull()).alias("null_heat_rate"),
        offline.alias("offline_readings"),
        (F.try_divide(offline, total) * 100).alias("offline_pct"),
    )


def monthly_output_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 of output per plant-month in bounded memory.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (rank
    error about 1/accuracy of the group size), combined across tasks, so a
    large group never needs its values sorted in one place.
    """
    mw = F.col("mw_output")
    return (
        readings.where(F.col("plant_id").isNotNull() & F.col("reading_timestamp").isNotNull()
                       & mw.isNotNull())
        .groupBy("plant_id", M.year_month("reading_timestamp").alias("reading_ym"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx(mw, 0.5, accuracy).alias("p50_mw"),
            F.percentile_approx(mw, 0.95, accuracy).alias("p95_mw"),
        )
    )


def reading_gap_report(readings: DataFrame) -> DataFrame:
    """Plant-days (first to last reading day) with fewer than 8 covered 3-hour slots.

    Slot coverage is a per plant-day bitmask (one aggregate); the day range per
    plant comes from ``sequence`` over at most the plant's span of days.
    """
    ts = F.col("reading_timestamp")
    on_slot = (
        (F.minute(ts) == 0) & (F.second(ts) == 0) & (F.hour(ts) % SLOT_HOURS == 0)
        & (F.unix_micros(ts) % 1_000_000 == 0)
    )
    rows = readings.where(F.col("plant_id").isNotNull() & F.col("reading_date").isNotNull())
    masks = rows.groupBy("plant_id", "reading_date").agg(
        F.bit_or(F.when(on_slot, F.expr(f"shiftleft(1, cast(hour(reading_timestamp) / {SLOT_HOURS} as int))"))
                 .otherwise(0)).alias("_mask")
    )
    spans = rows.groupBy("plant_id").agg(F.min("reading_date").alias("_a"), F.max("reading_date").alias("_b"))
    days = spans.select("plant_id", F.explode(F.sequence("_a", "_b")).alias("reading_date"))
    full = days.join(masks, ["plant_id", "reading_date"], "left").withColumn(
        "_mask", F.coalesce("_mask", F.lit(0))
    )
    covered = F.bit_count("_mask").cast("int")
    first_missing = None
    for slot in range(SLOTS_PER_DAY):
        cond = (F.col("_mask").bitwiseAND(F.lit(1 << slot))) == 0
        first_missing = (F.when(cond, F.lit(slot * SLOT_HOURS)) if first_missing is None
                         else first_missing.when(cond, F.lit(slot * SLOT_HOURS)))
    return full.where(covered < SLOTS_PER_DAY).select(
        "plant_id", "reading_date",
        covered.alias("covered_slots"),
        (F.lit(SLOTS_PER_DAY) - covered).cast("int").alias("missing_slots"),
        first_missing.alias("first_missing_hour"),
    )


def reading_duplicates(raw_readings: DataFrame) -> DataFrame:
    """Readings that arrive more than once: copies, files, first and last export.

    Counting runs on hash aggregates over integer file positions. ``identical``
    (all copies agree in every column but the export file, NULLs equal) is
    then settled exactly, comparing the smallest and largest row, for the
    duplicated ids only.
    """
    from plantledger.operators.incremental import with_file_sequence

    seq = with_file_sequence(raw_readings)
    per_file = seq.groupBy("reading_id", "_file_seq").agg(F.count(F.lit(1)).alias("_n"))
    dup = per_file.groupBy("reading_id").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("_file_seq").alias("_first"),
        F.max("_file_seq").alias("_last"),
    ).where(F.col("copies") > 1)
    names = seq.select(F.col("export_file").alias("_name"), F.col("_file_seq").alias("_s")).distinct()
    others = [c for c in raw_readings.columns if c not in ("reading_id", "export_file")]
    body = F.struct(*[F.col(c) for c in others])
    same = raw_readings.join(dup.select("reading_id"), "reading_id", "left_semi").groupBy("reading_id").agg(
        F.min(body).eqNullSafe(F.max(body)).alias("identical"))
    out = dup.join(same, "reading_id")
    out = out.join(F.broadcast(names), out["_first"] == names["_s"]).withColumnRenamed("_name", "first_export") \
        .drop("_s")
    out = out.join(F.broadcast(names), out["_last"] == names["_s"]).withColumnRenamed("_name", "last_export")
    return out.select("reading_id", "copies", "files", "first_export", "last_export", "identical")


def terms_in_force(day: str) -> Column:
    """Whether a contract version held on a day: recorded as such, and within its own term."""
    d = F.col(day)
    return ((F.col("effective_start_date") <= d) & (d < F.col("effective_end_date"))
            & (F.col("contract_start_date") <= d) & (d <= F.col("contract_end_date")))


def historical_tariff_pricing(readings: DataFrame, contract_history: DataFrame) -> DataFrame:
    """Price each reading at the tariff of the contract version in force on its date."""
    versions = contract_history.select(
        "plant_id", "contract_id", "tariff_usd_per_mwh", "contract_start_date",
        "contract_end_date", "effective_start_date", "effective_end_date",
    )
    priced = as_of_lookup(
        readings.select("reading_id", "plant_id", "reading_timestamp", "reading_date", "energy_mwh"),
        versions, "plant_id", "reading_date", terms_in_force("reading_date"),
        prefer=["contract_start_date", "contract_id"], take=["contract_id", "tariff_usd_per_mwh"],
    )
    return priced.select(
        "reading_id", "plant_id", "reading_timestamp", "energy_mwh", "contract_id",
        "tariff_usd_per_mwh",
        F.round(F.col("energy_mwh") * F.col("tariff_usd_per_mwh"), 2).alias("revenue_usd"),
    )


def check_against_installed(readings: DataFrame, contract_history: DataFrame,
                            plant_history: DataFrame) -> DataFrame:
    """Readings and current contracts above the current plant version's installed MW."""
    plants = current_rows(plant_history).select("plant_id", "installed_capacity_mw")
    r = readings.select(
        F.lit("reading").alias("kind"), F.col("reading_id").alias("record_id"), "plant_id",
        F.col("mw_output").alias("value_mw"),
    )
    c = current_rows(contract_history).select(
        F.lit("contract").alias("kind"), F.col("contract_id").alias("record_id"), "plant_id",
        F.col("contracted_capacity_mw").alias("value_mw"),
    )
    out = r.unionByName(c).join(plants, "plant_id").where(
        F.col("value_mw") > F.col("installed_capacity_mw")
    )
    return out.select(
        "kind", "record_id", "plant_id", "value_mw", "installed_capacity_mw",
        (F.col("value_mw") - F.col("installed_capacity_mw")).alias("excess_mw"),
    )


# ---------------------------------------------------------------- alarms

def check_alarm_order(alarms: DataFrame) -> DataFrame:
    """Alarms resolved before they were raised, with the whole minutes early."""
    early = (F.unix_micros("alarm_timestamp") - F.unix_micros("resolved_timestamp")) / F.lit(60_000_000)
    return alarms.where(F.col("resolved_timestamp") < F.col("alarm_timestamp")).select(
        "alarm_id", "plant_id", "alarm_timestamp", "resolved_timestamp",
        F.floor(early).cast("bigint").alias("minutes_early"), "export_file",
    )


def plant_alarm_downtime_monthly(alarms: DataFrame) -> DataFrame:
    sev = F.col("severity")
    return alarms.groupBy("plant_id", "alarm_year", "alarm_month").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count_if(sev == "CRITICAL").alias("critical_alarms"),
        F.count_if(sev == "WARNING").alias("warning_alarms"),
        F.count_if(sev == "INFO").alias("info_alarms"),
        F.count_if(sev == "UNKNOWN").alias("unknown_alarms"),
        F.coalesce(exact_sum("downtime_hrs"), F.lit(0.0)).alias("downtime_hrs"),
    )


def approx_alarming_equipment(alarms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Alarms and a HyperLogLog++ estimate of distinct equipment per plant-month."""
    return alarms.groupBy("plant_id", "alarm_year", "alarm_month").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.approx_count_distinct("equipment_id", rsd).cast("double").alias("equipment_estimate"),
    )


def unique_alarms(alarms: DataFrame) -> DataFrame:
    """One row per alarm id (re-sent alarm rows are identical): the first export's."""
    from plantledger.plans.silver_events import earliest_per_key

    return earliest_per_key(alarms, "alarm_id", "export_file")


def equipment_alarm_stats(alarms: DataFrame) -> DataFrame:
    a = unique_alarms(alarms)
    n = F.count(F.lit(1))
    span_min = (F.unix_micros(F.max("alarm_timestamp")) - F.unix_micros(F.min("alarm_timestamp"))) / F.lit(60_000_000.0)
    return a.groupBy("equipment_id").agg(
        F.max("plant_id").alias("plant_id"),
        n.alias("alarms"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_alarms"),
        exact_avg(F.col("duration_minutes").cast("double")).alias("mean_duration_min"),
        F.max("duration_minutes").alias("max_duration_min"),
        F.min("alarm_timestamp").alias("first_alarm"),
        F.max("alarm_timestamp").alias("last_alarm"),
        F.when(n > 1, span_min / (n - 1)).alias("mean_minutes_between"),
    )


def merged_critical_downtime(alarms: DataFrame) -> DataFrame:
    """Outages per plant: critical alarm intervals merged where they overlap or touch."""
    crit = alarms.where(
        (F.col("severity") == "CRITICAL") & (F.col("resolved_timestamp") > F.col("alarm_timestamp"))
    )
    merged = merge_intervals(crit, "plant_id", "alarm_timestamp", "resolved_timestamp", "alarm_id")
    return merged.select(
        "plant_id", F.col("merged_start").alias("outage_start"),
        F.col("merged_end").alias("outage_end"), F.col("items").alias("alarms"),
        ((F.unix_micros("merged_end") - F.unix_micros("merged_start")) / F.lit(3_600_000_000.0))
        .alias("outage_hours"),
    )


def downtime_vs_offline(alarms: DataFrame, readings: DataFrame,
                        interval_hours: float = M.INTERVAL_HOURS) -> DataFrame:
    a = (
        alarms.where(F.col("plant_id").isNotNull() & F.col("alarm_date").isNotNull())
        .groupBy("plant_id", M.year_month("alarm_date").alias("ym"))
        .agg(exact_sum("downtime_hrs").alias("_down"))
    )
    r = (
        readings.where(F.col("plant_id").isNotNull() & F.col("reading_timestamp").isNotNull())
        .groupBy("plant_id", M.year_month("reading_timestamp").alias("ym"))
        .agg((F.count_if(F.col("is_available") == 0) * F.lit(interval_hours)).alias("_off"))
    )
    j = a.join(r, ["plant_id", "ym"], "full")
    down = F.coalesce("_down", F.lit(0.0))
    off = F.coalesce("_off", F.lit(0.0))
    return j.select("plant_id", "ym", down.alias("alarm_downtime_hrs"), off.alias("offline_hours"),
                    (off - down).alias("gap_hrs"))


# ---------------------------------------------------------------- fuel

def fuel_delivery_validation(raw_fuel: DataFrame) -> DataFrame:
    """Raw deliveries breaking any rule, with every broken rule named in order."""
    vol, unit, cost = F.col("volume_mscf"), F.col("unit_cost_usd_mscf"), F.col("total_cost_usd")
    rules = [
        ("bad_date", ~F.coalesce(is_iso_date("delivery_date"), F.lit(False))),
        ("null_volume", vol.isNull()),
        ("non_positive_volume", vol <= 0),
        ("null_cost", cost.isNull()),
        ("negative_cost", cost < 0),
        ("cost_mismatch", F.abs(cost - vol * unit) > 0.01),
    ]
    out = raw_fuel.select(
        "delivery_id", "plant_id", "delivery_date", "volume_mscf", "unit_cost_usd_mscf",
        "total_cost_usd", "export_file", Q.all_reasons(rules).alias("issues"),
    )
    return out.where(F.size("issues") > 0)


def fuel_balance_monthly(monthly_fuel: DataFrame, readings: DataFrame) -> DataFrame:
    delivered = monthly_fuel.where(
        F.col("plant_id").isNotNull() & F.col("delivery_ym").isNotNull()
    ).select("plant_id", F.col("delivery_ym").alias("ym"), F.col("total_fuel_mscf").alias("_in"))
    burned = (
        readings.where(F.col("plant_id").isNotNull() & F.col("reading_timestamp").isNotNull())
        .groupBy("plant_id", M.year_month("reading_timestamp").alias("ym"))
        .agg(exact_sum("fuel_consumed_mscf").alias("_out"))
    )
    j = delivered.join(burned, ["plant_id", "ym"], "full")
    d = F.coalesce("_in", F.lit(0.0))
    c = F.coalesce("_out", F.lit(0.0))
    return j.select("plant_id", "ym", d.alias("delivered_mscf"), c.alias("consumed_mscf"),
                    (d - c).alias("balance_mscf"))


# ---------------------------------------------------------------- invoices

def invoice_lifecycle(raw_invoices: DataFrame) -> DataFrame:
    status = F.upper(F.col("payment_status"))
    canon = (F.when(status == "PAID", "Paid").when(status == "OUTSTANDING", "Outstanding")
             .otherwise("Unknown"))
    e = F.col("export_file")
    return raw_invoices.withColumn("_s", canon).groupBy("invoice_id").agg(
        F.count_distinct(e).alias("exports"),
        F.min(e).alias("first_export"),
        F.max(e).alias("last_export"),
        F.min_by("_s", e).alias("first_status"),
        F.max_by("_s", e).alias("last_status"),
        F.min(F.when(F.col("_s") == "Paid", e)).alias("paid_export"),
    )


def invoice_arithmetic_check(invoices: DataFrame) -> DataFrame:
    diff = F.col("total_invoice_usd") - F.col("capacity_charge_usd") - F.col("energy_charge_usd")
    return invoices.where(F.abs(diff) > 0.01).select(
        "invoice_id", "plant_id", "billing_period", "capacity_charge_usd", "energy_charge_usd",
        "total_invoice_usd", diff.alias("difference_usd"),
    )


def overdue_invoices(invoices: DataFrame, as_of: str) -> DataFrame:
    return invoices.where("is_overdue").select(
        "invoice_id", "client_id", "plant_id", "billing_period", "total_invoice_usd", "invoice_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("invoice_date")).alias("days_outstanding"),
    )


def billed_vs_collected(invoices: DataFrame, as_of: str) -> DataFrame:
    paid = (F.col("payment_status") == "Paid") & (F.col("payment_date") <= F.lit(as_of).cast("date"))
    g = invoices.groupBy("client_id", F.year("invoice_date").alias("invoice_year")).agg(
        F.count(F.lit(1)).alias("invoices"),
        exact_sum("total_invoice_usd").alias("billed_usd"),
        F.coalesce(exact_sum(F.when(paid, F.col("total_invoice_usd"))), F.lit(0.0)).alias("collected_usd"),
    )
    return g.select(
        "client_id", "invoice_year", "invoices", "billed_usd", "collected_usd",
        (F.col("billed_usd") - F.col("collected_usd")).alias("outstanding_usd"),
        M.ratio_pct("collected_usd", "billed_usd", 2).alias("collection_pct"),
    )


def top_clients_by_billing(invoices: DataFrame, year: int = 2024, k: int = 10) -> DataFrame:
    g = (
        invoices.where(F.col("client_id").isNotNull() & (F.year("invoice_date") == year))
        .groupBy("client_id")
        .agg(exact_sum("total_invoice_usd").alias("billed_usd"), F.count(F.lit(1)).alias("invoices"))
    )
    out = top_k(g, [F.col("billed_usd").desc_nulls_last(), F.col("client_id").asc()], k,
                position_type="int")
    return out.select("position", "client_id", "billed_usd", "invoices")


def billing_period_gaps(dim_plants: DataFrame, readings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Plant-months between a plant's first and last metered month billed 0 or 2+ times."""
    spans = (
        readings.where(F.col("plant_id").isNotNull() & F.col("reading_timestamp").isNotNull())
        .groupBy("plant_id")
        .agg(F.min("reading_timestamp").alias("_a"), F.max("reading_timestamp").alias("_b"))
        .join(dim_plants.select("plant_id"), "plant_id", "left_semi")
    )
    months = spans.select(
        "plant_id",
        F.explode(F.sequence(F.trunc(F.to_date("_a"), "month"), F.trunc(F.to_date("_b"), "month"),
                             F.expr("interval 1 month"))).alias("_m"),
    ).select("plant_id", M.year_month("_m").alias("ym"))
    billed = invoices.groupBy("plant_id", F.col("billing_period").alias("ym")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    return months.join(billed, ["plant_id", "ym"], "left").where(n != 1).select(
        "plant_id", "ym", n.alias("invoices"),
        F.when(n == 0, "missing").otherwise("duplicate").alias("issue"),
    )


def invoice_reconciliation(invoices: DataFrame, fact: DataFrame, dim_plants: DataFrame) -> DataFrame:
    """Billed MWh and totals against metered MWh and the contract billing formula."""
    inv = (
        invoices.where(F.col("plant_id").isNotNull() & F.col("billing_period").isNotNull())
        .groupBy("plant_id", F.col("billing_period").alias("ym"))
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("energy_delivered_mwh").alias("billed_mwh"),
             exact_sum("total_invoice_usd").alias("invoiced_usd"))
    )
    met = (
        fact.where(F.col("plant_id").isNotNull() & F.col("reading_date").isNotNull())
        .groupBy("plant_id", M.year_month("reading_date").alias("ym"))
        .agg(exact_sum("energy_mwh").alias("metered_mwh"))
    )
    dims = dim_plants.select("plant_id", "tariff_usd_per_mwh", "contracted_capacity_mw")
    j = inv.join(met, ["plant_id", "ym"], "full").join(dims, "plant_id", "left")
    expected = F.round(
        F.col("billed_mwh") * F.col("tariff_usd_per_mwh") + F.lit(1000.0) * F.col("contracted_capacity_mw"), 2
    )
    return j.select(
        "plant_id", "ym", F.coalesce("_n", F.lit(0)).cast("bigint").alias("invoices"),
        "billed_mwh", "invoiced_usd", "metered_mwh",
        (F.col("billed_mwh") - F.col("metered_mwh")).alias("mwh_gap"),
        expected.alias("expected_usd"),
        (F.col("invoiced_usd") - expected).alias("invoice_gap_usd"),
    )


# ---------------------------------------------------------------- gold reports

def fact_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("readings"),
        exact_sum("energy_mwh").alias("total_energy_mwh"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.count_if(F.col("plant_key").isNull()).alias("null_plant_keys"),
    )


def plant_summary(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("plant_id").agg(
        exact_avg("availability_factor_pct").alias("avg_availability_pct"),
        exact_avg("capacity_factor_pct").alias("avg_capacity_factor_pct"),
        exact_sum("total_energy_mwh").alias("total_mwh"),
        exact_sum("total_invoice_usd").alias("total_billed_usd"),
    )


def revenue_per_mwh(monthly: DataFrame) -> DataFrame:
    e = F.col("total_energy_mwh")
    return monthly.select(
        "plant_id", "plant_key", "reading_ym", "total_energy_mwh", "total_invoice_usd",
        F.when(e > 0, F.round(F.try_divide(F.col("total_invoice_usd"), e), 2)).alias("revenue_per_mwh"),
    )


def quarterly_availability(fact: DataFrame) -> DataFrame:
    q = ((F.col("reading_month") - 1) / 3).cast("int") + 1
    g = (
        fact.where(F.col("reading_date").isNotNull())
        .groupBy("plant_id", "reading_year", q.alias("reading_quarter"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("is_available").alias("_avail"),
            exact_sum("energy_mwh").alias("_e"),
            exact_sum("contracted_mwh").alias("_c"),
        )
    )
    return g.select(
        "plant_id", "reading_year", "reading_quarter", "readings",
        F.round(F.try_divide(F.col("_avail"), F.col("readings")) * 100, 2).alias("availability_factor_pct"),
        M.ratio_pct("_e", "_c", 2).alias("contracted_delivery_pct"),
    )


def heat_rate_deviation(fact: DataFrame) -> DataFrame:
    """Plants ranked per year by distance of their mean heat rate from the fleet's.

    The fleet mean is reading-weighted: per-year sums of the per-plant sums
    and counts, so only one row per plant-year enters the window.
    """
    g = (
        fact.where(F.col("plant_id").isNotNull() & F.col("reading_year").isNotNull()
                   & F.col("heat_rate_btu_kwh").isNotNull())
        .groupBy("plant_id", "reading_year")
        .agg(F.sum(scaled("heat_rate_btu_kwh")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    yr = Window.partitionBy("reading_year")
    avg = F.col("_s").cast("double") / (F.col("_n") * F.lit(float(SCALE)))
    fleet = F.sum("_s").over(yr).cast("double") / (F.sum("_n").over(yr) * F.lit(float(SCALE)))
    out = g.select("plant_id", "reading_year", avg.alias("avg_heat_rate"), fleet.alias("fleet_avg_heat_rate"))
    out = out.withColumn("deviation", F.col("avg_heat_rate") - F.col("fleet_avg_heat_rate"))
    rank = F.rank().over(Window.partitionBy("reading_year").orderBy(F.abs("deviation").desc()))
    return out.withColumn("deviation_rank", rank.cast("int"))


def regional_capacity_ranking(monthly: DataFrame, dim_plants: DataFrame) -> DataFrame:
    m = monthly.where(F.col("plant_id").isNotNull() & F.col("reading_ym").isNotNull()
                      & F.col("capacity_factor_pct").isNotNull())
    j = m.join(dim_plants.select("plant_id", "region"), "plant_id")
    w = Window.partitionBy("region", "reading_ym").orderBy(F.col("capacity_factor_pct").desc())
    return j.select("region", "reading_ym", "plant_id", "capacity_factor_pct",
                    F.rank().over(w).cast("int").alias("region_rank"))


def client_portfolio(dim_plants: DataFrame) -> DataFrame:
    return dim_plants.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("plants"),
        exact_sum("installed_capacity_mw").alias("installed_mw"),
        exact_sum("contracted_capacity_mw").alias("contracted_mw"),
        exact_sum("annual_contracted_revenue_usd").alias("annual_contracted_revenue_usd"),
        exact_avg("tariff_usd_per_mwh").alias("mean_tariff"),
    )


def expiring_contracts(dim_contracts: DataFrame, horizon_months: float = 12) -> DataFrame:
    return dim_contracts.where(
        F.col("is_current") & F.col("months_remaining").isNotNull()
        & (F.col("months_remaining") <= horizon_months)
    ).select("contract_key", "contract_id", "plant_id", "client_id", "contract_end_date",
             "months_remaining", "tariff_usd_per_mwh")


def contract_audit_listing(dim_contracts: DataFrame) -> DataFrame:
    order = [F.col("contract_id").asc(), F.col("is_current").asc(), F.col("effective_start_date").asc()]
    out = global_position(dim_contracts.select(
        "contract_id", "client_name", "tariff_usd_per_mwh", "contract_status", "is_current",
        "effective_start_date"), order)
    return out.select("position", "contract_id", "client_name", "tariff_usd_per_mwh",
                      "contract_status", "is_current", "effective_start_date")


def current_plants_preview(dim_plants: DataFrame, n: int = 20) -> DataFrame:
    out = top_k(dim_plants, [F.col("plant_id").asc()], n)
    return out.select("position", "plant_id", "plant_name", "region", "installed_capacity_mw",
                      "available_capacity_mw", "contract_id")


def check_orphans(dim_plants: DataFrame, fact: DataFrame) -> DataFrame:
    a = dim_plants.agg(F.lit("plant_without_contract").alias("check_name"),
                       F.count(F.lit(1)).alias("checked"),
                       F.count_if(F.col("contract_id").isNull()).alias("violations"))
    b = fact.agg(F.lit("reading_without_plant_key").alias("check_name"),
                 F.count(F.lit(1)).alias("checked"),
                 F.count_if(F.col("plant_key").isNull()).alias("violations"))
    return a.unionByName(b)


# ---------------------------------------------------------------- history

def plants_as_of_date(plant_history: DataFrame, day: str) -> DataFrame:
    return as_of_rows(plant_history, day).select(
        "plant_id", "skey", "plant_name", "region", "installed_capacity_mw", "available_capacity_mw",
        "client_id", "effective_start_date",
    )


def tariff_change_log(contract_history: DataFrame) -> DataFrame:
    w = Window.partitionBy("contract_id").orderBy("effective_start_date")
    old = F.lag("tariff_usd_per_mwh").over(w)
    t = contract_history.select(
        "contract_id", F.col("effective_start_date").alias("changed_on"),
        old.alias("old_tariff"), F.col("tariff_usd_per_mwh").alias("new_tariff"),
    )
    t = t.where(F.col("old_tariff").isNotNull() & ~F.col("old_tariff").eqNullSafe(F.col("new_tariff")))
    return t.withColumn(
        "change_pct",
        F.round(F.try_divide(F.col("new_tariff") - F.col("old_tariff"), F.col("old_tariff")) * 100, 2),
    )


def vanished_keys(plant_history: DataFrame, raw_plants: DataFrame) -> DataFrame:
    """Plants still current although the latest register snapshot no longer lists them."""
    latest = raw_plants.select(F.max("snapshot_date")).scalar()
    seen = raw_plants.where(F.col("plant_id").isNotNull()).groupBy("plant_id").agg(
        F.max("snapshot_date").alias("last_seen_snapshot")
    )
    cur = current_rows(plant_history).select("plant_id")
    return cur.join(seen, "plant_id").where(F.col("last_seen_snapshot") < latest)


def history_integrity(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Per-key history checks counted in one pass over the versions."""
    w = Window.partitionBy(key).orderBy("effective_start_date", "effective_end_date")
    reach = F.max("effective_end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.lead("effective_start_date").over(w)
    v = history.select(
        key, "skey", "is_current",
        (reach > F.col("effective_start_date")).alias("_overlap"),
        (nxt.isNotNull() & (F.col("effective_end_date") != nxt)).alias("_gap"),
    )
    per_key = v.groupBy(key).agg(
        F.count_if("is_current").alias("_cur"),
        F.max(F.coalesce("_overlap", F.lit(False))).alias("_ov"),
        F.max(F.coalesce("_gap", F.lit(False))).alias("_gp"),
    )
    k = per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_cur") > 1).alias("multiple_current"),
        F.count_if(F.col("_cur") == 0).alias("no_current"),
        F.count_if("_ov").alias("overlap"),
        F.count_if("_gp").alias("gap"),
    )
    dup = history.groupBy("skey").agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") > 1))
    both = k.withColumn("duplicate_skey", dup.scalar())
    checks = ["multiple_current", "no_current", "overlap", "gap", "duplicate_skey"]
    stack = ", ".join(f"'{c}', {c}" for c in checks)
    return both.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(checks)}, {stack}) as (check_name, violations)"),
        "keys",
    ).select("table_name", "check_name", F.col("violations").cast("bigint"), F.col("keys").cast("bigint"))


def version_counts(plant_history: DataFrame, contract_history: DataFrame,
                   dim_contracts: DataFrame) -> DataFrame:
    def counts(h: DataFrame, name: str) -> DataFrame:
        return h.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("total_versions"),
            F.count_if("is_current").alias("current_versions"),
            F.count_if(~F.col("is_current")).alias("historical_versions"),
        )

    status = F.col("contract_status")
    active = dim_contracts.agg(F.count_if(status == "Active")).scalar()
    not_active = dim_contracts.agg(F.count_if(status != "Active")).scalar()
    p = counts(plant_history, "plant_master").select(
        "*", F.lit(None).cast("bigint").alias("active"), F.lit(None).cast("bigint").alias("not_active")
    )
    c = counts(contract_history, "contracts").select("*", active.alias("active"), not_active.alias("not_active"))
    return p.unionByName(c)


# ---------------------------------------------------------------- feeds and quality

def high_watermarks(feeds: dict[str, DataFrame]) -> DataFrame:
    """Largest event time or date per event feed, as text, with NULL counts."""
    specs = [
        ("scada_plant_hourly", "reading_timestamp", False),
        ("scada_equipment_alarms", "alarm_timestamp", False),
        ("erp_invoices", "invoice_date", True),
        ("erp_fuel_deliveries", "delivery_date", True),
    ]
    parts = []
    for name, column, is_date in specs:
        v = parse_iso_date(column) if is_date else F.col(column)
        fmt = "yyyy-MM-dd" if is_date else "yyyy-MM-dd HH:mm:ss"
        parts.append(feeds[name].agg(
            F.lit(name).alias("table_name"), F.lit(column).alias("watermark_column"),
            F.date_format(F.max(v), fmt).alias("high_watermark"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(v.isNull()).alias("null_values"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATE_COLUMNS = [
    ("erp_plant_master", "commissioning_date"), ("erp_plant_master", "last_upgrade_date"),
    ("erp_contracts", "contract_start_date"), ("erp_contracts", "contract_end_date"),
    ("erp_invoices", "invoice_date"), ("erp_invoices", "payment_date"),
    ("erp_fuel_deliveries", "delivery_date"),
]


def unparseable_dates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Distinct date text that is not an exact ``yyyy-MM-dd`` calendar date."""
    out = None
    for table in dict.fromkeys(t for t, _ in DATE_COLUMNS):
        cols = [c for t, c in DATE_COLUMNS if t == table]
        df = feeds[table].select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                                for c in cols])).alias("_d")
        ).select("_d.*")
        bad = df.where(F.col("raw_value").isNotNull() & ~F.coalesce(is_iso_date("raw_value"), F.lit(False)))
        g = bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "column_name", "raw_value", "rows"
        )
        out = g if out is None else out.unionByName(g)
    return out


def feed_quality_scorecard(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rule violations per feed and rule, each feed scanned once."""
    r = feeds["scada_plant_hourly"]
    known = feeds["erp_plant_master"].where(F.col("plant_id").isNotNull()).select(
        "plant_id").distinct().withColumn("_known", F.lit(True))
    r = r.join(known, "plant_id", "left")
    mw, hr, fq = F.col("mw_output"), F.col("heat_rate_btu_kwh"), F.col("frequency_hz")
    read_rules = [
        ("negative_output", mw < 0), ("null_output", mw.isNull()),
        ("heat_rate_out_of_range", hr.isNotNull() & ~hr.between(7000, 15000)),
        ("frequency_out_of_range", ~fq.between(48, 52)),
        ("null_plant_id", F.col("plant_id").isNull()),
        ("null_timestamp", F.col("reading_timestamp").isNull()),
        ("orphan_plant", F.col("plant_id").isNotNull() & F.col("_known").isNull()),
    ]
    sev = F.upper(F.col("severity"))
    alarm_rules = [
        ("unknown_severity", sev.isNull() | ~sev.isin(*SEVERITIES)),
        ("resolved_before_raised", F.col("resolved_timestamp") < F.col("alarm_timestamp")),
        ("null_duration", F.col("duration_minutes").isNull()),
    ]
    plant_rules = [
        ("null_plant_id", F.col("plant_id").isNull()),
        ("available_over_installed", F.col("available_capacity_mw") > F.col("installed_capacity_mw")),
        ("blank_region", F.col("region").isNull() | (F.trim(F.col("region")) == "")),
    ]
    tariff = F.col("tariff_usd_per_mwh")
    contract_rules = [
        ("null_contract_id", F.col("contract_id").isNull()),
        ("negative_tariff", tariff < 0), ("null_tariff", tariff.isNull()),
    ]
    pay = F.upper(F.col("payment_status"))
    diff = F.col("total_invoice_usd") - (F.col("capacity_charge_usd") + F.col("energy_charge_usd"))
    invoice_rules = [
        ("unknown_payment_status", pay.isNull() | ~pay.isin(*PAYMENT_STATUSES)),
        ("total_mismatch", F.abs(diff) > 0.01),
    ]
    cost, vol = F.col("total_cost_usd"), F.col("volume_mscf")
    fuel_rules = [
        ("negative_cost", cost < 0), ("null_cost", cost.isNull()),
        ("non_positive_volume", vol <= 0), ("null_volume", vol.isNull()),
    ]
    parts = [
        Q.violation_counts(r, "scada_plant_hourly", read_rules),
        Q.violation_counts(feeds["scada_equipment_alarms"], "scada_equipment_alarms", alarm_rules),
        Q.violation_counts(feeds["erp_plant_master"], "erp_plant_master", plant_rules),
        Q.violation_counts(feeds["erp_contracts"], "erp_contracts", contract_rules),
        Q.violation_counts(feeds["erp_invoices"], "erp_invoices", invoice_rules),
        Q.violation_counts(feeds["erp_fuel_deliveries"], "erp_fuel_deliveries", fuel_rules),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_monitor(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("dq_source", "dq_reason", F.col("snapshot_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("rejects")
    )


def table_row_counts(tables: list[tuple[str, str, DataFrame | None]]) -> DataFrame:
    """Row count per (layer, table); a missing table (None) reports NULL.

    All counts are one union of one-row aggregates, a single action.
    """
    out = None
    for layer, name, df in tables:
        if df is None:
            part = None
        else:
            part = df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                          F.count(F.lit(1)).alias("row_count"))
        if part is None:
            continue
        out = part if out is None else out.unionByName(part)
    missing = [(layer, name) for layer, name, df in tables if df is None]
    if missing:
        miss = SparkSession.active().createDataFrame(missing, "layer string, table_name string").withColumn(
            "row_count", F.lit(None).cast("bigint"))
        out = miss if out is None else out.unionByName(miss)
    return out


# ---------------------------------------------------------------- further reports

# Heat content of pipeline natural gas, Btu per thousand cubic feet (published US average, about
# 1,037 Btu per cubic foot).
GAS_BTU_PER_MSCF = 1_037_000.0


def contract_changes(contract_history: DataFrame) -> DataFrame:
    """Each contract version with what opened it: a new contract, a renewal (new term) or a change."""
    w = Window.partitionBy("contract_id").orderBy("effective_start_date")
    old_hash = F.lag("_row_hash").over(w)
    old_start = F.lag("contract_start_date").over(w)
    kind = (F.when(old_hash.isNull(), "new")
            .when(old_start != F.col("contract_start_date"), "renewed")
            .otherwise("changed"))
    return contract_history.select(
        "contract_id", "effective_start_date", kind.alias("change_type"),
        old_start.alias("old_term_start"), F.col("contract_start_date").alias("new_term_start"),
        old_hash.alias("old_hash"), F.col("_row_hash").alias("new_hash"),
    )


def fuel_heat_rate_monthly(readings: DataFrame, btu_per_mscf: float = GAS_BTU_PER_MSCF) -> DataFrame:
    """Heat rate from fuel burned over energy generated, per plant and month, beside the sensor mean.

    fuel_heat_rate = fuel (mscf) x Btu per mscf / (energy MWh x 1000 kWh), 1 dp, NULL without energy.
    """
    g = (
        readings.where(F.col("plant_id").isNotNull() & F.col("reading_timestamp").isNotNull())
        .groupBy("plant_id", M.year_month("reading_timestamp").alias("reading_ym"))
        .agg(
            exact_sum("fuel_consumed_mscf").alias("fuel_mscf"),
            exact_sum("energy_mwh").alias("energy_mwh"),
            exact_avg("heat_rate_btu_kwh").alias("sensor_heat_rate_btu_kwh"),
        )
    )
    fuel_rate = F.when(
        F.col("energy_mwh") > 0,
        F.round(F.col("fuel_mscf") * F.lit(btu_per_mscf) / (F.col("energy_mwh") * F.lit(1000.0)), 1),
    )
    return g.select(
        "plant_id", "reading_ym", "fuel_mscf", "energy_mwh", fuel_rate.alias("fuel_heat_rate_btu_kwh"),
        "sensor_heat_rate_btu_kwh",
        (fuel_rate - F.col("sensor_heat_rate_btu_kwh")).alias("difference_btu_kwh"),
    )
