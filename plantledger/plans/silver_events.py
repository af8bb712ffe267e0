"""Silver cleaning of the event feeds: readings, alarms, invoices, fuel.

Readings, alarms and fuel are row-wise projections: one output row per input
row, no shuffle, so they run inside one whole-stage-codegen span next to the
scan and scale with the number of files. Invoices keep the latest export of
each invoice (one shuffle on the invoice id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantledger.functions import cleaning as C
from plantledger.functions import measures as M

# Canonical spellings, matched on the upper case of the raw text.
SEVERITIES = {"CRITICAL": "CRITICAL", "WARNING": "WARNING", "INFO": "INFO"}
PAYMENT_STATUSES = {"PAID": "Paid", "OUTSTANDING": "Outstanding"}

# Valid ranges; values outside become NULL while the row is kept.
HEAT_RATE_RANGE = (7000.0, 15000.0)
FREQUENCY_RANGE = (48.0, 52.0)

READING_COLUMNS = [
    "reading_id", "plant_id", "reading_timestamp", "mw_output", "fuel_consumed_mscf",
    "heat_rate_btu_kwh", "load_factor_pct", "frequency_hz", "voltage_kv", "status",
    "export_file", "energy_mwh", "is_available", "load_profile", "reading_date",
    "reading_hour", "reading_month", "reading_year", "_silver_load_ts",
]


def _ts(run_ts):
    """Load timestamp: a fixed run time, a column (per-row run time) or NULL."""
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.lit(run_ts).cast("timestamp") if run_ts else F.lit(None).cast("timestamp")


def clean_readings(raw: DataFrame, run_ts, interval_hours: float = M.INTERVAL_HOURS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Clean telemetry and derive energy, availability, load profile and calendar parts."""
    mw = C.floor_at_zero("mw_output")
    ts = F.col("reading_timestamp")
    return raw.select(
        "reading_id", "plant_id", "reading_timestamp",
        mw.alias("mw_output"),
        "fuel_consumed_mscf",
        C.null_outside("heat_rate_btu_kwh", *HEAT_RATE_RANGE).alias("heat_rate_btu_kwh"),
        "load_factor_pct",
        C.null_outside("frequency_hz", *FREQUENCY_RANGE).alias("frequency_hz"),
        "voltage_kv", "status", "export_file",
        M.interval_energy(mw, interval_hours).alias("energy_mwh"),
        M.availability_flag("status").alias("is_available"),
        M.load_profile("load_factor_pct").alias("load_profile"),
        F.to_date(ts).alias("reading_date"),
        F.hour(ts).alias("reading_hour"),
        F.month(ts).alias("reading_month"),
        F.year(ts).alias("reading_year"),
        _ts(run_ts).alias("_silver_load_ts"),
        *keep,
    )


def clean_alarms(raw: DataFrame, run_ts, keep: Sequence[str] = ()) -> DataFrame:
    """Canonical severity, critical downtime hours and calendar parts; all rows kept."""
    severity = C.canonical_enum("severity", SEVERITIES, "UNKNOWN")
    ts = F.col("alarm_timestamp")
    return raw.select(
        "alarm_id", "plant_id", "equipment_id", "alarm_timestamp", "alarm_code",
        "alarm_short_name", "alarm_description",
        severity.alias("severity"),
        "duration_minutes", "resolved_timestamp", "operator_id", "export_file",
        M.critical_downtime_hours(severity, "duration_minutes").alias("downtime_hrs"),
        F.to_date(ts).alias("alarm_date"),
        F.month(ts).alias("alarm_month"),
        F.year(ts).alias("alarm_year"),
        _ts(run_ts).alias("_silver_load_ts"),
        *keep,
    )


def reversed_alarms(alarms: DataFrame) -> DataFrame:
    """Alarms recorded as resolved before they were raised (kept, only reported)."""
    return alarms.where(F.col("resolved_timestamp") < F.col("alarm_timestamp"))


def clean_fuel(raw: DataFrame, run_ts, keep: Sequence[str] = ()) -> DataFrame:
    """Invalid cost and volume become NULL; the delivery date is typed."""
    d = C.parse_iso_date("delivery_date")
    return raw.select(
        "delivery_id", "plant_id", d.alias("delivery_date"), "fuel_type",
        F.when(F.col("volume_mscf") > 0, F.col("volume_mscf")).alias("volume_mscf"),
        "unit_cost_usd_mscf",
        F.when(F.col("total_cost_usd") >= 0, F.col("total_cost_usd")).alias("total_cost_usd"),
        "supplier", "pipeline_segment", "export_file",
        F.month(d).alias("delivery_month"),
        F.year(d).alias("delivery_year"),
        _ts(run_ts).alias("_silver_load_ts"),
        *keep,
    )


def clean_invoice_rows(raw: DataFrame, as_of: str, run_ts) -> DataFrame:
    """Row-wise invoice cleaning: canonical status, typed dates, payment days, overdue."""
    status = C.canonical_enum("payment_status", PAYMENT_STATUSES, "Unknown")
    inv = C.parse_iso_date("invoice_date")
    paid = C.parse_iso_date("payment_date")
    return raw.select(
        "invoice_id", "contract_id", "client_id", "plant_id", "billing_period",
        "energy_delivered_mwh", "capacity_charge_usd", "energy_charge_usd", "total_invoice_usd",
        inv.alias("invoice_date"),
        status.alias("payment_status"),
        paid.alias("payment_date"),
        "export_file",
        F.datediff(paid, inv).alias("days_to_payment"),
        M.overdue_flag(status, inv, as_of).alias("is_overdue"),
        _ts(run_ts).alias("_silver_load_ts"),
    )


def _pick_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    w = Window.partitionBy(key).orderBy(order)
    # Dealt out first: else every task sorts its whole rows before the shuffle too, in memory that grows with its part of the files.
    return df.repartition(F.col(key)).withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` per ``key`` (ties are copies).

    One shuffle on the key and one sort inside each partition. Keys are
    business ids that repeat only across a few exports, so partial
    aggregation would save little, and aggregating whole rows (string
    buffers) would force a sort-based aggregate on both sides of the shuffle.
    """
    return _pick_per_key(df, key, F.col(order_col).desc())


def earliest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the smallest ``order_col`` per ``key`` (see ``latest_per_key``)."""
    return _pick_per_key(df, key, F.col(order_col).asc())


def silver_invoices(raw: DataFrame, as_of: str, run_ts) -> DataFrame:
    """Current state of every invoice: its row from the latest export, cleaned."""
    latest = latest_per_key(raw, "invoice_id", "export_file")
    return clean_invoice_rows(latest.select(*raw.columns), as_of, run_ts)
