"""Declared schemas of the six landed feeds and the feed specification.

Feeds are read with these schemas, never inferred: inference costs an extra
pass over the files and turns ``yyyy-MM`` text into timestamps.
ERP dates stay text at the raw layer because exports hold blank and malformed
values; the silver layer parses them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, D, I, TS, DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLANT_MASTER = _struct(
    ("plant_id", S), ("plant_name", S), ("location", S), ("region", S),
    ("installed_capacity_mw", D), ("available_capacity_mw", D), ("fuel_type", S),
    ("client_id", S), ("client_name", S), ("commissioning_date", S),
    ("last_upgrade_date", S), ("snapshot_date", DT),
)

CONTRACTS = _struct(
    ("contract_id", S), ("client_id", S), ("client_name", S), ("plant_id", S),
    ("contract_type", S), ("contracted_capacity_mw", D), ("tariff_usd_per_mwh", D),
    ("contract_start_date", S), ("contract_end_date", S), ("billing_cycle", S),
    ("currency", S), ("snapshot_date", DT),
)

READINGS = _struct(
    ("reading_id", S), ("plant_id", S), ("reading_timestamp", TS), ("mw_output", D),
    ("fuel_consumed_mscf", D), ("heat_rate_btu_kwh", D), ("load_factor_pct", D),
    ("frequency_hz", D), ("voltage_kv", D), ("status", S), ("export_file", S),
)

ALARMS = _struct(
    ("alarm_id", S), ("plant_id", S), ("equipment_id", S), ("alarm_timestamp", TS),
    ("alarm_code", S), ("alarm_short_name", S), ("alarm_description", S),
    ("severity", S), ("duration_minutes", I), ("resolved_timestamp", TS),
    ("operator_id", S), ("export_file", S),
)

INVOICES = _struct(
    ("invoice_id", S), ("contract_id", S), ("client_id", S), ("plant_id", S),
    ("billing_period", S), ("energy_delivered_mwh", D), ("capacity_charge_usd", D),
    ("energy_charge_usd", D), ("total_invoice_usd", D), ("invoice_date", S),
    ("payment_status", S), ("payment_date", S), ("export_file", S),
)

FUEL = _struct(
    ("delivery_id", S), ("plant_id", S), ("delivery_date", S), ("fuel_type", S),
    ("volume_mscf", D), ("unit_cost_usd_mscf", D), ("total_cost_usd", D),
    ("supplier", S), ("pipeline_segment", S), ("export_file", S),
)


@dataclass(frozen=True)
class Feed:
    """How one raw feed lands and loads.

    ``kind`` is ``event`` (appended past a high-water mark on
    ``watermark_column``) or ``snapshot`` (a full copy, replaced each run).
    ``watermark_is_date`` marks ERP feeds whose mark is ISO date text.
    """

    name: str
    schema: T.StructType
    kind: str
    source_system: str
    watermark_column: str | None = None
    watermark_is_date: bool = False
    key: str | None = None


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("scada_plant_hourly", READINGS, "event", "SCADA", "reading_timestamp", False, "reading_id"),
        Feed("scada_equipment_alarms", ALARMS, "event", "SCADA", "alarm_timestamp", False, "alarm_id"),
        Feed("erp_plant_master", PLANT_MASTER, "snapshot", "ERP", key="plant_id"),
        Feed("erp_contracts", CONTRACTS, "snapshot", "ERP", key="contract_id"),
        Feed("erp_invoices", INVOICES, "event", "ERP", "invoice_date", True, "invoice_id"),
        Feed("erp_fuel_deliveries", FUEL, "event", "ERP", "delivery_date", True, "delivery_id"),
    )
}

EVENT_FEEDS = [n for n, f in FEEDS.items() if f.kind == "event"]
SNAPSHOT_FEEDS = [n for n, f in FEEDS.items() if f.kind == "snapshot"]

# Columns whose change opens a new version, in digest order.
PLANT_TRACKED = [
    "plant_name", "location", "region", "installed_capacity_mw", "available_capacity_mw",
    "fuel_type", "client_id", "client_name", "last_upgrade_date",
]
CONTRACT_TRACKED = [
    "tariff_usd_per_mwh", "contracted_capacity_mw", "contract_end_date", "billing_cycle", "currency",
]
