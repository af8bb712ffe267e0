"""Named jobs over a folder of feeds, each ``(spark, feeds_dir) -> DataFrame``.

These are the published reports and tables of the warehouse computed as a
first run over whole feeds. Reporting date and load time are the
``lakehouse.REPORT_*`` constants.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.plans import billing_periods as BP
from plantledger.plans import period_alignment as PA
from plantledger.plans import gold as G
from plantledger.plans import monthly_bills as MB
from plantledger.plans import outages as O
from plantledger.plans import publishing
from plantledger.plans import reports as R
from plantledger.plans import silver_events as SE
from plantledger.plans import silver_history as SH
from plantledger.plans.lakehouse import Lakehouse
from plantledger.schemas import FEEDS
from plantledger.session import checkpoint_dir, configure
from plantledger.sources.feeds import feed_exists

# Point-in-time date of the register view.
PLANTS_AS_OF_DATE = "2024-06-15"


def _lh(spark: SparkSession, feeds_dir: str) -> Lakehouse:
    return Lakehouse(configure(spark), feeds_dir)


def _feeds(lh: Lakehouse) -> dict[str, DataFrame]:
    return {name: lh.feed(name) for name in FEEDS}


# silver and gold tables
def silver_plant_master(spark, feeds_dir):
    return SH.capacity_checked(_lh(spark, feeds_dir).plant_history)


def silver_contracts(spark, feeds_dir):
    return _lh(spark, feeds_dir).contract_history


def silver_plant_readings(spark, feeds_dir):
    return _lh(spark, feeds_dir).readings


def silver_equipment_alarms(spark, feeds_dir):
    return _lh(spark, feeds_dir).alarms


def silver_invoices(spark, feeds_dir):
    return _lh(spark, feeds_dir).invoices


def silver_fuel_deliveries(spark, feeds_dir):
    return _lh(spark, feeds_dir).fuel


def dq_quarantine_all(spark, feeds_dir):
    return _lh(spark, feeds_dir).quarantine


def gold_dim_plants(spark, feeds_dir):
    return _lh(spark, feeds_dir).dim_plants


def gold_dim_contracts(spark, feeds_dir):
    return _lh(spark, feeds_dir).dim_contracts


def gold_fact_generation(spark, feeds_dir):
    return _lh(spark, feeds_dir).fact_generation


def gold_fact_monthly_performance(spark, feeds_dir):
    return _lh(spark, feeds_dir).fact_monthly


# register and history reports
def scd2_initial_load(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    raw = lh.raw_plants
    first = raw.where(F.col("snapshot_date") == raw.select(F.min("snapshot_date")).scalar())
    return SH.plant_history(first)


def plant_row_hash(spark, feeds_dir):
    return SH.plant_row_hashes(_lh(spark, feeds_dir).raw_plants)


def plant_changes_between_snapshots(spark, feeds_dir):
    return SH.plant_versions_opened(_lh(spark, feeds_dir).raw_plants)


def contract_rule_split(spark, feeds_dir):
    tagged = SH.classify_contracts(_lh(spark, feeds_dir).raw_contracts)
    return tagged.select("contract_id", "plant_id", "snapshot_date", "tariff_usd_per_mwh",
                         "contract_start_date", "dq_reason", "is_clean")


def check_capacity(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return SH.capacity_violations(lh.raw_plants, lh.plant_history)


def history_integrity_check(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.history_integrity(lh.plant_history, "plant_id", "plant_master").unionByName(
        R.history_integrity(lh.contract_history, "contract_id", "contracts"))


def plants_as_of_date(spark, feeds_dir):
    return R.plants_as_of_date(_lh(spark, feeds_dir).plant_history, PLANTS_AS_OF_DATE)


def tariff_change_log(spark, feeds_dir):
    return R.tariff_change_log(_lh(spark, feeds_dir).contract_history)


def vanished_keys(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.vanished_keys(lh.plant_history, lh.raw_plants)


def version_counts(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.version_counts(lh.plant_history, lh.contract_history, lh.dim_contracts)


def quarantine_monitor(spark, feeds_dir):
    return R.quarantine_monitor(_lh(spark, feeds_dir).quarantine)


# dimension reports
def expiring_contracts(spark, feeds_dir):
    return R.expiring_contracts(_lh(spark, feeds_dir).dim_contracts)


def contract_audit_listing(spark, feeds_dir):
    return R.contract_audit_listing(_lh(spark, feeds_dir).dim_contracts)


def current_plants_preview(spark, feeds_dir):
    return R.current_plants_preview(_lh(spark, feeds_dir).dim_plants)


def client_portfolio(spark, feeds_dir):
    return R.client_portfolio(_lh(spark, feeds_dir).dim_plants)


def check_orphans(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.check_orphans(lh.dim_plants, lh.fact_generation)


# readings reports
def daily_plant_energy(spark, feeds_dir):
    return R.daily_plant_energy(_lh(spark, feeds_dir).readings)


def rolling_30d_energy(spark, feeds_dir):
    return R.rolling_30d_energy(R.daily_plant_energy(_lh(spark, feeds_dir).readings))


def hourly_output_profile(spark, feeds_dir):
    return R.hourly_output_profile(_lh(spark, feeds_dir).readings)


def load_profile_counts(spark, feeds_dir):
    return R.load_profile_counts(_lh(spark, feeds_dir).readings)


def reading_quality(spark, feeds_dir):
    return R.reading_quality(_lh(spark, feeds_dir).readings)


def monthly_output_quantiles(spark, feeds_dir):
    return R.monthly_output_quantiles(_lh(spark, feeds_dir).readings)


def reading_gap_report(spark, feeds_dir):
    return R.reading_gap_report(_lh(spark, feeds_dir).readings)


def reading_duplicates(spark, feeds_dir):
    return R.reading_duplicates(_lh(spark, feeds_dir).raw_readings)


def historical_tariff_pricing(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.historical_tariff_pricing(lh.readings, lh.contract_history)


def check_against_installed(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.check_against_installed(lh.readings, lh.contract_history, lh.plant_history)


# gold fact reports
def fact_totals(spark, feeds_dir):
    return R.fact_totals(_lh(spark, feeds_dir).fact_generation)


def plant_summary(spark, feeds_dir):
    return R.plant_summary(_lh(spark, feeds_dir).fact_monthly)


def revenue_per_mwh(spark, feeds_dir):
    return R.revenue_per_mwh(_lh(spark, feeds_dir).fact_monthly)


def quarterly_availability(spark, feeds_dir):
    return R.quarterly_availability(_lh(spark, feeds_dir).fact_generation)


def heat_rate_deviation(spark, feeds_dir):
    return R.heat_rate_deviation(_lh(spark, feeds_dir).fact_generation)


def regional_capacity_ranking(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.regional_capacity_ranking(lh.fact_monthly, lh.dim_plants)


# alarms
def check_alarm_order(spark, feeds_dir):
    return R.check_alarm_order(_lh(spark, feeds_dir).raw_alarms)


def plant_alarm_downtime_monthly(spark, feeds_dir):
    return R.plant_alarm_downtime_monthly(_lh(spark, feeds_dir).alarms)


def approx_alarming_equipment(spark, feeds_dir):
    return R.approx_alarming_equipment(_lh(spark, feeds_dir).alarms)


def equipment_alarm_stats(spark, feeds_dir):
    return R.equipment_alarm_stats(_lh(spark, feeds_dir).alarms)


def merged_critical_downtime(spark, feeds_dir):
    return R.merged_critical_downtime(_lh(spark, feeds_dir).alarms)


def downtime_vs_offline(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.downtime_vs_offline(lh.alarms, lh.readings)


# fuel
def monthly_fuel(spark, feeds_dir):
    return G.monthly_fuel(_lh(spark, feeds_dir).fuel)


def fuel_delivery_validation(spark, feeds_dir):
    return R.fuel_delivery_validation(_lh(spark, feeds_dir).raw_fuel)


def fuel_balance_monthly(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.fuel_balance_monthly(G.monthly_fuel(lh.fuel), lh.readings)


# invoices
def invoice_lifecycle(spark, feeds_dir):
    return R.invoice_lifecycle(_lh(spark, feeds_dir).raw_invoices)


def invoice_arithmetic_check(spark, feeds_dir):
    return R.invoice_arithmetic_check(_lh(spark, feeds_dir).invoices)


def overdue_invoices(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.overdue_invoices(lh.invoices, lh.as_of)


def billed_vs_collected(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.billed_vs_collected(lh.invoices, lh.as_of)


def top_clients_by_billing(spark, feeds_dir):
    return R.top_clients_by_billing(_lh(spark, feeds_dir).invoices)


def billing_period_gaps(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.billing_period_gaps(lh.dim_plants, lh.readings, lh.invoices)


def invoice_reconciliation(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return R.invoice_reconciliation(lh.invoices, lh.fact_generation, lh.dim_plants)


# feeds and quality
def high_watermark(spark, feeds_dir):
    return R.high_watermarks(_feeds(_lh(spark, feeds_dir)))


def unparseable_dates(spark, feeds_dir):
    return R.unparseable_dates(_feeds(_lh(spark, feeds_dir)))


def feed_quality_scorecard(spark, feeds_dir):
    return R.feed_quality_scorecard(_feeds(_lh(spark, feeds_dir)))


# Feeds that each silver and gold table is built from.
REGISTERS = ["erp_plant_master", "erp_contracts"]
TABLE_SOURCES = {
    ("silver", "plant_master", "plant_history"): ["erp_plant_master"],
    ("silver", "contracts", "contract_history"): ["erp_contracts"],
    ("silver", "plant_readings", "readings"): ["scada_plant_hourly"],
    ("silver", "equipment_alarms", "alarms"): ["scada_equipment_alarms"],
    ("silver", "invoices", "invoices"): ["erp_invoices"],
    ("silver", "fuel_deliveries", "fuel"): ["erp_fuel_deliveries"],
    ("silver", "dq_quarantine", "quarantine"): REGISTERS,
    ("gold", "dim_plants", "dim_plants"): REGISTERS,
    ("gold", "dim_contracts", "dim_contracts"): REGISTERS,
    ("gold", "fact_generation", "fact_generation"): [*REGISTERS, "scada_plant_hourly"],
    ("gold", "fact_monthly_performance", "fact_monthly"): [*REGISTERS, "scada_plant_hourly", "erp_fuel_deliveries", "erp_invoices"],
}


def table_row_counts(spark, feeds_dir):
    """Rows of every feed and table; NULL for a missing feed and for tables that need it."""
    lh = _lh(spark, feeds_dir)
    present = {name for name in FEEDS if feed_exists(spark, feeds_dir, name)}
    tables = [("raw", name, lh.feed(name) if name in present else None) for name in FEEDS]
    tables += [(layer, name, getattr(lh, table) if present.issuperset(sources) else None)
               for (layer, name, table), sources in TABLE_SOURCES.items()]
    return R.table_row_counts(tables)


# further reports
def contract_changes_between_snapshots(spark, feeds_dir):
    return R.contract_changes(_lh(spark, feeds_dir).contract_history)


def fuel_heat_rate_monthly(spark, feeds_dir):
    return R.fuel_heat_rate_monthly(_lh(spark, feeds_dir).readings)


# plant-months: availability, ratings, prices and closing
def plant_availability_by_hours(spark, feeds_dir):
    return BP.availability_by_hours(_lh(spark, feeds_dir).raw_readings)


def rated_output_compliance(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return BP.output_above_rating(lh.raw_readings, lh.plant_history)


def invoice_price_audit(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return BP.invoice_price_audit(lh.invoices, lh.contract_history)


def invoice_period_alignment(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return PA.shifted_invoices(lh.raw_readings, lh.raw_invoices)


def monthly_close_restatement(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return BP.monthly_close_restatement(lh.raw_readings, lh.raw_fuel)


def checked_monthly_publish(spark, feeds_dir):
    """Publishes into a new folder of the session's shared checkpoint folder."""
    lh = _lh(spark, feeds_dir)
    folder = os.path.join(checkpoint_dir(lh.spark), f"published-{uuid.uuid4().hex[:12]}")
    return publishing.publish_monthly(lh.spark, lh.raw_plants, lh.raw_contracts, lh.raw_readings, folder)


# outages and bills
def outage_trip_alarms(spark, feeds_dir):
    lh = _lh(spark, feeds_dir)
    return O.outage_alarms(O.outages(O.plant_times(lh.raw_readings)), lh.raw_alarms)


def monthly_billing_run(spark, feeds_dir):
    """Each reading counts as its latest export states it."""
    lh = _lh(spark, feeds_dir)
    raw = SE.latest_per_key(lh.raw_readings, "reading_id", "export_file")
    return MB.monthly_bills(SE.clean_readings(raw, None), lh.contract_history)
