"""All layers of the warehouse as lazily built DataFrames over one feeds folder.

``Lakehouse`` is the batch view a first run computes: every feed read whole,
cleaned into silver, and modelled into gold. Nothing runs until a query calls
an action, so a report that needs only readings never scans the registers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantledger.plans import gold as G
from plantledger.plans import silver_events as SE
from plantledger.plans import silver_history as SH
from plantledger.sources.feeds import read_feed

# Reporting date and load time used by the published reports.
REPORT_AS_OF = "2025-01-01"
REPORT_RUN_TS = "2025-01-01 02:00:00"


class Lakehouse:
    def __init__(self, spark: SparkSession, feeds_dir: str, as_of: str = REPORT_AS_OF,
                 run_ts: str | None = REPORT_RUN_TS):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self.as_of = as_of
        self.run_ts = run_ts

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, name)

    # raw feeds
    @property
    def raw_plants(self) -> DataFrame:
        return self.feed("erp_plant_master")

    @property
    def raw_contracts(self) -> DataFrame:
        return self.feed("erp_contracts")

    @property
    def raw_readings(self) -> DataFrame:
        return self.feed("scada_plant_hourly")

    @property
    def raw_alarms(self) -> DataFrame:
        return self.feed("scada_equipment_alarms")

    @property
    def raw_invoices(self) -> DataFrame:
        return self.feed("erp_invoices")

    @property
    def raw_fuel(self) -> DataFrame:
        return self.feed("erp_fuel_deliveries")

    # silver
    @cached_property
    def plant_history(self) -> DataFrame:
        return SH.plant_history(self.raw_plants)

    @cached_property
    def contract_history(self) -> DataFrame:
        return SH.contract_history(self.raw_contracts)

    @cached_property
    def quarantine(self) -> DataFrame:
        return SH.quarantine(self.raw_plants, self.raw_contracts)

    @cached_property
    def readings(self) -> DataFrame:
        return SE.clean_readings(self.raw_readings, self.run_ts)

    @cached_property
    def alarms(self) -> DataFrame:
        return SE.clean_alarms(self.raw_alarms, self.run_ts)

    @cached_property
    def invoices(self) -> DataFrame:
        return SE.silver_invoices(self.raw_invoices, self.as_of, self.run_ts)

    @cached_property
    def fuel(self) -> DataFrame:
        return SE.clean_fuel(self.raw_fuel, self.run_ts)

    # gold
    @cached_property
    def dim_plants(self) -> DataFrame:
        return G.dim_plants(self.plant_history, self.contract_history, self.run_ts)

    @cached_property
    def dim_contracts(self) -> DataFrame:
        return G.dim_contracts(self.contract_history, self.plant_history, self.as_of, self.run_ts)

    @cached_property
    def fact_generation(self) -> DataFrame:
        return G.fact_from_histories(self.readings, self.plant_history, self.contract_history, self.run_ts)

    @cached_property
    def fact_monthly(self) -> DataFrame:
        return G.fact_monthly_performance(self.fact_generation, self.fuel, self.invoices, self.run_ts)
