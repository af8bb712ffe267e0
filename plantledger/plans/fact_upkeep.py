"""Keep the generation fact current night by night, without rebuilding it.

A night appends the facts of the readings that landed. Stored facts are touched only when a
register snapshot moves what they hold of their plant (key, client, contract, capacities,
tariff): then that plant's facts are written anew and its older ones no longer count. A quiet
night reads no stored fact, and facts of other plants are never rewritten.

Folders under the table's root, one ``run=<night>`` each:

* ``appended``: facts of the readings that landed that night;
* ``terms``: what the registers say of each plant, after a snapshot;
* ``moved``: plants whose terms changed that night;
* ``restated``: all earlier facts of these plants with the new terms;
* ``log``: restated facts and their change in revenue per plant, written last. A night without
  a log counts for nothing and is run again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.functions.aggregates import SCALE, scaled
from plantledger.operators.history import run_timestamp
from plantledger.plans import gold as G
from plantledger.plans import silver_events as SE
from plantledger.plans import silver_history as SH
from plantledger.schemas import FEEDS
from plantledger.sources.feeds import landed_feeds, read_table

#: Nights without register snapshots whose facts are written side by side; a night is a small write.
NIGHTS_AT_ONCE = 6
REVENUE = "billed_revenue_estimate_usd"
#: Fact columns that come from the registers.
FROM_REGISTERS = ["plant_key", "contract_id", "client_name", "theoretical_mwh", "contracted_mwh", REVENUE]
TERMS = ["plant_key", "contract_id", "client_name", "installed_capacity_mw", "contracted_capacity_mw", "tariff_usd_per_mwh"]


def differs(left: str, right: str, columns: list[str]) -> Column:
    """Whether two structs differ in any of the columns; NULL equals NULL."""
    return reduce(Column.__or__, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


class FactTable:
    """A stored generation fact under ``root``, fed from ``<landing>/<feed>/landing_date=<night>/``."""

    def __init__(self, spark: SparkSession, landing: str, root: str):
        self.spark, self.landing, self.root = spark, landing, root
        done = read_table(spark, f"{root}/log")
        self._last = None if done is None else str(done.agg(F.max("run")).first()[0])
        terms = self._read("terms")
        self._terms_of = set() if terms is None else {str(r[0]) for r in terms.select("run").distinct().collect()}

    # ------------------------------------------------------------ storage
    def _write(self, df: DataFrame, part: str, night: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{part}/run={night}")

    def _read(self, part: str) -> DataFrame | None:
        """All finished nights of a part; ``run`` is the night."""
        df = read_table(self.spark, f"{self.root}/{part}") if self._last else None
        return None if df is None else df.where(F.col("run") <= F.lit(self._last).cast("date"))

    def facts(self) -> DataFrame | None:
        """The fact table after the last finished night: per plant, what was written since its terms last moved."""
        appended, restated, moved = (self._read(part) for part in ("appended", "restated", "moved"))
        if restated is None:
            return None if appended is None else appended.select(G.FACT_COLUMNS)
        rows = restated.select(*G.FACT_COLUMNS, "run")
        rows = rows if appended is None else rows.unionByName(appended.select(*G.FACT_COLUMNS, "run"))
        since = moved.groupBy("plant_id").agg(F.max("run").alias("since"))
        return (rows.join(since, "plant_id", "left").where(F.col("since").isNull() | (F.col("run") >= F.col("since")))
                .select(G.FACT_COLUMNS))

    def log(self) -> DataFrame | None:
        """One row per night and plant with a new or restated fact; new ones are counted from the facts appended that night."""
        log, appended = self._read("log"), self._read("appended")
        if log is None:
            return None
        none = F.lit(0).cast("bigint")
        moves = log.select("run", "plant_id", none.alias("new"), F.col("restated_facts").alias("restated"), "change")
        if appended is not None:
            moves = moves.unionByName(appended.groupBy("run", "plant_id").agg(
                F.count(F.lit(1)).alias("new"), none.alias("restated"), F.lit(0).cast("decimal(38,0)").alias("change")))
        return (moves.groupBy(F.col("run").alias("as_of"), "plant_id")
                .agg(F.sum("new").alias("new_facts"), F.sum("restated").alias("restated_facts"),
                     F.round(F.sum("change").cast("double") / SCALE, 2).alias("revenue_change_usd"))
                .where("new_facts + restated_facts > 0"))

    # ------------------------------------------------------------ nights
    def nights(self) -> dict[str, set[str]]:
        """Landing nights not run yet, oldest first, each with the feeds that landed."""
        landed = landed_feeds(self.spark, self.landing, ("scada_plant_hourly", "erp_plant_master", "erp_contracts"))
        return {night: feeds for night, feeds in landed.items() if self._last is None or night > self._last}

    def run_all(self) -> None:
        """Run every night that has landed, oldest first.

        New facts depend on the latest registers only, so nights between two snapshots append
        theirs side by side. Each still counts only once it and all nights before it are logged.
        """
        quiet: list[str] = []
        for night, feeds in self.nights().items():
            if feeds == {"scada_plant_hourly"}:
                quiet.append(night)
            else:
                self._run_quiet(quiet)
                quiet = []
                self.run_night(night, feeds)
        self._run_quiet(quiet)

    def _run_quiet(self, nights: list[str]) -> None:
        if not nights:
            return
        facts = self._landed_facts(nights[0])
        pool = ThreadPoolExecutor(NIGHTS_AT_ONCE)
        try:
            for night, appended in [(night, pool.submit(self._append, night, facts)) for night in nights]:
                appended.result()
                self._finish(night)
        finally:
            pool.shutdown(cancel_futures=True)

    def run_night(self, night: str, feeds: set[str]) -> None:
        moved = self._restate(night) if feeds - {"scada_plant_hourly"} else None
        if "scada_plant_hourly" in feeds:
            self._append(night, self._landed_facts(night))
        self._finish(night, moved)

    def _landed_facts(self, night: str) -> DataFrame:
        """Facts of all landed readings with what the registers said on a night. Read only in part, one landing date at a time."""
        raw = self.spark.read.schema(FEEDS["scada_plant_hourly"].schema).parquet(f"{self.landing}/scada_plant_hourly")
        facts = G.fact_generation(SE.clean_readings(raw, None, keep=["landing_date"]), self._terms(night), None, keep=["landing_date"])
        return facts.withColumn("_gold_load_ts", run_timestamp("landing_date"))

    def _append(self, night: str, facts: DataFrame) -> None:
        """Write the facts of the readings that landed on a night."""
        self._write(facts.where(f"landing_date = date'{night}'").drop("landing_date"), "appended", night)

    def _finish(self, night: str, moved: DataFrame | None = None) -> None:
        """Log a night, which makes it count."""
        # One row without a plant, so that a finished night's log is never empty.
        restated = self.spark.range(0, 1, 1, 1).select(F.lit(None).cast("string").alias("plant_id"), F.lit(0).cast("bigint").alias("restated_facts"),
                                                       F.lit(0).cast("decimal(38,0)").alias("change"))
        self._write(restated if moved is None else restated.unionByName(moved).coalesce(1), "log", night)
        self._last = night

    def _terms(self, night: str) -> DataFrame:
        """What the registers said of each plant on a night: the latest stored terms."""
        stored = [n for n in self._terms_of if n <= night]
        if stored:
            return self.spark.read.parquet(f"{self.root}/terms/run={max(stored)}")
        kinds = ", ".join(f"{c} {'double' if c.endswith(('_mw', '_mwh')) else 'string'}" for c in ["plant_id", *TERMS])
        return self.spark.createDataFrame([], kinds)

    def _restate(self, night: str) -> DataFrame | None:
        """Take over the registers of a night, and write the facts of plants whose terms moved anew."""
        landed = {}
        for name in ("erp_plant_master", "erp_contracts"):
            rows = read_table(self.spark, f"{self.landing}/{name}")
            landed[name] = (self.spark.createDataFrame([], FEEDS[name].schema) if rows is None
                            else rows.where(F.col("landing_date") <= F.lit(night).cast("date")).drop("landing_date"))
        dimension = G.dim_plants(SH.plant_history(landed["erp_plant_master"]), SH.contract_history(landed["erp_contracts"]), None)
        before = self._terms(self._last) if self._last else None
        self._write(dimension.select("plant_id", *TERMS), "terms", night)
        self._terms_of.add(night)
        now = self._terms(night)
        if before is None:
            moved = now.select("plant_id")
        else:
            old, new = (side.select("plant_id", F.struct(TERMS).alias(name)) for side, name in ((before, "old"), (now, "new")))
            moved = old.join(new, "plant_id", "full").where(differs("old", "new", TERMS)).select("plant_id")
        self._write(moved, "moved", night)
        stored = self.facts()
        if stored is None:
            return None
        moved = self.spark.read.parquet(f"{self.root}/moved/run={night}")
        # Whole facts pass through the join as one column, so that old and new values can be compared.
        old = stored.join(moved, "plant_id", "left_semi").withColumn("_old", F.struct(FROM_REGISTERS)).drop("plant_key", "contract_id", "client_name")
        new = G.fact_generation(old, now, None, keep=["_old"]).withColumn("_gold_load_ts", run_timestamp(F.lit(night).cast("date")))
        new = new.withColumn("_new", F.struct(FROM_REGISTERS))
        self._write(new.select(*G.FACT_COLUMNS, differs("_old", "_new", FROM_REGISTERS).alias("restated"),
                               (F.coalesce(scaled(REVENUE), F.lit(0)) - F.coalesce(scaled(f"_old.{REVENUE}"), F.lit(0))).alias("change")),
                    "restated", night)
        return self.spark.read.parquet(f"{self.root}/restated/run={night}").where("restated").groupBy("plant_id").agg(
            F.count(F.lit(1)).alias("restated_facts"), F.sum("change").cast("decimal(38,0)").alias("change"))
