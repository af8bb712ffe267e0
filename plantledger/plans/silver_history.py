"""Silver plant register and contract terms: cleaning, quarantine, Type 2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantledger.functions import cleaning as C
from plantledger.functions import measures as M
from plantledger.operators import history as H
from plantledger.operators import quality as Q
from plantledger.schemas import CONTRACT_TRACKED, PLANT_TRACKED

# Region of plants exported without one.
DEFAULT_REGION = "Ghana"

PLANT_VALUES = [
    "plant_name", "location", "region", "installed_capacity_mw", "available_capacity_mw",
    "fuel_type", "client_id", "client_name", "commissioning_date", "last_upgrade_date",
]
PLANT_HISTORY_COLUMNS = ["plant_id", *PLANT_VALUES, *H.SYSTEM_COLUMNS]

CONTRACT_VALUES = [
    "client_id", "client_name", "plant_id", "contract_type", "contracted_capacity_mw",
    "tariff_usd_per_mwh", "contract_start_date", "contract_end_date", "billing_cycle", "currency",
    "contract_duration_years", "annual_contracted_revenue_usd",
]
CONTRACT_HISTORY_COLUMNS = ["contract_id", *CONTRACT_VALUES, *H.SYSTEM_COLUMNS]

PLANT_SOURCE = "erp_plant_master"
CONTRACT_SOURCE = "erp_contracts"


def plant_rules() -> list[Q.Rule]:
    return [("null_business_key", F.col("plant_id").isNull())]


def contract_rules() -> list[Q.Rule]:
    """Reject reasons for contract rows, first match wins; a tariff of 0 is clean."""
    tariff = F.col("tariff_usd_per_mwh")
    return [
        ("null_key_or_negative_tariff", F.col("contract_id").isNull() | (tariff < 0)),
        ("null_tariff", tariff.isNull()),
        ("invalid_start_date", ~F.coalesce(C.is_iso_date("contract_start_date"), F.lit(False))),
    ]


def clean_plants(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of register rows (keys not checked here)."""
    return raw.select(
        "plant_id",
        C.title_case("plant_name").alias("plant_name"),
        "location",
        C.default_blank("region", DEFAULT_REGION).alias("region"),
        "installed_capacity_mw",
        C.cap_at("available_capacity_mw", "installed_capacity_mw").alias("available_capacity_mw"),
        "fuel_type", "client_id", "client_name",
        C.parse_iso_date("commissioning_date").alias("commissioning_date"),
        C.parse_iso_date("last_upgrade_date").alias("last_upgrade_date"),
        "snapshot_date",
    )


def plant_row_hashes(raw: DataFrame) -> DataFrame:
    """The change-detection digest of each keyed, cleaned register row."""
    from plantledger.functions.hashing import row_hash

    return clean_plants(raw.where(F.col("plant_id").isNotNull())).select(
        "plant_id", "snapshot_date", row_hash(PLANT_TRACKED).alias("_row_hash")
    )


CONFLICT_REASON = "conflicting_rows"


def _without_conflicts(tagged: DataFrame, cleaned: DataFrame, slot: dict, values: list[str]
                       ) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows whose slot holds one distinct row, and the raw rows of slots that hold several.

    ``slot`` maps each slot column of the cleaned rows to the same value
    computed from a raw row. A key with differing rows in one snapshot (or
    one term of one snapshot) cannot be versioned; its raw rows go to
    quarantine and the key keeps its previous version. The test is a window
    over the slot comparing the smallest and largest cleaned row.
    """
    names = list(slot)
    w = Window.partitionBy(*names)
    body = F.struct(*[F.col(c) for c in values])
    flagged = cleaned.withColumn("_conflict", ~F.min(body).over(w).eqNullSafe(F.max(body).over(w)))
    clean = flagged.where(~F.col("_conflict")).drop("_conflict")
    slots = flagged.where("_conflict").select(*[F.col(c).alias(f"_slot_{c}") for c in names]).distinct()
    raw = tagged.where("is_clean").withColumns({f"_slot_{c}": e for c, e in slot.items()})
    conflicting = raw.join(slots, [f"_slot_{c}" for c in names], "left_semi").drop(*[f"_slot_{c}" for c in names])
    return clean, conflicting.withColumn("dq_reason", F.lit(CONFLICT_REASON))


def split_plants(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantine rows) of register snapshots."""
    tagged = Q.classify(raw, plant_rules())
    slot = {"plant_id": F.col("plant_id"), "snapshot_date": F.col("snapshot_date")}
    clean, conflicting = _without_conflicts(tagged, clean_plants(tagged.where("is_clean")), slot, PLANT_VALUES)
    rejected = tagged.where(~F.col("is_clean")).unionByName(conflicting)
    rejects = Q.to_quarantine(rejected, PLANT_SOURCE, H.run_timestamp("snapshot_date"))
    return clean, rejects


def plant_history(raw: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Whole plant history from register snapshots (optionally after a stored one)."""
    clean, _ = split_plants(raw)
    out = H.snapshot_versions(clean, "plant_id", "snapshot_date", PLANT_TRACKED, PLANT_VALUES, seed)
    return out.select(*PLANT_HISTORY_COLUMNS)


def above_installed() -> Column:
    return F.col("available_capacity_mw") > F.col("installed_capacity_mw")


def capacity_checked(history: DataFrame) -> DataFrame:
    """The same history; writing it fails if any version's available capacity exceeds the installed one."""
    message = F.concat(F.lit("available capacity above installed capacity: plant "), F.col("plant_id"))
    return history.withColumn("available_capacity_mw", F.when(above_installed(), F.raise_error(message))
                              .otherwise(F.col("available_capacity_mw")))


def plant_versions_opened(raw: DataFrame) -> DataFrame:
    """Each version the replay opens, with the digest of the version it closed."""
    clean, _ = split_plants(raw)
    hist = H.snapshot_versions(clean, "plant_id", "snapshot_date", PLANT_TRACKED, PLANT_VALUES)
    w = Window.partitionBy("plant_id").orderBy("effective_start_date")
    old = F.lag("_row_hash").over(w)
    return hist.select(
        "plant_id",
        F.col("effective_start_date").alias("snapshot_date"),
        F.when(old.isNull(), "new").otherwise("changed").alias("change_type"),
        old.alias("old_hash"),
        F.col("_row_hash").alias("new_hash"),
    )


def clean_contracts(raw: DataFrame) -> DataFrame:
    start = C.parse_iso_date("contract_start_date")
    end = C.parse_iso_date("contract_end_date")
    return raw.select(
        "contract_id", "client_id",
        C.title_case("client_name").alias("client_name"),
        "plant_id",
        C.upper_trim("contract_type").alias("contract_type"),
        "contracted_capacity_mw", "tariff_usd_per_mwh",
        start.alias("contract_start_date"),
        end.alias("contract_end_date"),
        C.title_case("billing_cycle").alias("billing_cycle"),
        "currency",
        M.contract_duration_years(start, end).alias("contract_duration_years"),
        M.annual_contracted_revenue("contracted_capacity_mw", "tariff_usd_per_mwh")
        .alias("annual_contracted_revenue_usd"),
        "snapshot_date",
    )


def classify_contracts(raw: DataFrame) -> DataFrame:
    return Q.classify(raw, contract_rules())


def split_contracts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = classify_contracts(raw)
    slot = {"contract_id": F.col("contract_id"), "snapshot_date": F.col("snapshot_date"),
            "contract_start_date": C.parse_iso_date("contract_start_date")}
    clean, conflicting = _without_conflicts(
        tagged, clean_contracts(tagged.where("is_clean")), slot,
        [c for c in CONTRACT_VALUES if c != "contract_start_date"])
    rejected = tagged.where(~F.col("is_clean")).unionByName(conflicting)
    rejects = Q.to_quarantine(rejected, CONTRACT_SOURCE, H.run_timestamp("snapshot_date"))
    return clean, rejects


def contract_history(raw: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    clean, _ = split_contracts(raw)
    out = H.term_versions(clean, "contract_id", "snapshot_date", "contract_start_date",
                          CONTRACT_TRACKED, CONTRACT_VALUES, seed)
    return out.select(*CONTRACT_HISTORY_COLUMNS)


def quarantine(raw_plants: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Rejects of both registers in the shared quarantine layout."""
    return split_plants(raw_plants)[1].unionByName(split_contracts(raw_contracts)[1])


def capacity_violations(raw_plants: DataFrame, history: DataFrame) -> DataFrame:
    """Register rows and history versions whose available capacity exceeds installed."""
    over = above_installed()
    raw = raw_plants.where(over).select(
        F.lit("raw").alias("stage"), "plant_id",
        F.col("snapshot_date").alias("snapshot_or_start"),
        F.lit(None).cast("string").alias("skey"),
        "available_capacity_mw", "installed_capacity_mw",
    )
    hist = history.where(over).select(
        F.lit("history").alias("stage"), "plant_id",
        F.col("effective_start_date").alias("snapshot_or_start"),
        "skey", "available_capacity_mw", "installed_capacity_mw",
    )
    return raw.unionByName(hist)
