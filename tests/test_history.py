"""Type 2 history: the window formulation against a snapshot-by-snapshot replay."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plantledger.functions.hashing import row_hash
from plantledger.operators import history as H
from plantledger.plans import reports as R
from plantledger.plans import silver_history as SH
from plantledger.schemas import CONTRACT_TRACKED, CONTRACTS, PLANT_MASTER, PLANT_TRACKED
from plantledger.sources.feeds import read_feed

OPEN = dt.date(9999, 12, 31)


def replay_plants(rows):
    """Brute force: apply snapshots one at a time as a nightly run would."""
    versions = {}
    for snap in sorted({r["snapshot_date"] for r in rows}):
        for r in {(r["plant_id"], r["_row_hash"]): r for r in rows if r["snapshot_date"] == snap}.values():
            vs = versions.setdefault(r["plant_id"], [])
            if not vs or vs[-1]["hash"] != r["_row_hash"]:
                if vs:
                    vs[-1]["end"] = snap
                vs.append({"start": snap, "end": OPEN, "hash": r["_row_hash"]})
    return {(k, v["start"], v["end"], v["end"] == OPEN, v["hash"]) for k, vs in versions.items() for v in vs}


def replay_contracts(rows):
    versions = {}
    for snap in sorted({r["snapshot_date"] for r in rows}):
        eligible = {}
        for r in rows:
            if r["snapshot_date"] == snap and r["contract_start_date"] <= snap:
                eligible.setdefault(r["contract_id"], {})[(r["contract_start_date"], r["_row_hash"])] = r
        for cid, terms in eligible.items():
            terms = sorted(terms.values(), key=lambda r: r["contract_start_date"])
            vs = versions.get(cid)
            if vs is None:
                vs = versions[cid] = []
                for t in terms:
                    if vs:
                        vs[-1]["end"] = t["contract_start_date"]
                    vs.append({"start": t["contract_start_date"], "end": OPEN, "term": t["contract_start_date"],
                               "hash": t["_row_hash"]})
                continue
            r, cur = terms[-1], vs[-1]
            if r["contract_start_date"] >= cur["term"] and (
                    r["contract_start_date"] != cur["term"] or r["_row_hash"] != cur["hash"]):
                cur["end"] = snap
                vs.append({"start": snap, "end": OPEN, "term": r["contract_start_date"], "hash": r["_row_hash"]})
    return {(k, v["start"], v["end"], v["end"] == OPEN, v["hash"]) for k, vs in versions.items() for v in vs}


def as_set(history, key):
    return {(r[key], r["effective_start_date"], r["effective_end_date"], r["is_current"], r["_row_hash"])
            for r in history.collect()}


@pytest.fixture(scope="module")
def registers(spark, sf001):
    return read_feed(spark, sf001, "erp_plant_master"), read_feed(spark, sf001, "erp_contracts")


def test_plant_history_equals_replay(registers):
    raw, _ = registers
    clean, _ = SH.split_plants(raw)
    rows = clean.withColumn("_row_hash", row_hash(PLANT_TRACKED)).collect()
    assert as_set(SH.plant_history(raw), "plant_id") == replay_plants(rows)


def test_contract_history_equals_replay(registers):
    _, raw = registers
    clean, _ = SH.split_contracts(raw)
    rows = clean.where(F.col("contract_start_date").isNotNull()).withColumn(
        "_row_hash", row_hash(CONTRACT_TRACKED)).collect()
    assert as_set(SH.contract_history(raw), "contract_id") == replay_contracts(rows)


def d(m, day=1):
    return dt.date(2024, m, day)


def contract(cid, start, snap, tariff=50.0, end="2030-12-31", mw=10.0):
    return (cid, "CLI1", "Client", "PLT1", "PPA", mw, tariff, start, end, "Monthly", "USD", snap)


def test_contract_terms_renewals_and_waits(spark):
    rows = [
        # Two terms listed at once: both open at their own starts.
        contract("K1", "2016-01-01", d(1), tariff=40.0, end="2021-12-31"),
        contract("K1", "2022-01-01", d(1)),
        # A tariff change, then a renewal announced before it starts (waits until it starts).
        contract("K1", "2022-01-01", d(2), tariff=55.0),
        contract("K1", "2022-01-01", d(3), tariff=55.0), contract("K1", "2024-04-15", d(3), tariff=60.0),
        contract("K1", "2022-01-01", d(4), tariff=55.0), contract("K1", "2024-04-15", d(4), tariff=60.0),
        contract("K1", "2024-04-15", d(5), tariff=60.0),
        # An old term showing up again later is ignored.
        contract("K1", "2016-01-01", d(6), tariff=40.0, end="2021-12-31"),
        # A key first seen later, then absent: stays current.
        contract("K2", "2023-01-01", d(3), tariff=0.0),
        # Exact repeats collapse.
        contract("K3", "2023-01-01", d(1)), contract("K3", "2023-01-01", d(1)),
    ]
    raw = spark.createDataFrame(rows, CONTRACTS)
    hist = SH.contract_history(raw)
    got = sorted((r["contract_id"], r["effective_start_date"], r["effective_end_date"], r["tariff_usd_per_mwh"],
                  r["is_current"]) for r in hist.collect())
    assert got == [
        ("K1", dt.date(2016, 1, 1), dt.date(2022, 1, 1), 40.0, False),
        ("K1", dt.date(2022, 1, 1), d(2), 50.0, False),
        ("K1", d(2), d(5), 55.0, False),
        ("K1", d(5), OPEN, 60.0, True),
        ("K2", dt.date(2023, 1, 1), OPEN, 0.0, True),
        ("K3", dt.date(2023, 1, 1), OPEN, 50.0, True),
    ]
    clean, _ = SH.split_contracts(raw)
    assert as_set(hist, "contract_id") == replay_contracts(
        clean.withColumn("_row_hash", row_hash(CONTRACT_TRACKED)).collect())


def plant(pid, snap, avail=90.0, comm="2010-01-01"):
    return (pid, "Plant", "Town", "North", 100.0, avail, "Gas", "CLI1", "Client", comm, "2020-01-01", snap)


def test_plant_changes_flip_flop_and_untracked(spark):
    rows = [plant("P1", d(1)), plant("P1", d(2), comm="2011-01-01"), plant("P1", d(3), avail=80.0),
            plant("P1", d(5), avail=90.0), plant("P2", d(4)), plant("P2", d(4)),
            (None, "Junk", None, None, None, None, None, None, None, None, None, d(1))]
    raw = spark.createDataFrame(rows, PLANT_MASTER)
    hist = SH.plant_history(raw)
    got = sorted((r["plant_id"], r["effective_start_date"], r["effective_end_date"], r["available_capacity_mw"],
                  r["commissioning_date"]) for r in hist.collect())
    assert got == [("P1", d(1), d(3), 90.0, dt.date(2010, 1, 1)), ("P1", d(3), d(5), 80.0, dt.date(2010, 1, 1)),
                   ("P1", d(5), OPEN, 90.0, dt.date(2010, 1, 1)), ("P2", d(4), OPEN, 90.0, dt.date(2010, 1, 1))]
    q = SH.quarantine(raw, spark.createDataFrame([], CONTRACTS)).collect()
    assert len(q) == 1 and q[0]["dq_reason"] == "null_business_key" and q[0]["plant_name"] == "Junk"
    changes = sorted(tuple(r)[:3] for r in SH.plant_versions_opened(raw).collect())
    assert changes == [("P1", d(1), "new"), ("P1", d(3), "changed"), ("P1", d(5), "changed"), ("P2", d(4), "new")]


def test_conflicting_rows_in_one_snapshot_are_quarantined(spark):
    rows = [plant("P1", d(1)), plant("P1", d(2)), plant("P1", d(2), avail=70.0), plant("P1", d(3), avail=80.0),
            plant("P2", d(1)), plant("P2", d(1), comm="2011-01-01")]
    raw = spark.createDataFrame(rows, PLANT_MASTER)
    got = sorted((r["plant_id"], r["effective_start_date"], r["available_capacity_mw"])
                 for r in SH.plant_history(raw).collect())
    # P1 keeps its first version through the conflicting snapshot; P2 never gets a clean row.
    assert got == [("P1", d(1), 90.0), ("P1", d(3), 80.0)]
    q = SH.quarantine(raw, spark.createDataFrame([], CONTRACTS)).collect()
    assert sorted((r["plant_id"], r["snapshot_date"], r["dq_reason"]) for r in q) == [
        ("P1", d(2), "conflicting_rows"), ("P1", d(2), "conflicting_rows"),
        ("P2", d(1), "conflicting_rows"), ("P2", d(1), "conflicting_rows")]
    clean, rejects = SH.split_plants(raw)
    assert clean.count() + rejects.count() == len(rows)


def test_one_snapshot_at_a_time_equals_whole_replay(spark, registers):
    for raw, build, key in ((registers[0], SH.plant_history, "plant_id"),
                            (registers[1], SH.contract_history, "contract_id")):
        snaps = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
        history = None
        for snap in snaps:
            batch = raw.where(F.col("snapshot_date") == snap)
            if history is None:
                history = build(batch)
            else:
                current = history.where("is_current")
                history = history.where("not is_current").unionByName(build(batch, current).select(*history.columns))
            history = history.checkpoint()
        whole = build(raw)
        assert Counter(map(tuple, history.collect())) == Counter(map(tuple, whole.collect()))
        # Rerunning the last snapshot changes nothing.
        last = raw.where(F.col("snapshot_date") == snaps[-1])
        again = history.where("not is_current").unionByName(
            build(last, history.where("is_current")).select(*history.columns))
        assert Counter(map(tuple, again.collect())) == Counter(map(tuple, history.collect()))


def test_integrity_of_histories(spark, sf001):
    from plantledger.plans import queries as Q

    out = Q.history_integrity_check(spark, sf001).collect()
    assert all(r["violations"] == 0 for r in out), out


def test_as_of_rows_half_open(spark):
    raw = spark.createDataFrame([plant("P1", d(1)), plant("P1", d(3), avail=80.0)], PLANT_MASTER)
    hist = SH.plant_history(raw)
    assert [r["available_capacity_mw"] for r in H.as_of_rows(hist, "2024-03-01").collect()] == [80.0]
    assert [r["available_capacity_mw"] for r in H.as_of_rows(hist, "2024-02-29").collect()] == [90.0]
    assert R.plants_as_of_date(hist, "2023-12-31").count() == 0
