"""Boundary and NULL rules of the cleaning and derived measures."""

import datetime as dt

from pyspark.sql import functions as F

from plantledger.functions import cleaning as C
from plantledger.functions.hashing import row_hash
from plantledger.plans import silver_events as SE
from plantledger.plans import silver_history as SH
from plantledger.schemas import CONTRACTS, INVOICES, PLANT_MASTER, READINGS

TS = dt.datetime(2024, 3, 5, 6, 0, 0)


def reading(rid, mw=50.0, hr=9000.0, lf=80.0, fq=50.0, status="FULL_LOAD", ts=TS):
    return (rid, "PLT1", ts, mw, 1.0, hr, lf, fq, 11.0, status, "f.csv")


def test_reading_rules(spark):
    rows = [
        reading("neg", mw=-1.5), reading("nullmw", mw=None),
        reading("hr_lo", hr=7000.0), reading("hr_hi", hr=15000.0), reading("hr_out", hr=6999.9),
        reading("hr_zero", hr=0.0, status="OFFLINE", lf=0.0),
        reading("fq_lo", fq=48.0), reading("fq_hi", fq=52.0), reading("fq_out", fq=52.01),
        reading("off_space", status="Offline "), reading("off_lower", status="offline"),
        reading("null_status", status=None),
        reading("peak", lf=90.0), reading("mid", lf=70.0), reading("base", lf=0.01), reading("lf_null", lf=None),
        reading("round", mw=0.00005),
    ]
    out = {r["reading_id"]: r for r in SE.clean_readings(spark.createDataFrame(rows, READINGS), None).collect()}
    assert out["neg"]["mw_output"] == 0.0 and out["neg"]["energy_mwh"] == 0.0
    assert out["nullmw"]["mw_output"] is None and out["nullmw"]["energy_mwh"] is None
    assert out["hr_lo"]["heat_rate_btu_kwh"] == 7000.0 and out["hr_hi"]["heat_rate_btu_kwh"] == 15000.0
    assert out["hr_out"]["heat_rate_btu_kwh"] is None and out["hr_zero"]["heat_rate_btu_kwh"] is None
    assert out["fq_lo"]["frequency_hz"] == 48.0 and out["fq_hi"]["frequency_hz"] == 52.0
    assert out["fq_out"]["frequency_hz"] is None
    assert out["off_space"]["is_available"] == 1 and out["off_lower"]["is_available"] == 0
    assert out["null_status"]["is_available"] == 1 and out["hr_zero"]["is_available"] == 0
    assert [out[k]["load_profile"] for k in ("peak", "mid", "base", "lf_null", "hr_zero")] == \
        ["PEAK", "MID", "BASE", "OFFLINE", "OFFLINE"]
    assert out["round"]["energy_mwh"] == 0.0002  # 0.00015 rounds half-up
    assert out["neg"]["reading_hour"] == 6 and out["neg"]["reading_date"] == dt.date(2024, 3, 5)


def test_invoice_status_and_dates(spark):
    base = ("INV1", "CTR1", "CLI1", "PLT1", "2024-01", 1.0, 1.0, 1.0, 2.0)
    rows = [
        base + ("2024-11-01", "OUTSTANDING", "", "e1"),
        base[:0] + ("INV2",) + base[1:] + ("2024-12-15", "outstanding", None, "e1"),
        base[:0] + ("INV3",) + base[1:] + ("2024-02-30", " PAID", "2024-03-01", "e1"),
        base[:0] + ("INV4",) + base[1:] + ("2024-01-10", "paid", "2024-02-09", "e1"),
        base[:0] + ("INV5",) + base[1:] + ("2024-01-10", None, None, "e1"),
    ]
    out = {r["invoice_id"]: r for r in
           SE.silver_invoices(spark.createDataFrame(rows, INVOICES), "2025-01-01", None).collect()}
    assert out["INV1"]["payment_status"] == "Outstanding" and out["INV1"]["is_overdue"] is True
    assert out["INV1"]["payment_date"] is None and out["INV1"]["days_to_payment"] is None
    assert out["INV2"]["is_overdue"] is False  # 17 days old
    assert out["INV3"]["payment_status"] == "Unknown" and out["INV3"]["invoice_date"] is None
    assert out["INV3"]["is_overdue"] is False
    assert out["INV4"]["payment_status"] == "Paid" and out["INV4"]["days_to_payment"] == 30
    assert out["INV5"]["payment_status"] == "Unknown"


def test_latest_export_wins(spark):
    base = ("CTR1", "CLI1", "PLT1", "2024-01", 1.0, 1.0, 1.0, 2.0, "2024-02-01")
    rows = [("INV1",) + base + ("OUTSTANDING", None, "e_20240202.csv"),
            ("INV1",) + base + ("PAID", "2024-03-01", "e_20240302.csv")]
    out = SE.silver_invoices(spark.createDataFrame(rows, INVOICES), "2025-01-01", None).collect()
    assert len(out) == 1 and out[0]["payment_status"] == "Paid"


def test_iso_dates(spark):
    df = spark.createDataFrame([(v,) for v in ["2024-02-29", "2024-02-30", "", "07/03/2024", "2024-7-01",
                                                 " 2024-01-01", None]], "s string")
    got = [r[0] for r in df.select(C.parse_iso_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def plant(pid="PLT1", name="Dibo Plant", region="North", inst=100.0, avail=90.0, comm="2010-01-01",
          snap=dt.date(2024, 1, 1)):
    return (pid, name, "Dibo", region, inst, avail, "Gas", "CLI1", "Client", comm, "2020-01-01", snap)


def test_plant_cleaning(spark):
    rows = [plant(name="  dIBO  thermal  "), plant("P2", region=None), plant("P3", region="   "),
            plant("P4", region="East "), plant("P5", inst=50.0, avail=60.0), plant("P6", inst=None, avail=60.0),
            plant("P7", avail=None)]
    out = {r["plant_id"]: r for r in SH.clean_plants(spark.createDataFrame(rows, PLANT_MASTER)).collect()}
    assert out["PLT1"]["plant_name"] == "Dibo  Thermal"
    assert out["P2"]["region"] == "Ghana" and out["P3"]["region"] == "Ghana" and out["P4"]["region"] == "East "
    assert out["P5"]["available_capacity_mw"] == 50.0
    assert out["P6"]["available_capacity_mw"] == 60.0 and out["P7"]["available_capacity_mw"] is None


def test_row_hash_laws(spark):
    rows = [plant(name="Dibo Plant"), plant(name="  DIBO PLANT ", snap=dt.date(2024, 2, 1)),
            plant(comm="2011-05-05", snap=dt.date(2024, 3, 1)), plant(inst=66.0, snap=dt.date(2024, 4, 1))]
    hashes = [r["_row_hash"] for r in
              SH.plant_row_hashes(spark.createDataFrame(rows, PLANT_MASTER)).orderBy("snapshot_date").collect()]
    assert hashes[0] == hashes[1] == hashes[2] != hashes[3]
    text = spark.createDataFrame([(66.0, None, dt.date(2020, 1, 2))], "a double, b string, c date").select(
        row_hash(["a", "b", "c"])).first()[0]
    import hashlib
    assert text == hashlib.md5("66.0||||2020-01-02".encode()).hexdigest()


def test_contract_rules(spark):
    def c(cid, tariff, start="2020-01-01"):
        return (cid, "CLI1", "client", "PLT1", " ppa", 10.0, tariff, start, "2030-12-31", "MONTHLY ", "USD",
                dt.date(2024, 1, 1))

    rows = [c(None, 10.0), c("K1", -1.0), c("K2", None), c("K3", 0.0), c("K4", 5.0, "2024-02-30"),
            c("K5", 5.0, None), c(None, None)]
    out = SH.classify_contracts(spark.createDataFrame(rows, CONTRACTS)).select("contract_id", "dq_reason").collect()
    assert [r[1] for r in out] == ["null_key_or_negative_tariff", "null_key_or_negative_tariff", "null_tariff",
                                   None, "invalid_start_date", "invalid_start_date",
                                   "null_key_or_negative_tariff"]
    clean = SH.clean_contracts(spark.createDataFrame([c("K3", 0.0)], CONTRACTS)).first()
    assert clean["contract_type"] == "PPA" and clean["billing_cycle"] == "Monthly"
    assert clean["client_name"] == "Client" and clean["annual_contracted_revenue_usd"] == 0.0
    assert clean["contract_duration_years"] == 11.0
