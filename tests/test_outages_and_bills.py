"""Outages, their alarms and monthly bills on rows made up for the tests, with results worked out by hand or by a plain walk."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plantledger.plans.monthly_bills import monthly_bills
from plantledger.plans.outages import outage_alarms, outages, plant_times

READING = "reading_id string, plant_id string, reading_timestamp timestamp, status string, export_file string"
ALARM = ("alarm_id string, plant_id string, equipment_id string, alarm_timestamp timestamp, alarm_code string, severity string, export_file string")


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1, hours=hour)


def walk(rows):
    """Plain run of each plant's times in order."""
    first = {}
    for row in sorted((r for r in rows if r[1] and r[2]), key=lambda r: r[4]):
        first.setdefault(row[0], row)
    plants = {}
    for _, plant, time, status, _ in first.values():
        down, count = plants.setdefault(plant, {}).get(time, (True, 0))
        plants[plant][time] = (down and (status or "").upper() == "OFFLINE", count + 1)
    out = set()
    for plant, times in plants.items():
        before, start = None, None
        for time, (down, count) in sorted(times.items()):
            if down and start is None:
                start, running, total = time, before, 0
            if down:
                total += count
            elif start:
                out.add((plant, start, running, time, total))
                start = None
            before = time
        if start:
            out.add((plant, start, running, None, total))
    return out


def test_outages_equal_a_walk_through_each_plant(spark):
    pick = random.Random(7)
    rows = [(f"R{i}", pick.choice(["A", "B", "C", None]), pick.choice([at(pick.randrange(1, 12), pick.randrange(24)), None] + [at(pick.randrange(1, 90))] * 8),
             pick.choice(["OFFLINE", "offline", "FULL_LOAD", None] + ["OFFLINE"] * 4), f"f{pick.randrange(3)}") for i in range(600)]
    rows += rows[:20] + [(r[0], r[1], r[2], "FULL_LOAD", "f9") for r in rows[:50]]
    found = outages(plant_times(spark.createDataFrame(rows, READING))).select("plant_id", "offline_from", "last_running", "back_at", "offline_readings")
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert {(r[0], utc(r[1]), utc(r[2]), utc(r[3]), r[4]) for r in found.collect()} == walk(rows)
    assert outages(plant_times(spark.createDataFrame([], READING))).isEmpty()


def test_alarms_between_the_last_run_and_the_stop(spark):
    readings = [("1", "A", at(1), "OK", "f"), ("2", "A", at(1, 3), "OFFLINE", "f"), ("3", "A", at(1, 6), "OK", "f"), ("4", "A", at(3), "OFFLINE", "f"),
                ("5", "B", at(1), "OFFLINE", "f")]
    alarm = lambda name, plant, time, severity, file="f": (name, plant, f"{plant}-GT1", time, f"C{name}", severity, file)
    alarms = [alarm("a", "A", at(1), "CRITICAL"), alarm("b", "A", at(1, 3), "CRIT"), alarm("c", "A", at(1, 2), "critical"), alarm("d", "A", at(1, 2), "CRITICAL"),
              alarm("e", "A", at(1, 4), "CRITICAL"), alarm("g", "A", at(2, 5), "INFO"), alarm("g", "A", at(2, 5), "CRITICAL", "a"), alarm("h", "B", at(1), "CRITICAL"),
              alarm("i", None, at(2), "INFO")]
    got = outage_alarms(outages(plant_times(spark.createDataFrame(readings, READING))), spark.createDataFrame(alarms + alarms[:3], ALARM))
    rows = {(r["plant_id"], r["offline_from"].astimezone(dt.timezone.utc)): tuple(r)[3:] for r in got.collect()}
    assert rows == {("A", at(1, 3)): (3, 2, "c", "A-GT1", "Cc"), ("A", at(3)): (1, 0, None, None, None), ("B", at(1)): (0, 0, None, None, None)}


def test_terms_that_change_within_a_month_share_the_bill(spark):
    readings = spark.createDataFrame(
        [("A", dt.date(2024, 4, 5), 10.0), ("A", dt.date(2024, 4, 10), 5.5), ("A", dt.date(2024, 4, 11), 4.0), ("A", dt.date(2024, 4, 11), None),
         ("A", None, 1.0), (None, dt.date(2024, 4, 1), 1.0), ("B", dt.date(2024, 4, 30), None), ("C", dt.date(2024, 4, 1), 3.0)],
        "plant_id string, reading_date date, energy_mwh double")
    day = dt.date
    history = spark.createDataFrame(
        [("k1", "c1", "A", "x", 100.0, 30.0, day(2024, 1, 1), day(2024, 12, 31), day(2024, 1, 1), day(2024, 4, 11)),
         ("k2", "c1", "A", "x", 110.0, 30.0, day(2024, 1, 1), day(2024, 12, 31), day(2024, 4, 11), day(9999, 12, 31)),
         ("k3", "c2", "B", "y", 50.0, None, day(2024, 1, 1), day(2024, 4, 15), day(2024, 1, 1), day(9999, 12, 31))],
        "skey string, contract_id string, plant_id string, client_id string, tariff_usd_per_mwh double, contracted_capacity_mw double, "
        "contract_start_date date, contract_end_date date, effective_start_date date, effective_end_date date")
    bills = {r["contract_key"]: r for r in monthly_bills(readings, history).collect()}
    assert set(bills) == {"k1", "k2", "k3"}  # plant C has no terms
    first, second, third = (bills[k] for k in ("k1", "k2", "k3"))
    assert (first["ym"], first["first_day"], first["last_day"], first["days"]) == ("2024-04", day(2024, 4, 1), day(2024, 4, 10), 10)
    assert (first["energy_mwh"], first["energy_charge_usd"], first["capacity_charge_usd"]) == (15.5, 1550.0, pytest.approx(10_000))
    assert (second["days"], second["energy_mwh"], second["total_usd"]) == (20, 4.0, pytest.approx(440 + 20_000))
    assert (third["days"], third["energy_mwh"], third["energy_charge_usd"], third["capacity_charge_usd"], third["total_usd"]) == (15, 0.0, 0.0, None, None)
