import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plantledger.plans import csv_landing, publishing
from plantledger.plans import queries as Q
from plantledger.plans import silver_history as SH
from plantledger.plans.reports import merged_critical_downtime
from plantledger.schemas import FEEDS
from plantledger.sources.feeds import read_feed, read_feed_csv


def test_csv_keeps_text_and_tells_null_from_empty(spark, scratch_dir):
    # Made-up export with awkward text.
    path = os.path.join(scratch_dir, "fuel.csv")
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(",".join(FEEDS["erp_fuel_deliveries"].schema.names) + "\n")
        out.write('d1,,"",gas,1.5,2.0,3.0," Té ""A"", \n B ",\\x,f_20240101.csv\n')
    row = read_feed_csv(spark, path, "erp_fuel_deliveries").collect()
    assert [tuple(r) for r in row] == [("d1", None, "", "gas", 1.5, 2.0, 3.0, ' Té "A", \n B ', "\\x", "f_20240101.csv")]
    found = {r["column_name"]: r for r in csv_landing.column_profile(
        {"erp_fuel_deliveries": read_feed_csv(spark, path, "erp_fuel_deliveries")}).collect()}
    assert (found["plant_id"]["filled"], found["delivery_date"]["filled"], found["delivery_date"]["characters"]) == (0, 1, 0)
    assert found["total_cost_usd"]["total"] == 3.0


def test_missing_feed_gives_null_counts(spark, sf0001, scratch_dir):
    for name in FEEDS:
        if name != "erp_contracts":
            os.symlink(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    counts = {(r[0], r[1]): r[2] for r in Q.table_row_counts(spark, scratch_dir).collect()}
    assert len(counts) == 17
    assert {k for k, n in counts.items() if n is None} == {
        ("raw", "erp_contracts"), ("silver", "contracts"), ("silver", "dq_quarantine"), ("gold", "dim_plants"),
        ("gold", "dim_contracts"), ("gold", "fact_generation"), ("gold", "fact_monthly_performance")}


def test_alarm_resolved_in_a_later_export_is_an_outage(spark):
    at = dt.datetime(2024, 1, 1, 6)
    rows = [("a", "p", "CRITICAL", at, None, "1"), ("a", "p", "CRITICAL", at, at + dt.timedelta(hours=2), "2"),
            ("a", "p", "CRITICAL", at, at + dt.timedelta(hours=2), "2")]
    alarms = spark.createDataFrame(rows, "alarm_id string, plant_id string, severity string, alarm_timestamp timestamp, "
                                         "resolved_timestamp timestamp, export_file string")
    assert [(r["alarms"], r["outage_hours"]) for r in merged_critical_downtime(alarms).collect()] == [(1, 2.0)]


def test_history_above_installed_capacity_cannot_be_written(spark, scratch_dir):
    bad = spark.createDataFrame([("p", 9.0, 5.0)], "plant_id string, available_capacity_mw double, installed_capacity_mw double")
    with pytest.raises(Exception, match="above installed capacity: plant p"):
        SH.capacity_checked(bad).write.parquet(f"{scratch_dir}/bad")


def test_a_failed_check_leaves_the_last_good_table(spark, sf0001, scratch_dir):
    plants, contracts, readings = (read_feed(spark, sf0001, n) for n in ("erp_plant_master", "erp_contracts", "scada_plant_hourly"))
    first, second = [r[0] for r in plants.select("snapshot_date").distinct().orderBy("snapshot_date").limit(2).collect()]
    known = contracts.where("tariff_usd_per_mwh >= 0").join(
        plants.where(F.col("snapshot_date") == first).select("plant_id"), "plant_id", "left_semi")
    # Only plants with a contract at first; the second snapshot brings a made-up plant without one.
    terms = SH.contract_history(known.where(F.col("snapshot_date") == first)).where("is_current").select("plant_id")
    good = plants.where(F.col("snapshot_date") == first).join(terms, "plant_id", "left_semi").select(*plants.columns)
    orphan = good.limit(1).withColumns({"plant_id": F.lit("made-up"), "snapshot_date": F.lit(second)})
    log = publishing.publish_monthly(spark, good.unionByName(orphan), contracts, readings, scratch_dir)
    rows = {(r["as_of"], r["table_name"]): r for r in log.collect()}
    assert len(rows) == 6
    assert rows[first, "dim_plants"]["published"] and rows[second, "plant_master"]["published"]
    held = rows[second, "dim_plants"]
    assert (held["violations"], held["published"], held["standing_as_of"]) == (1, False, first)
    assert publishing.read_published(spark, scratch_dir, "dim_plants").where("plant_id = 'made-up'").isEmpty()
