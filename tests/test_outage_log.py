"""The live outage log against outages found in one pass over all readings. The rows are made up for the test."""

import datetime as dt
import os
import random

from plantledger.plans.outages import outages, plant_times
from plantledger.schemas import READINGS
from plantledger.streaming.outage_log import outage_log_stream, read_outage_log

NAMES = ["reading_id", "plant_id", "reading_timestamp", "status", "export_file"]


def made_up_readings(pick: random.Random) -> list[tuple]:
    """Late, re-sent and changed readings, some without plant or time."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        time = start + dt.timedelta(hours=3 * pick.randrange(80))
        status = pick.choice(["OFFLINE", "OFFLINE", "OFFLINE", "FULL_LOAD", None])
        rows.append((f"R{i}", pick.choice(["A", "B", "C", None]), pick.choice([time] * 9 + [None]), status, f"e{pick.randrange(6)}"))
    changed = [(r[0], r[1], start + dt.timedelta(days=20), "FULL_LOAD", f"e{pick.randrange(6)}x") for r in rows[:60]]
    return rows + rows[:30] + changed


def test_log_after_restarts_equals_one_pass(spark, scratch_dir):
    rows = made_up_readings(random.Random(3))
    for files in (["e0", "e0x", "e1"], ["e1x", "e2", "e2x", "e3"], ["e3x"], ["e4", "e4x", "e5", "e5x"]):
        lot = spark.createDataFrame([r for r in rows if r[4] in files], "reading_id string, plant_id string, reading_timestamp timestamp, status string, export_file string")
        lot.select(*[lot[f.name] if f.name in NAMES else _null(f) for f in READINGS]).write.mode("append").partitionBy("export_file").parquet(
            os.path.join(scratch_dir, "landing"))
        query = outage_log_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/checkpoint")
        query.awaitTermination()
        so_far = spark.createDataFrame([r for r in rows if r[4] <= files[-1]], lot.schema)
        expected = outages(plant_times(so_far)).select("plant_id", "offline_from", "back_at", "offline_readings")
        assert sorted(map(str, read_outage_log(spark, f"{scratch_dir}/store").collect())) == sorted(map(str, expected.collect()))
    # A reading sent again is not stored again.
    stored = spark.read.parquet(f"{scratch_dir}/store/readings").groupBy("reading_id").count()
    assert stored.where("count > 1").count() == 0


def _null(field):
    from pyspark.sql import functions as F

    return F.lit(None).cast(field.dataType).alias(field.name)
