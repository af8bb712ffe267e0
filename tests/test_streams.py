"""File streams: equal to the batch jobs, and a restart loses or repeats nothing."""

from collections import Counter

from pyspark.sql import functions as F

from plantledger.plans import silver_events as SE
from plantledger.sources.feeds import read_feed
from plantledger.streaming import file_streams as FS


def land(df, path, mode="error"):
    df.write.mode(mode).partitionBy("export_file").parquet(path)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def rows(df, drop=("_silver_load_ts",)):
    return Counter(map(tuple, df.drop(*drop).select(sorted(c for c in df.columns if c not in drop)).collect()))


def test_readings_stream_restart_equals_batch(spark, sf0001, scratch_dir):
    raw = read_feed(spark, sf0001, "scada_plant_hourly")
    split = "scada_hourly_20240601.csv"
    land(raw.where(F.col("export_file") < split), f"{scratch_dir}/landing")
    sink, ckpt = f"{scratch_dir}/silver", f"{scratch_dir}/ckpt"
    drain(FS.readings_stream(spark, f"{scratch_dir}/landing", sink, ckpt, max_files=40))
    first = spark.read.parquet(sink).count()
    land(raw.where(F.col("export_file") >= split), f"{scratch_dir}/landing", mode="append")
    drain(FS.readings_stream(spark, f"{scratch_dir}/landing", sink, ckpt, max_files=40))
    out = spark.read.parquet(sink)
    assert 0 < first < out.count()
    assert rows(out) == rows(SE.clean_readings(raw, None))


def test_alarms_stream_counts_reversed(spark, sf0001, scratch_dir):
    raw = read_feed(spark, sf0001, "scada_equipment_alarms")
    land(raw, f"{scratch_dir}/landing")
    drain(FS.alarms_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/silver", f"{scratch_dir}/ckpt",
                           f"{scratch_dir}/metrics", max_files=100))
    out = FS.read_batches(spark, f"{scratch_dir}/silver")
    assert rows(out) == rows(SE.clean_alarms(raw, None))
    metrics = spark.read.parquet(f"{scratch_dir}/metrics")
    assert metrics.agg(F.sum("reversed_alarms")).first()[0] == SE.reversed_alarms(raw).count()
    assert metrics.count() > 1


def test_monthly_energy_counts_each_reading_once(spark, sf0001, scratch_dir):
    raw = read_feed(spark, sf0001, "scada_plant_hourly")
    split = "scada_hourly_20240701.csv"
    land(raw.where(F.col("export_file") < split), f"{scratch_dir}/landing")
    result, ckpt = f"{scratch_dir}/result", f"{scratch_dir}/ckpt"
    drain(FS.monthly_energy_stream(spark, f"{scratch_dir}/landing", result, ckpt, max_files=60))
    land(raw.where(F.col("export_file") >= split), f"{scratch_dir}/landing", mode="append")
    drain(FS.monthly_energy_stream(spark, f"{scratch_dir}/landing", result, ckpt, max_files=60))
    got = {(r[0], r[1]): (r[2], r[3]) for r in FS.read_monthly_energy(spark, result).collect()}
    clean = SE.clean_readings(raw, None).where("plant_id is not null and reading_timestamp is not null")
    first = clean.groupBy("reading_id").agg(F.min_by(F.struct("plant_id", "reading_timestamp", "energy_mwh"),
                                                     "export_file").alias("r")).select("r.*")
    expected = {}
    for p, ts, e in first.collect():
        key = (p, ts.strftime("%Y-%m"))
        total, n = expected.get(key, (None, 0))
        expected[key] = ((total or 0) + e if e is not None else total, n + 1)
    assert set(got) == set(expected)
    for key, (total, n) in expected.items():
        assert got[key][1] == n
        assert (got[key][0] is None) == (total is None)
        if total is not None:
            assert abs(got[key][0] - total) < 1e-6
