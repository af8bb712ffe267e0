"""Interval merging, positions, approximate aggregates and the as-of lookup."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from plantledger.operators.intervals import merge_intervals
from plantledger.operators.ordering import global_position, top_k
from plantledger.plans import queries as Q
from plantledger.plans import reports as R
from plantledger.plans.lakehouse import Lakehouse


def brute_merge(rows):
    out = []
    for key in {r[0] for r in rows}:
        spans = sorted((s, e) for k, s, e, _ in rows if k == key)
        cur = None
        for s, e in spans:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    out.append((key, cur[0], cur[1], cur[2]))
                cur = [s, e, 1]
        out.append((key, cur[0], cur[1], cur[2]))
    return out


def test_merge_intervals_equals_brute_force(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        key = rnd.choice(["A", "B", None])
        start = t0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 6))
        end = start + dt.timedelta(minutes=rnd.choice([1, 30, 90, 600, 2000, 3000]))
        rows.append((key, start, end, f"id{i}"))
    # Touching intervals merge; one crosses several day buckets.
    rows += [("C", t0, t0 + dt.timedelta(hours=1), "t1"), ("C", t0 + dt.timedelta(hours=1),
             t0 + dt.timedelta(hours=2), "t2"), ("C", t0 + dt.timedelta(hours=3), t0 + dt.timedelta(days=3), "t3"),
             ("C", t0 + dt.timedelta(days=2, hours=5), t0 + dt.timedelta(days=2, hours=6), "t4")]
    df = spark.createDataFrame(rows, "k string, s timestamp, e timestamp, id string")
    got = merge_intervals(df, "k", "s", "e", "id").collect()
    assert Counter(map(tuple, got)) == Counter(brute_merge(rows))


def test_merged_outages_do_not_overlap(spark, sf001):
    out = Q.merged_critical_downtime(spark, sf001)
    from pyspark.sql import Window
    w = Window.partitionBy("plant_id").orderBy("outage_start")
    bad = out.withColumn("_prev_end", F.lag("outage_end").over(w)).where(F.col("_prev_end") >= F.col("outage_start"))
    assert bad.count() == 0


def test_global_position_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(f"k{rnd.randrange(50):02d}", rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    out = global_position(df, [F.col("k"), F.col("v")]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 501))
    assert [(r["k"], r["v"]) for r in out] == sorted(rows)
    head = top_k(df, [F.col("v").desc()], 5).orderBy("position").collect()
    assert [r["v"] for r in head] == sorted((v for _, v in rows), reverse=True)[:5]


def test_quantiles_meet_rank_rule(spark, sf001):
    lh = Lakehouse(spark, sf001)
    got = {(r["plant_id"], r["reading_ym"]): r for r in R.monthly_output_quantiles(lh.readings).collect()}
    rows = lh.readings.where("plant_id is not null and reading_timestamp is not null and mw_output is not null") \
        .select("plant_id", F.date_format("reading_timestamp", "yyyy-MM").alias("ym"), "mw_output").collect()
    groups = {}
    for p, ym, v in rows:
        groups.setdefault((p, ym), []).append(v)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["readings"] == n
        for q, col in ((0.5, "p50_mw"), (0.95, "p95_mw")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            tol = max(1.0, 0.01 * n)
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol, (key, col)


def test_equipment_estimate_within_five_percent(spark, sf001):
    lh = Lakehouse(spark, sf001)
    est = {(r[0], r[1], r[2]): r[4] for r in R.approx_alarming_equipment(lh.alarms).collect()}
    exact = lh.alarms.groupBy("plant_id", "alarm_year", "alarm_month").agg(
        F.count_distinct("equipment_id").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r[0], r[1], r[2])]
        assert abs(e - r["n"]) <= max(1.0, 0.05 * r["n"])


def test_historical_pricing_uses_version_in_force(spark):
    from plantledger.operators.asof import as_of_lookup

    facts = spark.createDataFrame(
        [("r1", "P1", dt.date(2024, 1, 10)), ("r1", "P1", dt.date(2024, 1, 10)), ("r2", "P1", dt.date(2024, 3, 1)),
         ("r3", "P1", dt.date(2023, 1, 1)), ("r4", None, dt.date(2024, 3, 1)), ("r5", "P2", None)],
        "id string, plant_id string, day date")
    versions = spark.createDataFrame(
        [("P1", "K1", 50.0, dt.date(2024, 1, 1), dt.date(2024, 3, 1)),
         ("P1", "K1", 55.0, dt.date(2024, 3, 1), dt.date(9999, 12, 31)),
         ("P1", "K0", 99.0, dt.date(2024, 1, 1), dt.date(9999, 12, 31))],
        "plant_id string, contract_id string, tariff double, s date, e date")
    in_force = (F.col("s") <= F.col("day")) & (F.col("day") < F.col("e"))
    out = as_of_lookup(facts, versions, "plant_id", "day", in_force, ["contract_id"], ["contract_id", "tariff"])
    got = sorted((r["id"], r["tariff"]) for r in out.collect())
    assert got == [("r1", 50.0), ("r1", 50.0), ("r2", 55.0), ("r3", None), ("r4", None), ("r5", None)]


def test_no_python_udf_or_cartesian_product(spark, sf0001):
    import io
    import contextlib

    names = [n for n in dir(Q) if not n.startswith("_") and callable(getattr(Q, n))
             and getattr(Q, n).__module__ == Q.__name__]
    for name in names:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            getattr(Q, name)(spark, sf0001).explain()
        plan = buf.getvalue()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    import io
    import contextlib

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        Q.hourly_output_profile(spark, sf0001).explain()
    plan = buf.getvalue()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "IsNotNull(plant_id)" in pushed and "IsNotNull(reading_timestamp)" in pushed
    assert "ReadSchema: struct<plant_id:string,reading_timestamp:timestamp,mw_output:double>" in plan


def test_facts_follow_a_replaced_register(spark, sf0001, scratch_dir):
    import shutil

    from plantledger.plans import queries as Q

    for feed in ("scada_plant_hourly", "erp_contracts"):
        shutil.copy(f"{sf0001}/{feed}.parquet", scratch_dir)
    register = spark.read.parquet(f"{sf0001}/erp_plant_master.parquet")
    path = f"{scratch_dir}/erp_plant_master.parquet"
    register.where("plant_id = 'PLT000001'").write.parquet(path)
    before = Q.fact_totals(spark, scratch_dir).first().asDict()
    register.write.mode("overwrite").parquet(path)
    after = Q.fact_totals(spark, scratch_dir).first().asDict()
    assert after == Q.fact_totals(spark, sf0001).first().asDict() != before


def test_large_sums_are_exact(spark):
    from plantledger.functions.aggregates import exact_avg, exact_sum

    rows = spark.range(1000).select(F.lit(2e11 + 0.25).alias("v"))
    assert rows.agg(exact_sum("v"), exact_avg("v")).first()[:] == (2e14 + 250, 2e11 + 0.25)


def test_positions_of_millions_of_rows(spark):
    rows = spark.range(3_000_000).select(F.md5(F.col("id").cast("string")).alias("k")).repartition(6)
    out = global_position(rows, [F.col("k")])
    found = out.agg(F.count("k"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert found[:] == (3_000_000, 3_000_000, 1, 3_000_000)
