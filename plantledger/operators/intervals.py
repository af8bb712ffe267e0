"""Merging overlapping intervals per key without a per-key hot spot.

A plain window partitioned by key would send all of a busy plant's alarms to
one task. Instead rows are bucketed by the day they start. Windows run per
(key, bucket), so one key spreads over as many tasks as it has days. What a
window cannot see inside its bucket, namely how far intervals from earlier
buckets reach and how many outages they already opened, comes from a small
per-(key, bucket) table whose prefix max and prefix sum are computed over
buckets. Merged outages are then one grouped aggregate with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_on_key(rows: DataFrame, per_bucket: DataFrame, key: str) -> DataFrame:
    """Left join on (key, bucket) where a NULL key matches itself, as in grouping."""
    right = per_bucket.withColumnRenamed(key, "_k").withColumnRenamed("_b", "_rb")
    cond = rows[key].eqNullSafe(right["_k"]) & (rows["_b"] == right["_rb"])
    return rows.join(right, cond, "left").drop("_k", "_rb")


def merge_intervals(df: DataFrame, key: str, start: str, end: str, item: str,
                    bucket_unit: str = "day") -> DataFrame:
    """Union of ``[start, end)`` intervals per ``key``; touching intervals merge.

    Returns ``key, merged_start, merged_end, items`` where ``items`` counts the
    distinct values of ``item`` merged. Repeated rows change nothing.
    """
    rows = df.select(key, start, end, item).distinct().withColumn(
        "_b", F.date_trunc(bucket_unit, F.col(start))
    )
    # How far intervals of all earlier buckets of the key reach.
    per_bucket = rows.groupBy(key, "_b").agg(F.max(end).alias("_bmax"))
    kb = Window.partitionBy(key).orderBy("_b")
    reach_before = per_bucket.select(
        key, "_b", F.max("_bmax").over(kb.rowsBetween(Window.unboundedPreceding, -1)).alias("_reach0")
    )
    rows = _join_on_key(rows, reach_before, key)

    w = Window.partitionBy(key, "_b").orderBy(start, end, item)
    prev_reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_reach", F.greatest(F.col("_reach0"), prev_reach))
    rows = rows.withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col(start) > F.col("_reach")), 1).otherwise(0)
    ).withColumn("_seq", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    # Outages opened in earlier buckets shift this bucket's outage numbers.
    opened = rows.groupBy(key, "_b").agg(F.sum("_new").alias("_n"))
    offsets = opened.select(
        key, "_b",
        F.coalesce(F.sum("_n").over(kb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"),
    )
    rows = _join_on_key(rows, offsets, key).withColumn("_seg", F.col("_off") + F.col("_seq"))
    return rows.groupBy(key, "_seg").agg(
        F.min(start).alias("merged_start"),
        F.max(end).alias("merged_end"),
        F.count_distinct(item).alias("items"),
    ).drop("_seg")
