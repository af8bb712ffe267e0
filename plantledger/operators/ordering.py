"""Positions and top-k without pulling a table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` (which should be total) across partitions.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row counts of all earlier partitions. The offsets table
    has one row per partition, so it is bounded by the partition count and is
    broadcast.
    """
    # Range borders come from a sample that each run draws anew, so counts and positions must share one copy.
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (local + F.col("_off")).cast("bigint"))
        .drop("_pid", "_off")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position",
          position_type: str = "bigint") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so only ``k`` rows are ever ordered globally.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(position_type))
