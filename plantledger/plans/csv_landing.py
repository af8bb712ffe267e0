"""Land headed CSV exports as typed raw tables and profile what arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantledger.functions.aggregates import exact_sum
from plantledger.schemas import FEEDS
from plantledger.sources.feeds import read_feed_csv


def land_csv_exports(spark: SparkSession, exports: str, tables: str) -> dict[str, DataFrame]:
    """Write ``<exports>/<feed>/`` into one table per feed, tagged with load time and source system."""
    for name, feed in FEEDS.items():
        read_feed_csv(spark, f"{exports}/{name}", name).withColumns(
            {"_load_ts": F.current_timestamp(), "_source_system": F.lit(feed.source_system)}
        ).write.parquet(f"{tables}/{name}")
    return {name: spark.read.parquet(f"{tables}/{name}") for name in FEEDS}


def _measures(field: T.StructField) -> Column:
    column, kind = F.col(field.name), field.dataType
    text, number, time = isinstance(kind, T.StringType), isinstance(kind, T.NumericType), isinstance(kind, (T.DateType, T.TimestampType))
    none = F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(column).alias("filled"),
        (F.sum(F.char_length(column)) if text else none).cast("bigint").alias("characters"),
        (exact_sum(column) if number else none).cast("double").alias("total"),
        (F.min(column) if time else none).cast("timestamp").alias("earliest"),
        (F.max(column) if time else none).cast("timestamp").alias("latest"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and feed column: rows, filled values, characters, total and bounds. One pass per table."""
    out = None
    for name, table in tables.items():
        part = table.agg(F.array(*map(_measures, FEEDS[name].schema)).alias("c")).select(
            F.lit(name).alias("table_name"), F.inline("c"))
        out = part if out is None else out.unionByName(part)
    return out
