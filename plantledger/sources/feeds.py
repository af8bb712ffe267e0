"""Readers for the raw feeds and stored tables.

Paths are always arguments. Parquet feeds are read with their declared schema
so column pruning and filter pushdown reach the scan; CSV landing files use the
same schema (no inference pass).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from plantledger.schemas import FEEDS


# What the CSV parser puts for an empty field: no export holds this text, so that empty text stays distinct from NULL.
ABSENT = "\u0001absent\u0001"


def feed_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw feed stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(FEEDS[name].schema).parquet(feed_path(base_dir, name))


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Headed CSV export files of one feed, at any depth below ``path``, read with its declared schema.

    An empty field is NULL and a pair of quotes is empty text; quotes inside text are
    doubled, and quoted text may hold line breaks. A file is read by one task.
    """
    return (
        spark.read.schema(FEEDS[name].schema)
        .options(header=True, multiLine=True, escape='"', nullValue=ABSENT, recursiveFileLookup=True,
                 timestampFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]", mode="FAILFAST")
        .csv(path)
    )


def feed_exists(spark: SparkSession, base_dir: str, name: str) -> bool:
    try:
        read_feed(spark, base_dir, name)
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """A stored Parquet table, or None when it does not exist yet (first run)."""
    try:
        reader = spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", True)
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def landed_feeds(spark: SparkSession, landing: str, names: Iterable[str]) -> dict[str, set[str]]:
    """Landing dates found under ``<landing>/<feed>/landing_date=<date>/``, oldest first, each with the feeds that landed."""
    out: dict[str, set[str]] = {}
    for name in names:
        landed = read_table(spark, f"{landing}/{name}")
        for (night,) in [] if landed is None else landed.select("landing_date").distinct().collect():
            out.setdefault(str(night), set()).add(name)
    return dict(sorted(out.items()))
