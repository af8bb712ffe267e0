"""Folders for intermediate tables and files, always on storage that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plantledger.session import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder, not made yet, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write a table to shared storage and read it back.

    Its lineage is cut, a lost executor costs nothing, and later joins know its size.
    Parquet readers and writers hold at least a hundred rows of a file at once, so tables
    whose rows take megabytes need a small ``rows_per_file`` (0: any number).
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
