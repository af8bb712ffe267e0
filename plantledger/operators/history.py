"""Type 2 history (slowly changing dimensions) over full snapshots.

A register arrives as a sequence of full snapshots. Replaying them one at a
time would run one join-and-write per snapshot and grow lineage with every
step. The version sequence only depends on each key's own rows, so it is a
window computation partitioned by key: one shuffle for any number of
snapshots, and the result equals the one-at-a-time replay.

A nightly run with a single new snapshot uses the same functions with the
stored current versions as ``seed``: each current version enters the window as
the state the new snapshot is compared with.

Versions are half-open ``[effective_start_date, effective_end_date)``; the open
end is 9999-12-31. ``skey`` is SHA-256 of key and start date, so a rebuild on
another day gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantledger.functions.hashing import row_hash, surrogate_key
from plantledger.functions.measures import OPEN_END_DATE

SYSTEM_COLUMNS = ["_row_hash", "skey", "effective_start_date", "effective_end_date", "is_current",
                  "_silver_load_ts"]

# Runs load at this time of day on their as-of date.
RUN_TIME = "02:00:00"


def run_timestamp(day: str | Column) -> Column:
    """The load timestamp of the run whose as-of date is ``day``."""
    day = F.col(day) if isinstance(day, str) else day
    return F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" " + RUN_TIME)))


def _fail_on_conflict(count: Column, digest: Column, message: str) -> Column:
    """``digest``, or a query failure when one slot holds differing rows."""
    return F.when(count > 1, F.raise_error(F.lit(message))).otherwise(digest)


def _close_versions(versions: DataFrame, key: str) -> DataFrame:
    """Each version ends where the key's next version starts; the last is current."""
    w = Window.partitionBy(key).orderBy("effective_start_date")
    nxt = F.lead("effective_start_date").over(w)
    return versions.withColumn("is_current", nxt.isNull()).withColumn(
        "effective_end_date", F.coalesce(nxt, F.lit(OPEN_END_DATE).cast("date"))
    )


def snapshot_versions(clean: DataFrame, key: str, snapshot_col: str, tracked: Sequence[str],
                      value_columns: Sequence[str], seed: DataFrame | None = None) -> DataFrame:
    """Version history from cleaned snapshot rows.

    A key opens a version at the first snapshot that lists it and again at each
    snapshot whose digest of ``tracked`` differs from the previous snapshot
    that listed it. Absent keys stay current; untracked columns keep the
    values of the row that opened the version. Exact repeats collapse;
    differing rows for one key in one snapshot fail the query.

    ``seed`` holds current versions of an earlier history (with system
    columns); the snapshots are then compared against them.
    """
    rows = (
        clean.select(key, snapshot_col, *value_columns)
        .repartition(key)
        .dropDuplicates()
    )
    per_slot = F.count(F.lit(1)).over(Window.partitionBy(key, snapshot_col))
    rows = rows.select(
        key, *value_columns,
        F.col(snapshot_col).alias("effective_start_date"),
        _fail_on_conflict(per_slot, row_hash(tracked),
                          f"differing rows for one {key} in one snapshot").alias("_row_hash"),
        run_timestamp(F.col(snapshot_col)).alias("_silver_load_ts"),
        F.lit(False).alias("_seed"),
    )
    if seed is not None:
        rows = rows.unionByName(
            seed.select(key, *value_columns, "effective_start_date", "_row_hash", "_silver_load_ts",
                        F.lit(True).alias("_seed"))
        )
    # Stored versions come before new rows of the same day (see term_versions).
    w = Window.partitionBy(key).orderBy("effective_start_date", F.col("_seed").desc())
    prev = F.lag("_row_hash").over(w)
    opened = rows.withColumn("_opens", prev.isNull() | (prev != F.col("_row_hash"))).where("_opens")
    versions = _close_versions(opened, key).withColumn(
        "skey", surrogate_key(key, "effective_start_date")
    )
    return versions.select(key, *value_columns, *SYSTEM_COLUMNS, "_seed")


def term_versions(clean: DataFrame, key: str, snapshot_col: str, start_col: str,
                  tracked: Sequence[str], value_columns: Sequence[str],
                  seed: DataFrame | None = None) -> DataFrame:
    """Version history of keys that carry their own term start dates.

    Rows starting after their snapshot date wait for a later snapshot. The
    first snapshot that lists a key opens each of its terms at the term's own
    start, each ending at the next. Afterwards only the latest-start row of a
    snapshot counts, and only when it starts no earlier than the current
    version's term; if its start or digest differs, the current version closes
    and a new one opens at the snapshot date. Absent keys stay current.

    Implementation: the current version's term start is the running maximum
    of the latest-start rows seen so far, so "counts" is a running-max test
    and "differs" a comparison with the previous counting row, both windows
    over the key.
    """
    base = (
        clean.select(key, snapshot_col, start_col, *[c for c in value_columns if c != start_col])
        .repartition(key)
        .dropDuplicates()
        .where(F.col(start_col) <= F.col(snapshot_col))
    )
    per_slot = F.count(F.lit(1)).over(Window.partitionBy(key, snapshot_col, start_col))
    base = base.withColumn(
        "_row_hash",
        _fail_on_conflict(per_slot, row_hash(tracked),
                          f"differing rows for one {key} and term start in one snapshot"),
    ).withColumn("_silver_load_ts", run_timestamp(F.col(snapshot_col)))
    by_snap = Window.partitionBy(key, snapshot_col)
    base = base.withColumn("_latest", F.col(start_col) == F.max(start_col).over(by_snap)).withColumn(
        "_first_snap", F.min(snapshot_col).over(Window.partitionBy(key)))

    # One candidate row per key and snapshot: its latest-start row.
    cand = base.where("_latest").select(
        key, *value_columns, "_row_hash", "_silver_load_ts",
        F.col(snapshot_col).alias("_snap"), F.lit(False).alias("_seed"),
    )
    if seed is not None:
        cand = cand.unionByName(
            seed.select(key, *value_columns, "_row_hash", "_silver_load_ts",
                        F.col("effective_start_date").alias("_snap"), F.lit(True).alias("_seed"))
        )
    # Stored versions come before new rows of the same day, so rerunning a
    # snapshot compares it with what it wrote and changes nothing.
    w = Window.partitionBy(key).orderBy("_snap", F.col("_seed").desc())
    prev_max = F.max(start_col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    cand = (
        cand.withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("_prev_max", prev_max)
        .where(F.col("_prev_max").isNull() | (F.col(start_col) >= F.col("_prev_max")))
    )
    accepted = (
        cand.withColumn("_prev_start", F.lag(start_col).over(w))
        .withColumn("_prev_hash", F.lag("_row_hash").over(w))
        .where(F.col("_first") | (F.col("_prev_start") != F.col(start_col))
               | (F.col("_prev_hash") != F.col("_row_hash")))
    )

    # Stored versions keep their start; later changes open at their snapshot date.
    later = accepted.where(~F.col("_first") | F.col("_seed")).select(
        key, *value_columns, "_row_hash", "_silver_load_ts", "_seed",
        F.col("_snap").alias("effective_start_date"),
    )
    # A new key's first snapshot opens every eligible term at the term's own start.
    initial = base.where(F.col(snapshot_col) == F.col("_first_snap"))
    if seed is not None:
        initial = initial.join(seed.select(key), key, "left_anti")
    initial = initial.select(
        key, *value_columns, "_row_hash", "_silver_load_ts", F.lit(False).alias("_seed"),
        F.col(start_col).alias("effective_start_date"),
    )
    versions = _close_versions(later.unionByName(initial), key).withColumn(
        "skey", surrogate_key(key, "effective_start_date")
    )
    return versions.select(key, *value_columns, *SYSTEM_COLUMNS, "_seed")


def apply_snapshot(history: DataFrame | None, versions_fn, key: str) -> DataFrame:
    """New whole history after comparing new snapshot rows with ``history``.

    ``versions_fn(seed)`` runs the version window over the new rows with the
    current versions of ``history`` as seed. Closed versions of ``history``
    pass through unchanged. The result is a complete history to be written
    to a new location in one write.
    """
    if history is None:
        out = versions_fn(None)
        return out.drop("_seed")
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))
    renewed = versions_fn(current).drop("_seed")
    return closed.unionByName(renewed.select(*history.columns))


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def as_of_rows(history: DataFrame, day: str) -> DataFrame:
    """Versions in force on ``day`` (half-open validity)."""
    d = F.lit(day).cast("date")
    return history.where((F.col("effective_start_date") <= d) & (d < F.col("effective_end_date")))
