"""Rule-based row classification, quarantine and checks.

A rule set is an ordered list of ``(reason, predicate)``. Each row gets the
first reason whose predicate is true, in one ``CASE`` expression, so clean and
rejected rows come from one scan and always add up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]

QUARANTINE_COLUMNS = [
    ("dq_source", "string"), ("dq_reason", "string"), ("dq_timestamp", "timestamp"),
    ("snapshot_date", "date"), ("plant_id", "string"), ("plant_name", "string"),
    ("location", "string"), ("region", "string"), ("installed_capacity_mw", "double"),
    ("available_capacity_mw", "double"), ("fuel_type", "string"), ("client_id", "string"),
    ("client_name", "string"), ("commissioning_date", "string"), ("last_upgrade_date", "string"),
    ("contract_id", "string"), ("contract_type", "string"), ("contracted_capacity_mw", "double"),
    ("tariff_usd_per_mwh", "double"), ("contract_start_date", "string"),
    ("contract_end_date", "string"), ("billing_cycle", "string"), ("currency", "string"),
]


def first_reason(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule that holds, or NULL for a clean row.

    A predicate that evaluates to NULL does not hold.
    """
    out = None
    for reason, pred in rules:
        pred = F.coalesce(pred, F.lit(False))
        out = F.when(pred, F.lit(reason)) if out is None else out.when(pred, F.lit(reason))
    return out


def classify(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``dq_reason`` (first failing rule or NULL) and ``is_clean``."""
    reason = first_reason(rules)
    return df.withColumn("dq_reason", reason).withColumn("is_clean", F.col("dq_reason").isNull())


def all_reasons(rules: Sequence[Rule]) -> Column:
    """Array of every rule a row breaks, in rule order (empty when clean)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(r)) for r, p in rules]),
        lambda x: x.isNotNull(),
    )


def to_quarantine(rejects: DataFrame, source: str, timestamp: Column) -> DataFrame:
    """Whole rejected rows in the shared quarantine layout.

    Columns the source does not have are NULL, so rejects of every feed union
    into one table.
    """
    cols = []
    for name, dtype in QUARANTINE_COLUMNS:
        if name == "dq_source":
            cols.append(F.lit(source).alias(name))
        elif name == "dq_timestamp":
            cols.append(timestamp.cast(dtype).alias(name))
        elif name in rejects.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return rejects.select(*cols)


def violation_counts(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with its number of violating rows and the row count.

    All rules are counted in a single aggregate, one pass over the table.
    """
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(f"_v{i}") for i, (_, p) in enumerate(rules)]
    counted = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stack = ", ".join(f"'{r}', _v{i}" for i, (r, _) in enumerate(rules))
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(rules)}, {stack}) as (rule, violations)"),
        F.col("_rows").alias("rows"),
    ).select("table_name", "rule", F.col("violations").cast("bigint"), F.col("rows").cast("bigint"))


def require_none(violations: DataFrame, message: str) -> None:
    """Fail the job when a check DataFrame holds any row (before anything is written)."""
    if not violations.isEmpty():
        raise ValueError(message)
