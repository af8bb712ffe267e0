"""Point-in-time lookup of versioned attributes (as-of join).

Facts are many; the attribute they need depends only on (key, day). So the
lookup is resolved once per distinct (key, day), a table bounded by keys times
days, by an equi-join on the key plus a range filter against the few versions
of that key, and then joined back to the facts on (key, day) as a plain
equi-join. No fact row is ever compared with more than its own key's versions,
and repeated fact rows need no row identity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_lookup(facts: DataFrame, versions: DataFrame, key: str, day: str,
                 in_force: Column, prefer: Sequence[str], take: Sequence[str]) -> DataFrame:
    """Left-join to each fact the ``take`` columns of the chosen version.

    ``in_force`` is a predicate over the version columns and the fact's
    ``day`` column, evaluated after an equi-join on ``key``. Among versions in
    force, the one with the largest ``prefer`` tuple wins. Facts with a NULL
    key or day, or with no version in force, get NULLs.
    """
    days = facts.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    cand = days.join(versions, key).where(in_force)
    order = F.struct(*[F.col(c) for c in prefer])
    chosen = cand.groupBy(key, day).agg(
        F.max_by(F.struct(*[F.col(c) for c in take]), order).alias("_v")
    ).select(key, day, *[F.col("_v." + c).alias(c) for c in take])
    return facts.join(chosen, [key, day], "left")
