"""Column-level cleaning rules.

Every rule is a built-in Spark expression, so it stays inside whole-stage
codegen and is pushed wherever Catalyst moves the projection. NULL handling is
part of each rule's definition and differs on purpose between rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Trim, then upper-case the first letter of each space-separated word."""
    return F.initcap(F.trim(col(c)))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def default_blank(c: str | Column, default: str) -> Column:
    """NULL or all-space text becomes ``default``; other text is kept as is."""
    c = col(c)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(default)).otherwise(c)


def cap_at(value: str | Column, ceiling: str | Column) -> Column:
    """``value`` capped at ``ceiling``; a NULL on either side keeps ``value``."""
    value, ceiling = col(value), col(ceiling)
    return F.when(value > ceiling, ceiling).otherwise(value)


def floor_at_zero(c: str | Column) -> Column:
    """Negative numbers become 0.0; NULL stays NULL."""
    c = col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c).cast("double")


def null_outside(c: str | Column, lo: float, hi: float) -> Column:
    """NULL outside ``[lo, hi]``; both bounds are valid values."""
    c = col(c)
    return F.when(c.between(lo, hi), c).cast("double")


def canonical_enum(c: str | Column, words: dict[str, str], default: str) -> Column:
    """Map text whose upper case equals a key exactly (no trimming) to its value.

    Anything else, NULL included, becomes ``default``.
    """
    c = F.upper(col(c))
    out = None
    for key, value in words.items():
        out = F.when(c == key, F.lit(value)) if out is None else out.when(c == key, F.lit(value))
    return out.otherwise(F.lit(default))


def is_iso_date(c: str | Column) -> Column:
    """True when text is a real calendar date written exactly ``yyyy-MM-dd``.

    NULL text gives NULL, so callers decide whether a missing value is valid.
    """
    c = col(c)
    return c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def parse_iso_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; blank, malformed or impossible dates give NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
