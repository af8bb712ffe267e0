"""Change-detection digests and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def row_hash(columns: Sequence[str]) -> Column:
    """Lowercase hex MD5 of the columns as text joined by ``||``.

    NULL becomes the empty string. Doubles use Spark's text form, the shortest
    decimal that reads back to the value (66.0, 45.5); dates are ``yyyy-MM-dd``.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def surrogate_key(key: str | Column, start: str | Column) -> Column:
    """Lowercase SHA-256 hex of ``key || yyyy-MM-dd start``."""
    key = F.col(key) if isinstance(key, str) else key
    start = F.col(start) if isinstance(start, str) else start
    return F.sha2(F.concat_ws(SEPARATOR, key, F.date_format(start, "yyyy-MM-dd")), 256)
