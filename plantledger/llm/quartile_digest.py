"""Short fingerprints of texts that stay alike when the text changes a little.

Every three neighbouring bytes are hashed into one of 256 buckets. The digest keeps the
quarter of all buckets that each bucket's count falls in, and the text's length on a
logarithmic scale. Two digests are compared by how far their quarters and lengths differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantledger.llm.textblocks import blocks, flat_bytes

BUCKETS = 256
#: Mean difference of two unrelated quarters (0 to 3) over all buckets; from there on texts count as unlike.
UNLIKE = 1.25 * BUCKETS
#: Steps of the length scale that doubling a text takes.
LENGTH_STEPS = 8


def digest_block(texts: pa.Array) -> list[str]:
    """Hexadecimal digest of each text: one byte of length, then two bits a bucket. Null counts as empty."""
    data, offsets = flat_bytes(texts)
    size = np.diff(offsets)
    counts = np.zeros((len(size), BUCKETS), np.int64)
    if len(data) >= 3:
        triplet = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << np.uint32(8) | data[2:].astype(np.uint32) << np.uint32(16)
        bucket = ((triplet + np.uint32(1)) * np.uint32(0x9E3779B1)) >> np.uint32(24)
        inside = np.repeat(np.arange(len(size)), size)[:-2]
        whole = offsets[inside + 1] - np.arange(len(inside)) >= 3
        counts = np.bincount(inside[whole] * BUCKETS + bucket[whole], minlength=counts.size).reshape(counts.shape)
    ranked = np.sort(counts, axis=1)
    quarter = sum((counts > ranked[:, [BUCKETS * part // 4 - 1]]).astype(np.uint8) for part in (1, 2, 3))
    packed = quarter[:, 0::4] | quarter[:, 1::4] << 2 | quarter[:, 2::4] << 4 | quarter[:, 3::4] << 6
    length = np.minimum(np.round(LENGTH_STEPS * np.log2(size + 1)), 255).astype(np.uint8)
    return [row.tobytes().hex() for row in np.hstack([length[:, None], packed])]


def add_digests(texts: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Add a digest for each (text column, new column). All rows and other columns stay; one pass.

    Equal texts have equal digests. Null and empty texts share one, as do texts under three bytes
    of equal length. A column already named like a new one is replaced.
    """
    kept = texts.drop(*[new for _, new in columns])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column=columns[0][0], size=4 << 20):
            yield pa.RecordBatch.from_arrays(
                [*block.columns, *[pa.array(digest_block(block.column(old)), pa.string()) for old, _ in columns]],
                names=[*block.schema.names, *[new for _, new in columns]])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{new}` string" for _, new in columns])
    return kept.mapInArrow(digest, schema)


def likeness(left: str, right: str) -> Column:
    """Likeness of two digest columns: 1 if equal, 0 if as unlike as unrelated texts, null where one is null."""
    return F.pandas_udf(_likeness, "double")(left, right)


def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    known = (left.notna() & right.notna()).to_numpy()
    out = np.full(len(left), np.nan)
    if known.any():
        a, b = (np.frombuffer(bytes.fromhex("".join(side[known])), np.uint8).reshape(int(known.sum()), -1) for side in (left, right))
        apart = np.abs(a[:, 0].astype(int) - b[:, 0])
        for shift in (0, 2, 4, 6):
            apart = apart + np.abs((a[:, 1:] >> shift & 3).astype(int) - (b[:, 1:] >> shift & 3)).sum(1)
        out[known] = np.maximum(0, 1 - apart / UNLIKE)
    return pd.Series(out)
