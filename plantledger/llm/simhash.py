"""SimHash near-duplicates: fingerprints meet at the anchor points of a covering code.

Three differing bits among 64 leave at most one in one of two 31-bit halves. In each
half the codewords of the Hamming code are anchors: every value lies within one bit of
an anchor, so sending a fingerprint to all anchors within two bits (covering radius
plus the half's threshold) brings every close pair together at some anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.cells import tiles
from plantledger.llm.components import components, forest
from plantledger.llm.textblocks import blocks, words

SEED = 42
HALF = 31
#: Rows of one anchor compared in one task; hotter anchors are split into tiles.
ANCHOR_ROWS = 4096

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(prime) for prime in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def xxh64_slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """XXH64 of each byte range; ranges under 32 bytes, nearly all shingles, are hashed together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    out = np.empty(len(start), np.uint64)
    long_ = np.flatnonzero(length >= 32)
    raw = data.tobytes() if len(long_) else b""
    for row, a, b in zip(long_.tolist(), start[long_].tolist(), end[long_].tolist()):
        out[row] = xxhash.xxh64_intdigest(raw[a:b], SEED)

    rows = np.flatnonzero(length < 32)
    rows = rows[np.argsort(length[rows] >> 3, kind="stable")]  # ranges with as many full lanes stand together
    at, size = start[rows], length[rows]
    total = np.uint64(SEED) + _P5 + size.astype(np.uint64)
    full = size >> 3
    for lane in range(3):
        some = slice(int(np.searchsorted(full, lane, "right")), None)
        part = total[some] ^ (_rotated(lanes[at[some] + 8 * lane] * _P2, 31) * _P1)
        total[some] = _rotated(part, 27) * _P1 + _P4
    at = at + 8 * full
    four = np.flatnonzero(size & 4)
    part = total[four] ^ ((lanes[at[four]] & np.uint64(0xFFFFFFFF)) * _P1)
    total[four] = _rotated(part, 23) * _P2 + _P3
    at[four] += 4
    for byte in range(3):
        more = np.flatnonzero((size & 3) > byte)
        total[more] = _rotated(total[more] ^ (padded[at[more] + byte].astype(np.uint64) * _P5), 11) * _P1
    total = (total ^ (total >> np.uint64(33))) * _P2
    total = (total ^ (total >> np.uint64(29))) * _P3
    out[rows] = total ^ (total >> np.uint64(32))
    return out


def _rotated(values: np.ndarray, by: int) -> np.ndarray:
    return (values << np.uint64(by)) | (values >> np.uint64(64 - by))


def fingerprint_block(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """64-bit SimHash of the word shingles of each text; 0 without words."""
    plain = [b" ".join(text.lower().split()) if text else b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    found = words(pa.array(plain, pa.large_binary()))
    count = found.per_text
    size = np.minimum(count, shingle)
    shingles = np.where(count > 0, count - size + 1, 0)
    text = np.repeat(np.arange(len(plain)), shingles)
    first = np.arange(len(text)) - (np.cumsum(shingles) - shingles)[text] + found.first[:-1][text]
    hashes = xxh64_slices(found.data, found.start[first], found.end[first + size[text] - 1])
    # Count the values of each of the eight bytes per text, then turn counts of bytes into votes of bits.
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    votes = np.empty((len(plain), 8, 8), np.int64)
    for at in range(0, len(plain), 512):
        some = slice(*np.searchsorted(text, [at, at + 512]))
        texts_here = min(512, len(plain) - at)
        for octet in range(8):
            slot = (text[some] - at) * 256 + octets[some, octet]
            votes[at: at + 512, octet] = np.bincount(slot, minlength=texts_here * 256).reshape(-1, 256) @ _BITS
    set_ = votes.reshape(-1, 64) * 2 > shingles[:, None]
    return np.packbits(set_, axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(documents: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text; one pass."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            bits = fingerprint_block(block.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(bits.view(np.int64))], names=["id", "fingerprint"])

    return (documents.selectExpr(f"cast(`{id_column}` as bigint) as id", f"`{text_column}` as text")
            .mapInArrow(compute, "id bigint, fingerprint bigint"))


def anchors(bits: np.ndarray) -> np.ndarray:
    """Codewords within two bits of each 31-bit value, one row per value (a codeword repeats itself).

    Bits are numbered 1 to 31; a codeword's set bits have numbers whose exclusive or is 0.
    """
    syndrome = np.zeros(len(bits), np.int64)
    for number in range(1, HALF + 1):
        syndrome ^= np.where((bits >> np.uint64(number - 1)) & np.uint64(1), number, 0)
    first = np.arange(HALF + 1)[None, :]  # flip bits i and i xor syndrome; number 0 flips nothing
    second = first ^ syndrome[:, None]
    flip = np.where(first, np.uint64(1) << np.maximum(first - 1, 0).astype(np.uint64), np.uint64(0))
    other = np.where(second, np.uint64(1) << np.maximum(second - 1, 0).astype(np.uint64), np.uint64(0))
    near = bits[:, None] ^ flip ^ other
    keep = first < second
    return near[keep].reshape(-1, 16) if keep.sum(1).min(initial=16) == 16 else _ragged(near, keep)


def _ragged(near: np.ndarray, keep: np.ndarray) -> np.ndarray:
    out = np.repeat(near[:, :1], 16, axis=1)
    full = keep.sum(1) == 16
    out[full] = near[full][keep[full]].reshape(-1, 16)
    return out


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column("fingerprint").to_numpy().view(np.uint64)
        for half in (0, 1):
            points = anchors((bits >> np.uint64(half * HALF)) & np.uint64((1 << HALF) - 1)) | np.uint64(half << HALF)
            fresh = np.ones(points.shape, bool)
            fresh[:, 1:] = points[:, 1:] != points[:, :1]
            row, column = np.nonzero(fresh)
            yield pa.RecordBatch.from_arrays(
                [pa.array(points[row, column].view(np.int64)), pa.array(bits[row].view(np.int64)), batch.column("holder").take(pa.array(row))],
                names=["anchor", "fingerprint", "holder"])


def _close_links(key: np.ndarray, bits: np.ndarray, holder: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows with equal keys (sorted) at most ``distance`` bits apart, thinned to a forest."""
    found, held, apart = [], 0, 1
    rows = np.arange(len(key))
    while True:
        rows = rows[rows + apart < len(key)]
        rows = rows[key[rows] == key[rows + apart]]
        if not len(rows):
            break
        close = rows[np.bitwise_count(bits[rows] ^ bits[rows + apart]) <= distance]
        if len(close):
            found.append((holder[close], holder[close + apart]))
            held += len(close)
        if held > 1 << 20:
            found = [forest(*map(np.concatenate, zip(*found)))]
            held = len(found[0][0])
        apart += 1
    return forest(*map(np.concatenate, zip(*found))) if found else (holder[:0], holder[:0])


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Fingerprint every whole text and group texts whose fingerprints are linked.

    Fingerprints link at ``distance`` (up to 3) or fewer differing bits. Returns the id
    column (as long), ``fingerprint`` (signed long) and ``component_id``, the smallest id
    reachable by links, one row per input row. Null and empty texts have fingerprint 0
    and link like any other; rows with a null id are returned without taking part in
    groups of other texts. Equal fingerprints are compared once, whatever their number.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the anchors cover distances from 0 to 3")
    rows = fingerprints(documents, shingle, id_column, text_column).checkpoint()
    classes = rows.groupBy("fingerprint").agg(F.min("id").alias("holder")).where("holder is not null").checkpoint()
    points = classes.mapInArrow(_to_anchors, "anchor bigint, fingerprint bigint, holder bigint")
    placed = (tiles(points, "anchor", "fingerprint", ANCHOR_ROWS)
              .select(F.xxhash64("anchor", "tile").alias("place"), "fingerprint", "holder"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            key, bits, holder = (np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns))
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last place may go on
            rest = [key[whole:], bits[whole:], holder[whole:]]
            yield _linked(*_close_links(key[:whole], bits[:whole], holder[:whole], distance))
        yield _linked(*_close_links(*rest, distance))

    links = placed.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a bigint, b bigint")
    groups = (classes.join(components(links), F.col("holder") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "holder").alias("component_id")))
    return (rows.join(groups, "fingerprint", "left")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def _linked(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
