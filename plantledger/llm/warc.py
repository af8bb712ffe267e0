"""Web archives compressed record by record with a shared Zstandard dictionary.

An archive opens with a skippable frame that holds the dictionary; every record is one
frame behind it. Archives lie on any storage that Arrow's file systems reach.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.storage import written

#: Magic number of the skippable frame that carries an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_RECORDS = 32 << 10, 200
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 16 << 10

RECORD = ("page_id bigint, record_type string, refers_to bigint, url string, payload_bytes bigint, "
          "payload_digest string, payload binary, problem string")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as response, or a revisit that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    safe_url = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {safe_url}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """Fields of one record; ValueError names what is wrong with it."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not first.startswith("WARC/1."):
        raise ValueError("no WARC header")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"header lacks {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"block has {len(rest) - 4} bytes, not {length}")
    http, gap, payload = rest[:length].partition(b"\r\n\r\n")
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not gap or len(sizes) != 1 or not revisit and (len(payload) != sizes[0] or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("payload does not match its length or digest")
    return {"page_id": _page(fields["warc-record-id"]), "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to", "")),
            "url": fields.get("warc-target-uri") or None, "payload_bytes": sizes[0], "payload_digest": digest,
            "payload": None if revisit else payload, "problem": None}


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) with ``payload``, its SHA-1 ``digest``, and ``refers_to``.

    Of equal payloads with at least ``least_bytes`` bytes, the largest page_id is the one referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Spark splits a join at a hot digest only if no aggregate lies directly below it.
    return (rows.join(written(shared, "shared-payloads"), "digest", "left")
            .withColumn("refers_to", F.when(F.col("last") != F.col("page_id"), F.col("last"))).drop("last"))


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` as made by ``revisits`` into archives under ``folder``; returns their paths and record counts.

    Every task writes files of its own with new names. Only files of tasks that finished
    are listed, so a task lost and run again leaves no record twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        rows = (record(p, u, b, d, r, date) for batch in batches
                for p, u, b, d, r in zip(*[batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")]))
        pending = next(rows, None)
        while pending is not None:
            sample = [pending]
            while len(sample) < SAMPLE_RECORDS and (another := next(rows, None)) is not None:
                sample.append(another)
            dictionary = _dictionary(sample)
            packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
            name, count, size = f"pages-{uuid.uuid4().hex}.warc.zst", 0, 0
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
                pending = None
                for raw in _chain(sample, rows):
                    if size > ARCHIVE_BYTES:
                        pending = raw
                        break
                    frame = packer.compress(raw)
                    out.write(frame)
                    count, size = count + 1, size + len(frame)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    return written(pages.select("page_id", "url", "payload", "digest", "refers_to")
                   .mapInArrow(write, "path string, records bigint"), "archives")


def _chain(first: list[bytes], rest: Iterator[bytes]) -> Iterator[bytes]:
    yield from first
    yield from rest


def _dictionary(sample: list[bytes]) -> bytes:
    """Trained on an archive's first records; empty where they are too few or too short to train on."""
    if len(sample) < 20:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [raw[:8192] for raw in sample], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_archive(stream) -> Iterator[dict]:
    """Records of one archive, decoded frame by frame. What cannot be read is returned with its ``problem``."""
    head = stream.read(8)
    if len(head) < 8 or int.from_bytes(head[:4], "little") != DICTIONARY_FRAME:
        yield {"problem": "the archive does not open with a dictionary frame"}
        return
    dictionary = stream.read(int.from_bytes(head[4:], "little"))
    if dictionary[:4] == zstandard.FRAME_HEADER:  # the dictionary itself may be compressed
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = stream.read(READ_BYTES)
    while rest:
        frame, parts = unpacker.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(rest))
                if frame.eof:
                    break
                rest = stream.read(READ_BYTES)
                if not rest:
                    yield {"problem": "the last frame is cut short"}
                    return
        except zstandard.ZstdError as error:
            yield {"problem": f"broken frame: {error}"}
            return
        rest = frame.unused_data or stream.read(READ_BYTES)
        try:
            yield parse(b"".join(parts))
        except ValueError as error:
            yield {"problem": str(error)}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives listed in column ``path``, one task per archive, in bounded memory.

    Columns: page_id, record_type, refers_to, url, payload_bytes and payload_digest of the full
    payload, payload (null for revisits) and problem (null for valid records).
    """
    columns = [column.split()[0] for column in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, at = fs.FileSystem.from_uri(path)
            with store.open_input_stream(at, buffer_size=1 << 20) as stream:
                held = []
                for row in read_archive(stream):
                    held.append(row)
                    if len(held) == 500:
                        yield _batch(held, columns, types)
                        held = []
                yield _batch(held, columns, types)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORD)


def _batch(rows: list[dict], columns: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.get(c) for row in rows], t) for c, t in zip(columns, types)], names=columns)
