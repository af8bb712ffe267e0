"""Token counts behind a cache keyed by content: only texts never counted before are encoded."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.pieces import PieceMemory, sums_between
from plantledger.llm.storage import written
from plantledger.llm.textblocks import blocks, distinct_slices, flat_bytes, space_led_pieces

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: a changed vocabulary never meets old counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


@lru_cache(maxsize=1)
def _memory(path: str) -> PieceMemory:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceMemory(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def count_block(texts: pa.Array, memory: PieceMemory) -> np.ndarray:
    """Tokens of each text, as the sum over its space-led pieces."""
    data, offsets = flat_bytes(texts)
    bounds = space_led_pieces(data, offsets)
    pieces, order = distinct_slices(data, bounds)
    return sums_between(memory.runs(pieces).lengths[order], np.searchsorted(bounds, offsets))


def encode_counts(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count of every row of ``texts`` (content, text), whole texts, one pass without a shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=16 << 20):
            counts = count_block(block.column("text"), _memory(tokenizer_file))
            yield pa.RecordBatch.from_arrays([block.column("content"), pa.array(counts)], names=["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, "content binary, n_tokens bigint")


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """Stored counts; no rows where nothing has been stored yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer_file: str, cache: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every whole text, encoding only distinct texts never counted before.

    Content is keyed by its SHA-256 (null counts as empty) together with the digest of
    the tokenizer file. Texts missing from ``cache`` are encoded and appended to it;
    the counts then come from the cache. (Rows repeated together with their id are encoded together.) Special strings inside a text are handled as
    the tokenizer does by default; no special tokens are added.

    Returns the id column, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row,
    repeated rows included. Empty tables give no rows. ``tokenizer_file`` must be
    readable under the same path on every executor.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer_file)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"))
    content = F.unhex(F.sha2(F.col("text"), 256))
    keyed = rows.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), content.alias("content"))

    stored = read_cache(spark, cache).where(F.col("tokenizer") == version)
    # One row stands for all rows with its text, so a text is moved and encoded once.
    misses = (keyed.groupBy("content").agg(F.min("id").alias("id"))
              .join(stored.select("content"), "content", "left_anti"))
    misses = misses.withColumnsRenamed({"content": "missing", "id": "holder"})
    texts = (rows.withColumn("content", content)
             .join(misses, F.col("id").eqNullSafe(F.col("holder")) & (F.col("content") == F.col("missing"))))
    (encode_counts(texts, tokenizer_file)
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(cache))

    counts = (read_cache(spark, cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    # Spark splits a join at a text with many copies only if no aggregate lies directly below it.
    return (keyed.join(written(counts, "token-counts"), "content")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens"))
