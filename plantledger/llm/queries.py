"""The operators with production parameters, each applied to a whole table.

Every function takes the session and a folder holding ``<table>.parquet``, and returns
one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm import byte_bpe, language_id, ngram_lm, packing, page_wrappers, simhash, substring_dedup, token_counts, tokenizer_alignment, vector_dedup, warc
from plantledger.llm.storage import new_folder

#: A document with more tokens than this does not fit the short-context model.
TOKEN_LIMIT = 512
#: Documents are dealt to folds by the CRC-32 of their id; this fold is held out.
HELD_OUT_FOLD = 2

#: Words that the language model looks at together.
NGRAM_ORDER = 3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, id_column: str = "doc_id") -> Column:
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds)) == HELD_OUT_FOLD


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in passages of 35 or more words found elsewhere, and what is left."""
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def cached_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, counted through a fresh cache, and whether it exceeds the limit."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                       cache=new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, from a model that never saw the held-out fold."""
    documents = _table(spark, folder, "documents")
    model = language_id.train(documents.where(~held_out(4)))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document's token ids and of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), capacity=2048)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a language model that never saw the held-out fold."""
    documents = _table(spark, folder, "documents")
    model = ngram_lm.train(documents.where(~held_out(7)), order=NGRAM_ORDER)
    return (ngram_lm.score(documents, model, order=NGRAM_ORDER)
            .withColumns({"held_out": held_out(7), "train_tokens": F.lit(model.tokens).cast("bigint")})
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document and the smallest id of its group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives, then describe every record as read back from them."""
    archives = warc.write_archives(warc.revisits(_table(spark, folder, "pages"), least_bytes=1000),
                                   new_folder(spark, "warc"), date="2025-01-01T00:00:00Z")
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings with equal label and a cosine of 0.98 or more."""
    return vector_dedup.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.98)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of a byte-level and a sentencepiece vocabulary end together in each document, and how usual those pairs are."""
    return tokenizer_alignment.align(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_wrappers.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
