"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables), works on all documents its predecessor
kept, and returns a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm import language_id, packing, simhash, substring_dedup
from plantledger.llm.storage import written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that can be given a language: those with at least one letter.

    A text in a language that no label teaches is taken for the most similar one and stays.
    """
    model = language_id.train(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has both a text and a language in column lang, so none can be identified")
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    # Ids may repeat or be missing. A key of id and text tells all rows apart but exact repeats, of which one is enough.
    key = "_key"
    while key in docs.columns:
        key += "_"
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = (simhash.near_duplicates(rows, shingle=3, distance=3, id_column=key)
              .groupBy(key).agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("copies")))
    keep = (groups.join(rows.select(key, "doc_id").distinct(), key).groupBy("component")
            .agg(F.min_by(F.struct(key, "copies"), F.struct(F.isnull("doc_id"), "doc_id", key)).alias("kept")).select("kept.*").checkpoint())
    single = rows.join(keep.where("copies = 1"), key, "left_semi")
    repeated = rows.join(keep.where("copies > 1"), key, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 or more words that occur more than once; documents with nothing left go."""
    cut = substring_dedup.remove_repeats(docs, window=35)
    changed = F.col("n_removed") > 0
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
