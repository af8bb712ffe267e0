"""The corpus pipeline on made-up documents."""

import pytest
from helpers import text

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch_dir):
    base, shared = text(1, 300), text(2, 60)
    near = " ".join("changed" if i == 150 else w for i, w in enumerate(base.split()))
    texts = [base, base, near, None, "123 456", text(3, 50) + " " + shared, shared + " " + text(4, 50), text(5, 80, "de"), text(6, 3000)]
    docs = spark.createDataFrame([(i, t, "de" if i == 7 else "en", "made up", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = docs
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
        left.append(sorted(r["doc_id"] for r in kept.select("doc_id").collect()))
    assert left[0] == [0, 1, 2, 5, 6, 7, 8] and left[1][0] == 0 and 1 not in left[1] and left[2] == left[1]
    cut = {r["doc_id"]: r for r in kept.collect()}
    assert cut[5]["text"] == text(3, 50) and cut[6]["text"] == text(4, 50) and cut[5]["n_chars"] == len(text(3, 50))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(left[2])


def test_repeated_and_missing_ids_lose_no_text(spark, scratch_dir):
    twice, copied = text(20, 80), text(21, 80)
    made_up = [(1, twice), (1, twice), (2, text(22, 80)), (2, text(23, 80)), (None, text(24, 80)), (None, text(25, 80)), (None, copied), (3, copied)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in made_up],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
    expected = {(i, t) for i, t in made_up if (i, t) != (None, copied)}
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(found) == len(expected) and set(found) == expected
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == {1, 2, 3, None}


def test_documents_without_any_language_label_are_an_error(spark, scratch_dir):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    unlabelled = spark.createDataFrame([(1, text(1, 50), None, "made up", 300)], schema)
    with pytest.raises(ValueError, match="lang"):
        corpus_pipeline.known_language(spark, unlabelled, scratch_dir)
    assert corpus_pipeline.known_language(spark, unlabelled.limit(0), scratch_dir).count() == 0
