"""Language identification by held-out accuracy, archives by a round trip, vectors by brute force."""

import hashlib
import io
import math
import random

import pytest
from helpers import SCHEMA, odd_texts, rows, text
from pyspark.sql import functions as F

from plantledger.llm import language_id, vector_dedup, warc
from plantledger.llm.components import components
from plantledger.llm.storage import new_folder


def test_languages_of_held_out_texts(spark):
    labelled = spark.createDataFrame(
        [(i, text(i, 40, lang), lang) for i in range(200) for lang in [("en", "de")[i % 2]]] + [(900, None, "en"), (901, "x", None)],
        f"{SCHEMA}, lang string")
    model = language_id.train(labelled.where("doc_id % 4 <> 2"))
    assert model.languages == ["de", "en"]
    found = language_id.identify(labelled.withColumn("lang_score", F.lit("clash")), model)
    held = found.where("doc_id % 4 = 2 and lang is not null")
    assert held.where("lang_pred = lang").count() >= 0.95 * held.count() > 0
    odd = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(rows([*odd_texts(), "123 !?"]), SCHEMA), model).collect()}
    assert len(odd) == len(odd_texts()) + 1
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, len(odd) - 1)] == ["und"] * 4
    assert all(0 <= r["lang_score"] <= 1 for r in odd.values()) and odd[13]["lang_pred"] == "en"


def test_words_of_a_mixed_text_get_their_own_language(spark):
    import pyarrow as pa

    texts = [text(i, 60, lang) for i in range(100) for lang in ("en", "de")]
    model = language_id.fit(pa.array(texts, pa.large_string()), ["en", "de"] * 100)
    best, share = language_id.label_block(pa.array([text(500, 40) + " " + text(501, 20, "de"), text(502, 40)], pa.large_string()), model)
    assert [model.languages[i] for i in best] == ["en", "en"] and 0.5 < share[0] < 0.85 < share[1]


def test_only_texts_are_handed_to_python(spark):
    import pyarrow as pa

    model = language_id.fit(pa.array([text(i, 60, lang) for i in range(20) for lang in ("en", "de")], pa.large_string()), ["en", "de"] * 20)
    # Arrow has no form for calendar intervals, so a row sent as a whole would fail.
    documents = spark.createDataFrame(rows([text(500, 40), None]), SCHEMA).withColumn("kept_for", F.make_interval(F.lit(1)))
    found = language_id.identify(documents, model)
    assert found.columns == ["doc_id", "text", "kept_for", "lang_pred", "lang_score"]
    assert {r["lang_pred"] for r in found.where("kept_for is not null").select("lang_pred").collect()} == {"en", "und"}


def test_no_labels_means_no_language(spark):
    model = language_id.train(spark.createDataFrame([(1, "text", None)], f"{SCHEMA}, lang string"))
    assert language_id.identify(spark.createDataFrame([(1, "text")], SCHEMA), model).first()["lang_pred"] == "und"


def test_texts_without_id_are_sampled_one_by_one(spark, monkeypatch):
    labelled = spark.createDataFrame([(None, text(i, 20), "en") for i in range(400)], SCHEMA + ", lang string")
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: labels)
    assert 10 < len(language_id.train(labelled, per_language=40)) < 80


def test_every_labelled_language_is_learned(spark, monkeypatch):
    labelled = spark.createDataFrame([(i, text(i, 20), f"made-up-{i % 250}") for i in range(500)], SCHEMA + ", lang string")
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: labels)
    assert len(set(language_id.train(labelled))) == 250


def test_archives_return_what_was_written(spark):
    page = "<html>" + "made-up page " * 100
    pages = [(1, "http://a/\r\nx", page), (2, None, page), (3, "http://c", page), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"),
             (8, "u", "é" * 999)] + [(i, f"http://site/{i}", page + str(i)) for i in range(20, 80)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    archives = warc.write_archives(warc.revisits(table), new_folder(spark, "warc"), "2025-01-01T00:00:00Z")
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(pages) and not any(r["problem"] for r in found.values())
    for number, _, html in pages:
        payload, row = (html or "").encode(), found[number]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["record_type"] == ("revisit" if number in (1, 2) else "response") and row["refers_to"] == (3 if number in (1, 2) else None)
        assert row["payload"] is None if number in (1, 2) else bytes(row["payload"]) == payload
    none = warc.write_archives(warc.revisits(table.limit(0)), new_folder(spark, "warc"), "2025-01-01T00:00:00Z")
    assert warc.read_archives(none).count() == 0


def test_damaged_archives_are_reported():
    import zstandard

    good = warc.record(1, "u", b"made-up payload", hashlib.sha1(b"made-up payload").hexdigest(), None, "2025-01-01T00:00:00Z")
    head = warc.DICTIONARY_FRAME.to_bytes(4, "little") + bytes(4)
    pack = zstandard.ZstdCompressor().compress
    read = lambda raw: list(warc.read_archive(io.BytesIO(raw)))
    assert read(head + pack(good))[0]["payload"] == b"made-up payload"
    # Deliberately corrupted records: a changed payload, a wrong length, a lost header, a cut frame.
    assert "digest" in read(head + pack(good.replace(b"made-up", b"MADE-UP")))[0]["problem"]
    assert "bytes" in read(head + pack(good[:-5]) + pack(good))[0]["problem"]
    assert "WARC-Date".lower() in read(head + pack(good.replace(b"WARC-Date", b"X-Date")))[0]["problem"]
    assert "cut short" in read(head + pack(good)[:-3])[0]["problem"]
    assert "dictionary" in read(pack(good))[0]["problem"]


@pytest.mark.parametrize("limit", [2048, 7])
def test_vector_groups_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", limit)
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    data = [(i, [float(x + pick.gauss(0, 0.12)) for x in centres[i % 12]], i % 3) for i in range(150)]
    data += [(200, data[0][1], 0), (201, data[0][1], 0), (202, data[0][1], None), (203, None, 0), (204, [0.0] * 8, 0),
             (205, [float("nan")] + [1.0] * 7, 0), (206, [None] + [1.0] * 7, 0), (207, [float("inf")] * 8, 0), (208, [1.0, 2.0], 0), (209, [], 0),
             (210, [x * 3 for x in data[0][1]], 0)]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))

    usable = {i: (v, label) for i, v, label in data if label is not None and v and None not in v and any(v) and all(map(math.isfinite, v))}
    links = {i: {j for j, (w, other) in usable.items() if i != j and i in usable and other == usable[i][1] and len(w) == len(usable[i][0])
                 and cosine(usable[i][0], w) >= 0.98} for i, _, _ in data}
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    table = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicates(table, pivots=20).collect()}
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(links[i]), root[i], root[i] == i) for i in links}
    assert sum(map(bool, links.values())) > 50
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 180)] + [(5, 5), (None, 3), (7, None), (11, 10)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 180)}


def test_language_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(i, text(i, 40, lang), lang, "x", 1) for i, lang in enumerate(["en", "de"] * 10)],
                                 "doc_id bigint, text string, lang string, _lowered string, lang_score int")
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert len(found) == 20 and all(row["lang_pred"] == row["lang"] and row["_lowered"] == "x" for row in found)
