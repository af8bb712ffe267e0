"""Operators on texts against brute force, an exact round trip or the tokenizer libraries."""

import base64
import math
import os
from collections import Counter

import pytest
import xxhash
from helpers import SCHEMA, odd_texts, rows, text
from pyspark.sql import functions as F

from plantledger.llm import byte_bpe, ngram_lm, packing, quartile_digest, simhash, substring_dedup, token_counts
from plantledger.llm.storage import new_folder


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(odd_texts()), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows_match_brute_force(spark, docs, empty):
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(
        docs.withColumns({"n_words": F.lit(-1), "_mask": F.lit("clash")}), window=35).collect()}
    words = {i: (t or "").encode().split() for i, t in rows(odd_texts())}
    seen = Counter(tuple(w[i: i + 35]) for w in words.values() for i in range(len(w) - 34))
    for doc, w in words.items():
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i: i + 35])] > 1 for j in range(35)}
        assert found[doc]["n_words"] == len(w) and found[doc]["n_removed"] == len(gone)
        assert found[doc]["kept_text"].encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)
    assert found[7]["n_removed"] == 60 and found[9]["n_removed"] == 60
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_rows_with_one_id_keep_their_own_intervals(spark):
    shared = text(5, 50)
    twice = spark.createDataFrame([(1, shared), (1, text(6, 80)), (2, shared), (None, shared)], SCHEMA)
    removed = sorted(r["n_removed"] for r in substring_dedup.remove_repeats(twice).collect())
    assert removed == [0, 50, 50, 50]


def test_digests_of_equal_and_edited_texts(spark, docs, empty):
    digests = dict(quartile_digest.add_digests(docs, [("text", "digest")]).select("doc_id", "digest").collect())
    assert digests[7] == digests[8] and digests[0] == digests[1] and len(set(digests.values())) > 8
    base = text(50, 400)
    pairs = spark.createDataFrame([(base, base), (base, base[:-200] + text(51, 30)), (base, text(52, 400, "de")), (base, None)], "a string, b string")
    like = [r[0] for r in quartile_digest.add_digests(pairs, [("a", "x"), ("b", "y")]).coalesce(1)
            .select(quartile_digest.likeness("x", "y")).collect()]
    assert like[0] == 1 and 1 > like[1] > like[2] and 0 <= like[3] < like[1]
    assert quartile_digest.add_digests(empty, [("text", "digest")]).count() == 0


def test_token_counts_equal_the_library_and_are_cached(spark, docs, empty):
    from tokenizers import Tokenizer

    path, cache = tokenizer("byte_bpe_50k.json"), new_folder(spark, "cache")
    library = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows(odd_texts())}
    for _ in range(2):
        counted = token_counts.count_tokens(docs.union(docs.where("doc_id = 3")), path, cache).collect()
        assert len(counted) == len(expected) + 1
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in counted} == expected
        # The second call finds every text in the cache and adds nothing; the first encoded the repeated row twice.
        assert spark.read.parquet(cache).count() == len({t or "" for t in odd_texts()}) + 1
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_merge_replay_equals_the_library_and_decodes(docs, empty):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(rows(odd_texts()))
    for row in byte_bpe.encode_and_decode(docs, path).collect():
        ids = library.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["ids"] == b"".join(i.to_bytes(4, "little") for i in ids) and row["n_tokens"] == len(ids)
        assert row["decoded"] == (texts[row["doc_id"]] or "").encode()
    assert byte_bpe.encode_and_decode(empty, path).count() == 0


def test_packing_is_gapless_complete_and_tight(spark, docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    many = docs.union(spark.createDataFrame([(100 + i, text(i, 10 + 7 * (i % 40))) for i in range(150)], SCHEMA))
    ids = {r["doc_id"]: library.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in many.collect()}
    tokens = {(r["doc_id"], r["piece"]): r for r in packing.tokenize(many, path, 512).collect()}
    for doc, expected in ids.items():
        pieces = [tokens[doc, piece] for piece in range(-(-len(expected) // 512))]
        assert b"".join(bytes(p["ids"]) for p in pieces) == b"".join(i.to_bytes(4, "little") for i in expected)
    packed = packing.pack_documents(many, path, capacity=512).collect()
    assert {(r["doc_id"], r["piece"]) for r in packed} == set(tokens) and len(packed) == len(tokens)
    ends = Counter()
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 512 and len(ends) <= math.ceil(sum(map(len, ids.values())) / 512) + 1
    assert packing.pack_documents(empty, path).count() == 0


def simple_simhash(value):
    words = (value or "").encode().lower().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(count, linked):
    root = list(range(count))
    changed = True
    while changed:
        changed = False
        for a in range(count):
            for b in range(count):
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_simhash_groups_match_brute_force(spark, docs, empty, monkeypatch):
    base = text(70, 300).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 10)]
    texts = odd_texts() + near
    bits = [simple_simhash(t) for t in texts]
    expected = smallest_reachable(len(texts), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    for limit in (4096, 5):  # the second splits anchors into tiles
        monkeypatch.setattr(simhash, "ANCHOR_ROWS", limit)
        found = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
        assert [found[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == bits
        assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert simhash.near_duplicates(empty).count() == 0


def test_language_model_counts_and_gains_from_context(spark, docs, empty):
    phrase = "Made up words follow one another here"
    texts = odd_texts() + [f"{phrase} {text(i, 30)}" for i in range(60)]
    corpus = spark.createDataFrame(rows(texts), SCHEMA).repartition(4)
    model = ngram_lm.train(corpus.where("doc_id % 5 <> 0"), order=3)
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for i, t in rows(texts) if i % 5 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    held = [0.0, 0.0]
    for row in ngram_lm.score(corpus, model, order=3).collect():
        own = tokens(texts[row["doc_id"]])
        assert row["n_tokens"] == len(own) and row["n_known"] == sum(counts[w] > 0 for w in own)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        if row["doc_id"] % 5 == 0 and row["doc_id"] > 14:
            held = [held[0] + row["base_score"], held[1] + row["score"]]
    assert held[1] > held[0] + 5
    nothing = ngram_lm.train(empty, order=3)
    assert ngram_lm.score(docs, nothing, order=3).where("n_known > 0").count() == 0


def test_language_model_knows_word_order_seen_once(spark):
    training = [text(i, 80) for i in range(200, 240)]
    copy = training[7]
    jumbled = " ".join(sorted(copy.split()))
    model = ngram_lm.train(spark.createDataFrame(rows(training), SCHEMA), order=3)
    found = {r["doc_id"]: r for r in ngram_lm.score(spark.createDataFrame(rows([copy, jumbled]), SCHEMA), model, order=3).collect()}
    assert found[0]["base_score"] == pytest.approx(found[1]["base_score"])
    assert found[0]["score"] > found[1]["score"] + 40


def test_language_model_equals_a_plain_count_of_contexts(spark):
    """Discounted counts of one, two and three words, mixed from short to long; the model rounds shares to one byte."""
    texts = [t for t in odd_texts() if t is None or len(t) < 3000] + [text(i, 60) for i in range(300, 320)]
    own = {i: (t or "").encode().lower().split() + [None] for i, t in rows(texts)}
    grams = Counter(tuple(words[i: i + n]) for words in own.values() for n in (1, 2, 3) for i in range(len(words) - n + 1))
    following = {}
    for gram, count in grams.items():
        following.setdefault(gram[:-1], []).append(count)
    total, distinct = sum(following[()]), len(following[()])

    def chance(words, at):
        value = (grams[(words[at],)] + 1) / (total + distinct + 1)
        for n in (1, 2):
            context = tuple(words[at - n: at])
            if at >= n and context in following:
                left = 1 - sum(c - ngram_lm.DISCOUNT for c in following[context]) / grams[context]
                value = max(grams[(*context, words[at])] - ngram_lm.DISCOUNT, 0) / grams[context] + left * value
        return math.log10(value)

    corpus = spark.createDataFrame(rows(texts), SCHEMA).repartition(3)
    for row in ngram_lm.score(corpus, ngram_lm.train(corpus, order=3), order=3).collect():
        words = own[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(chance(words, i) for i in range(len(words))), rel=0.01, abs=0.02)
