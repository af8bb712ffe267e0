"""Tokenizer alignment against the libraries' own token lists and a plain walk over their ends."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.helpers import odd_texts, rows, text

from plantledger.llm import tokenizer_alignment
from plantledger.llm.tokenizer_alignment import TokenizerPair, align, shared_ends

SCHEMA = "doc_id bigint, text string, id string, pairs int"


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_tokens(text: str, pair: TokenizerPair):
    """Whole texts encoded at once, as (id, end) of each token; None if a tokenizer changes the bytes."""
    a, b = pair._a.encode(" " + text, add_special_tokens=False).ids, pair._b.encode(text)
    bytes_a, bytes_b = [pair.bytes_a[i] for i in a], [pair.bytes_b[i] for i in b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return None
    return list(zip(a, accumulate(map(len, bytes_a)))), list(zip(b, accumulate(map(len, bytes_b))))


def brute_force(texts):
    pair = TokenizerPair(*files())
    found = [plain_tokens(text or "", pair) for text in texts]
    links = [[(i, j) for i, end in tokens[0] for j, other in tokens[1] if end == other] if tokens else [] for tokens in found]
    count = Counter(link for doc in links for link in doc)
    highest = Counter()
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    out = []
    for tokens, doc in zip(found, links):
        if tokens is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        ends = sorted({e for _, e in tokens[0]} & {e for _, e in tokens[1]})
        groups = ["|".join(",".join(str(i) for i, e in side if low < e <= high) for side in tokens) for low, high in zip([0, *ends], ends)]
        out.append((len(tokens[0]), len(tokens[1]), len(ends), len(doc), sum(count[link] == highest[link[1]] for link in doc),
                    sum(count[link] for link in doc), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("work", [1, 7, 1 << 16])
def test_equals_whole_texts_encoded_by_the_libraries(spark, monkeypatch, work):
    texts = [*(t for t in odd_texts() if t is None or len(t) < 3000), "under▁score", "<s> <0x0A> </s>", " ", "  lead", "trail ", "a\x00b", "née  ça va"]
    monkeypatch.setattr(tokenizer_alignment.shared_ends, "__defaults__", (work,))
    pair = TokenizerPair(*files())
    import pyarrow as pa
    block = tokenizer_alignment.align_block(pa.array(range(len(texts))), pa.array(texts), pair)
    expected = brute_force(texts)
    assert list(zip(*(block[name].tolist() for name in ("n_a", "n_b", "n_groups", "n_links")), block["groups_sha256"])) == \
        [(*row[:4], row[6]) for row in expected]


def test_counts_links_over_all_texts(spark):
    texts = [t for t in odd_texts() if t is None or len(t) < 3000]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows(texts)], SCHEMA).repartition(3)
    got = {row["doc_id"]: tuple(row)[1:] for row in align(table, *files()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}
    assert got == dict(enumerate(brute_force(texts)))
    assert align(table.limit(0), *files()).isEmpty()


def test_few_blocks_are_held_at_once(spark, monkeypatch):
    stored, write = {}, tokenizer_alignment.written
    monkeypatch.setattr(tokenizer_alignment, "written", lambda df, purpose, **how: stored.setdefault(purpose, write(df, purpose, **how)))
    monkeypatch.setattr(tokenizer_alignment, "BLOCK_BYTES", 100)
    found = align(spark.createDataFrame(rows([text(i, 40) for i in range(30)]), "doc_id bigint, text string").coalesce(1), *files())
    per_file = [row["count"] for row in stored["aligned-blocks"].groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 30 and max(per_file) <= tokenizer_alignment.BLOCKS_TOGETHER
    assert found.rdd.getNumPartitions() >= 30 // tokenizer_alignment.BLOCKS_TOGETHER
    assert found.count() == 30


def test_shared_ends_are_found_across_cuts():
    pick = np.random.default_rng(2)
    for work in (1, 2, 5, 100):
        a, b = (np.flatnonzero(pick.random(300) < share) for share in (0.4, 0.7))
        at_a, at_b = shared_ends(a, b, work)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
