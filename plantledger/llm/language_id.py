"""Language identification by a linear-chain conditional random field over words.

Every word gets a score per language from its affixes, its letter trigrams and a
learned lexicon; learned transitions tie neighbouring words together. Forward-backward
gives each word's language probabilities, so text that switches language inside a
sentence is labelled word by word, and a document takes the language of most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.textblocks import Words, blocks, slice_hashes, words

UNDETERMINED = "und"
#: Words tied together in one chain; a longer text is several chains, none of it left out.
CHAIN = 64
GRAM_BITS, LEXICON_BITS = 16, 18

#: ASCII letters and all bytes of longer characters; texts are lower-cased before.
_LETTERS = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])


@dataclass
class LanguageModel:
    """Weights per language of hashed trigrams and affixes, of whole words, and of transitions."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray


def _features(found: Words) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Distinct words: index per occurrence, lexicon slots, and (word, slot) pairs of affixes and trigrams."""
    hashes, first, inverse = np.unique(slice_hashes(found.data, found.start, found.end), return_index=True, return_inverse=True)
    start, length = found.start[first], (found.end - found.start)[first]
    padded = np.zeros(len(found.data) + 8, np.uint8)
    padded[: len(found.data)] = found.data
    lanes = np.ndarray(shape=(len(found.data) + 5,), dtype="<u4", buffer=padded, strides=(1,))

    def slot(value: np.ndarray, kind: int) -> np.ndarray:
        return ((value + np.uint32(kind << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)

    def take(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        return lanes[at] & ((np.uint32(1) << (size * 8).astype(np.uint32)) - np.uint32(1))

    everyone = np.arange(len(first))
    pairs = []
    for size in (1, 2, 3):
        size = np.minimum(length, size)
        pairs.append((everyone, slot(take(start, size), 1 + int(size.max(initial=0)))))
        pairs.append((everyone, slot(take(start + length - size, size), 5 + int(size.max(initial=0)))))
    rows, at = everyone, 0
    while len(rows := rows[length[rows] >= at + 3]):
        pairs.append((rows, slot(lanes[start[rows] + at] & np.uint32(0xFFFFFF), 0)))
        at += 1
    return inverse, (hashes >> np.uint64(64 - LEXICON_BITS)).astype(np.int64), pairs, length


def _scores(model: LanguageModel, lexicon: np.ndarray, pairs: list, length: np.ndarray) -> np.ndarray:
    total = model.lexicon[lexicon].copy()
    for rows, slots in pairs:
        if len(rows) == len(total):
            total += model.grams[slots]
        else:
            total[rows] += model.grams[slots]
    return total


class _Chains:
    """Words laid out as chains of at most CHAIN words of one text."""

    def __init__(self, per_text: np.ndarray):
        chains = -(-per_text // CHAIN)
        self.length = np.full(int(chains.sum()), CHAIN)
        last = np.cumsum(chains)[per_text > 0] - 1
        self.length[last] = (per_text - (chains - 1) * CHAIN)[per_text > 0]
        starts = np.cumsum(self.length) - self.length
        self.row = np.repeat(np.arange(len(self.length)), self.length)
        self.column = np.arange(int(self.length.sum())) - starts[self.row]

    def probabilities(self, scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: language probabilities of each word, and expected transitions."""
        width = int(self.length.max(initial=1))
        emit = np.ones((width, len(self.length), scores.shape[1]), np.float32)
        emit[self.column, self.row] = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -60))
        step = np.exp(transitions).astype(np.float32)
        ahead = np.empty_like(emit)
        ahead[0] = emit[0] / emit[0].sum(1, keepdims=True)
        for t in range(1, width):
            now = (ahead[t - 1] @ step) * emit[t]
            ahead[t] = now / now.sum(1, keepdims=True)
        behind = np.ones_like(emit)
        expected = np.zeros_like(step)
        for t in range(width - 2, -1, -1):
            inside = self.length > t + 1
            next_ = emit[t + 1] * behind[t + 1]
            now = next_ @ step.T
            behind[t] = np.where(inside[:, None], now / now.sum(1, keepdims=True), 1)
            weight = 1 / np.maximum((ahead[t] * now).sum(1), 1e-30)
            expected += ((ahead[t] * (weight * inside)[:, None]).T @ next_) * step
        both = (ahead * behind)[self.column, self.row]
        return both / both.sum(1, keepdims=True), expected


def fit(texts: pa.Array, labels: list[str], rounds: int = 12, rate: float = 0.5, decay: float = 1e-3) -> LanguageModel:
    """Learn weights from lower-cased, labelled texts by adaptive gradient steps on the chain likelihood."""
    languages = sorted(set(labels))
    count = len(languages)
    model = LanguageModel(languages, np.zeros((1 << GRAM_BITS, count), np.float32),
                          np.zeros((1 << LEXICON_BITS, count), np.float32), np.zeros((count, count), np.float32))
    found = words(texts, _LETTERS)
    if not len(found.start):
        return model
    inverse, lexicon, pairs, length = _features(found)
    chains = _Chains(found.per_text)
    truth = np.searchsorted(languages, labels)[found.text]
    same = np.zeros((count, count), np.float32)
    np.add.at(same, (truth[chains.column > 0],) * 2, 1)
    rows, slots = (np.concatenate([pair[i] for pair in pairs]) for i in (0, 1))
    tables = (model.grams, model.lexicon, model.transitions)
    squares = [np.full_like(table, 1e-8) for table in tables]
    for _ in range(rounds):
        scores = _scores(model, lexicon, pairs, length)
        likely, expected = chains.probabilities(scores[inverse], model.transitions)
        likely[np.arange(len(truth)), truth] -= 1
        error = np.stack([np.bincount(inverse, likely[:, k], len(lexicon)) for k in range(count)], 1)
        steps = (np.stack([np.bincount(slots, error[rows, k], 1 << GRAM_BITS) for k in range(count)], 1),
                 np.stack([np.bincount(lexicon, error[:, k], 1 << LEXICON_BITS) for k in range(count)], 1),
                 expected - same)
        for table, step, square in zip(tables, steps, squares):
            step = step / len(truth) + decay * table / len(truth)
            square += step * step
            table -= (rate / 5 * step / np.sqrt(square)).astype(np.float32)
    return model


def train(labelled: DataFrame, per_language: int = 200, id_column: str = "doc_id",
          text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit a model on about ``per_language`` whole texts of every language that has a label.

    The sample is drawn by a hash of the id and is the only text that reaches the
    driver: at most twice ``per_language`` rows for each language. The model takes about
    1.3 MB a language. Rows without text or language are not used; with no labelled row
    the model knows no language.
    """
    rows = labelled.select(F.col(f"`{id_column}`").alias("id"), F.lower(F.col(f"`{text_column}`")).alias("text"),
                           F.col(f"`{language_column}`").alias("lang")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return fit(pa.array([], pa.large_string()), [])
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], per_language / row["count"])])
    # Rows without an id are drawn by their text, or all of them would be drawn alike.
    draw = F.pmod(F.xxhash64("id", F.when(F.isnull("id"), F.col("text")), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < share[F.col("lang")]).limit(2 * per_language * len(sizes)).toArrow()
    return fit(sample["text"].combine_chunks().cast(pa.large_string()), sample["lang"].to_pylist())


def label_block(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Most probable language of each text (index) and its mean probability over the words."""
    found = words(texts, _LETTERS)
    share = np.zeros((len(texts), len(model.languages)))
    if len(found.start):
        inverse, lexicon, pairs, length = _features(found)
        likely, _ = _Chains(found.per_text).probabilities(_scores(model, lexicon, pairs, length)[inverse], model.transitions)
        for k in range(share.shape[1]):
            share[:, k] = np.bincount(found.text, likely[:, k], len(texts))
        share /= np.maximum(found.per_text, 1)[:, None]
    return share.argmax(1), np.clip(share.max(1), 0, 1)


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text",
             language: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the predicted language of every whole text and its probability.

    All columns of ``documents`` are kept (columns already named like the new ones are
    replaced) and every row stays, repeated ones included. A text that is null or has
    no letter, and any text if the model knows no language, is ``und`` with score 0.
    One pass, no shuffle; the text alone is ever looked at.
    """
    kept = documents.drop(language, score)
    if not model.languages:
        return kept.withColumns({language: F.lit(UNDETERMINED), score: F.lit(0.0)})
    found = "_found"
    while found in kept.columns:
        found += "_"

    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            best, likely, at = np.zeros(len(texts), np.int64), np.zeros(len(texts)), 0
            for block in blocks([pa.RecordBatch.from_arrays([texts], names=["text"])], size=1 << 20):
                part = slice(at, at := at + block.num_rows)
                best[part], likely[part] = label_block(block.column("text"), model)
            yield pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(likely)], names=["language", "score"])

    # Only the texts go through Python. Nondeterministic: a filter on the result must not make Spark predict twice.
    label = F.arrow_udf(predict, "struct<language: string, score: double>").asNondeterministic()
    text = F.col(f"`{text_column}`")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return kept.withColumn(found, label(F.lower(text))).withColumns({
        language: F.when(lettered, F.col(found)["language"]).otherwise(UNDETERMINED),
        score: F.when(lettered, F.col(found)["score"]).otherwise(0.0)}).drop(found)
