"""Language of documents by a linear-chain conditional random field over their words.

Each word of a text gets one of the learned languages, so text that switches
between languages is labelled piece by piece. A word's evidence is the sum of the
weights of its character trigrams (those at its ends are its affixes), its first and
last three letters, and its entry in a lexicon of frequent training words. Learned
transitions say how readily languages follow each other; the forward-backward
algorithm turns both into exact probabilities per word.

Texts are run in blocks: the transfer matrices of all blocks are multiplied side by
side, then chained, so a text of any length is labelled whole in few numpy steps.

Training takes a bounded sample of documents with a language (``SAMPLE_ROWS``, by a
hash of the id), strung together in random order: where one document follows
another, the model sees a switch. A document's language is the one that holds most of
its words' probability, and its score that share. Texts that are null or have no
letter are ``und`` with score 0; without any training text all are. Null languages
aren't learned. Rows with repeated ids are labelled separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import fold, table
from geomart.llm.text_arrays import Words, mix, pieces, row_sums, words

SAMPLE_ROWS = 4_000
WEIGHTS = 1 << 15
LEXICON = 20_000
BLOCK = 64
STEP_WORDS = 1 << 15
EPOCHS, RATE = 4, 0.3
_LETTERS = np.zeros(256, bool)
_LETTERS[list(range(97, 123)) + list(range(128, 256))] = True


def _slots(w: Words, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of all words' features, word by word, and each word's first feature."""
    data = np.concatenate([[32], np.where(w.data < 33, 32, w.data), [32, 32]]).astype(np.uint32)
    # Trigrams that begin one byte before a word up to those that hold its last two bytes and what follows.
    gram = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(18)
    length = w.end - w.start
    count = length + 3
    first = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(first[-1]) - np.repeat(first[:-1] - w.start, count)
    slots = gram[np.minimum(place, len(gram) - 1)].astype(np.int64)
    head = np.minimum(w.start + 2, w.end - 1) + 1
    tail = np.maximum(w.end - 3, w.start) + 1
    for k, (a, b, seed) in enumerate(((w.start + 1, head, 1), (tail, w.end, 2))):
        letters = (data[a].astype(np.uint64) << np.uint64(20)) + (data[(a + b) // 2].astype(np.uint64) << np.uint64(10)) + data[b]
        slots[first[1:] - 3 + k] = (1 << 14) + (mix(letters * np.uint64(4) + np.uint64(seed)) % np.uint64(1 << 13)).astype(np.int64)
    at = np.minimum(np.searchsorted(lexicon, w.hash), max(0, len(lexicon) - 1))
    listed = lexicon[at] == w.hash if len(lexicon) else np.zeros(len(w.hash), bool)
    slots[first[1:] - 1] = np.where(listed, WEIGHTS + at, WEIGHTS - 1)
    return slots, first


def chain(evidence: np.ndarray, first: np.ndarray, move: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of words: each word's label probabilities, and the expected transitions.

    ``evidence`` holds positive factors per label and word (the largest of a word is
    1), ``move`` per pair of labels. Labels come first in all arrays, blocks last and
    longest first, so that a step works on a leading part of them. Scales cancel out
    in the end; they are reset every few steps to stay in range.
    """
    labels, counts = len(move), np.diff(first)
    blocks = -(-counts // BLOCK)
    row = np.repeat(np.arange(len(counts)), blocks)
    start = np.concatenate([[0], np.cumsum(blocks)])
    begin = first[row] + (np.arange(len(row)) - start[row]) * BLOCK
    size = np.minimum(BLOCK, first[row + 1] - begin)
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    steps = range(int(size.max()) if len(size) else 0)
    alive = [int(np.searchsorted(-size, -k, "left")) for k in steps]
    facts = [evidence[:, begin[:n] + k] for k, n in enumerate(alive)]

    through = np.repeat(np.eye(labels)[:, :, None], len(row), axis=2)  # to, from, block
    for k, n in enumerate(alive):
        now = (move.T @ through[:, :, :n].reshape(labels, -1)).reshape(labels, labels, n) * facts[k][:, None, :]
        through[:, :, :n] = now / now.sum(axis=(0, 1)) if k % 8 == 7 else now
    through /= through.sum(axis=(0, 1))
    ahead, behind = np.full((labels, len(row)), 1 / labels), np.ones((labels, len(row)))
    for k in range(1, int(blocks.max()) if len(blocks) else 0):
        more = blocks > k
        at, last = start[:-1][more] + k, start[1:][more] - k
        now = np.einsum("tfb,fb->tb", through[:, :, place[at - 1]], ahead[:, place[at - 1]])
        ahead[:, place[at]] = now / now.sum(axis=0)
        now = np.einsum("tfb,tb->fb", through[:, :, place[last]], behind[:, place[last]])
        behind[:, place[last - 1]] = now / now.sum(axis=0)

    forward, expected = [], np.zeros_like(move)
    for k, n in enumerate(alive):
        before = ahead[:, :n] if k % 8 else ahead[:, :n] / ahead[:, :n].sum(axis=0)
        ahead = (move.T @ before) * facts[k]
        forward.append((before, ahead))
    result = np.empty_like(evidence)
    for k in reversed(steps):
        n, (before, now) = alive[k], forward[k]
        beyond = behind[:, :n] if k % 8 else behind[:, :n] / behind[:, :n].sum(axis=0)
        both = now * beyond
        result[:, begin[:n] + k] = both / both.sum(axis=0)
        after = facts[k] * beyond
        if count_moves:
            expected += (before / both.sum(axis=0)) @ after.T * move
        behind[:, :n] = move @ after
    return result, expected


@dataclass
class Field:
    """A fitted field: its labels, feature weights, transition weights and lexicon."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: np.ndarray

    def evidence(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slots, first = _slots(w, self.lexicon)
        if not len(w.hash):
            return np.zeros((len(self.labels), 0)), slots, first
        total = np.stack([np.add.reduceat(weights[slots], first[:-1]) for weights in self.weights])
        total = total / np.sqrt(np.diff(first))
        return np.exp(np.maximum(total - total.max(axis=0), -20)), slots, first

    def label(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the words' probability."""
        w = words(column)
        share = np.zeros((len(column), max(1, len(self.labels))))
        if self.labels and len(w.hash):
            found, _ = chain(self.evidence(w)[0], w.first, np.exp(self.moves))
            share = np.stack([row_sums(x, w.first) for x in found], axis=1) / np.maximum(w.counts, 1)[:, None]
        letters = row_sums(np.add.reduceat(_LETTERS[w.data], w.start) if len(w.start) else np.zeros(0), w.first) > 0
        ascii_free = np.flatnonzero(letters & ~_any_ascii_letter(w))
        for row in ascii_free:
            letters[row] = any(c.isalpha() for c in column[int(row)].as_py())
        letters &= bool(self.labels)
        best = share.argmax(axis=1)
        names = [self.labels[b] if known else "und" for b, known in zip(best, letters)]
        return names, np.where(letters, np.minimum(share.max(axis=1), 1.0), 0.0)


def _any_ascii_letter(w: Words) -> np.ndarray:
    plain = (w.data >= 97) & (w.data <= 122)
    return row_sums(np.add.reduceat(plain, w.start) if len(w.start) else np.zeros(0), w.first) > 0


def fit_field(texts: pa.Array, languages: np.ndarray) -> Field:
    """Maximum likelihood by adaptive gradient steps on strings of documents."""
    labels = sorted({str(x) for x in languages})
    w, lexicon = words(texts), np.zeros(0, np.uint64)
    field = Field(labels, np.zeros((len(labels), WEIGHTS + LEXICON), np.float32), np.zeros((len(labels),) * 2), lexicon)
    if not len(w.hash):
        return Field([], field.weights, field.moves, lexicon)
    found, counts = np.unique(w.hash, return_counts=True)
    field.lexicon = np.sort(found[np.argsort(-counts, kind="stable")][:LEXICON][np.sort(-counts)[:LEXICON] <= -3])
    truth = np.repeat(np.searchsorted(labels, languages), w.counts)
    sums, move_sums = np.full(field.weights.shape, 1e-3, np.float32), np.full(field.moves.shape, 1e-3)
    one = np.eye(len(labels))
    for _ in range(EPOCHS):
        for low in range(0, len(truth), STEP_WORDS):
            high = min(low + STEP_WORDS, len(truth))
            part = Words(w.data, w.start[low:high], w.end[low:high], np.array([0, high - low]), w.hash[low:high])
            evidence, slots, first = field.evidence(part)
            marginal, expected = chain(evidence, part.first, np.exp(field.moves), count_moves=True)
            error = (one[:, truth[low:high]] - marginal) / np.sqrt(np.diff(first))
            slope = np.stack([np.bincount(slots, np.repeat(e, np.diff(first)), field.weights.shape[1]) for e in error])
            seen = np.zeros_like(expected)
            np.add.at(seen, (truth[low:high - 1], truth[low + 1:high]), 1)
            sums += slope**2
            field.weights += (RATE * slope / np.sqrt(sums)).astype(np.float32)
            move_slope = seen - expected - 0.01 * field.moves
            move_sums += move_slope**2
            field.moves += RATE * move_slope / np.sqrt(move_sums)
    return field


def _label(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            names, score = field.label(piece.column("text"))
            yield pa.record_batch([piece.column("id"), pa.array(names, pa.string()), pa.array(score)],
                                  names=["id", "lang_pred", "score"])
    return run


def languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
              sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(id, lang_pred, score) of every document; languages of ``held_out`` ones aren't used."""
    known = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~F.coalesce(held_out, F.lit(False)))
             .select(F.xxhash64(id_col, text_col).alias("order"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    chosen = known.select("order").orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]
    sample = known.where(F.col("order") <= F.lit(chosen).cast("long")).toPandas().sort_values("order")
    field = fit_field(pa.array(sample["text"], pa.string()), sample["lang"].to_numpy(str))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_label(field), f"id {dict(docs.dtypes)[id_col]}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all documents; a quarter of them, by the CRC-32 of their ids, is kept out of training."""
    held_out = fold(F.col("doc_id"), 4) == 2
    return (languages(table(spark, tables, "documents"), held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
