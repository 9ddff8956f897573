"""Toxicity by a support vector machine over a gap-weighted subsequence kernel.

Two strings are similar when they share subsequences of ``ORDER`` letters; each gap
costs a factor, so an insult with letters put in between or left out stays close to
its plain form. The landmarks of the Nystroem map are the words that mark toxic
documents among the labelled ones. A document's kernel value with a landmark is
that of its most similar word. The values are whitened by the landmarks' own kernel
matrix and go, with the number of close matches, into a linear support vector
machine, whose margins a fitted sigmoid turns into probabilities.

Words are compared by their letters alone (``i.d.i.o.t`` is ``idiot``); runs of
single letters count as one word as well. Words longer than ``WIDTH`` letters are
compared in overlapping windows, so no part of a text is passed over. Words without
enough letters in common with a landmark skip the kernel: their value would be
under ``LEAST``, which counts as zero.

The model is fitted on a bounded sample of labelled rows (``SAMPLE_ROWS``). Null and
empty texts match no landmark and get the lowest evidence. Without labels of both
kinds every score is the share of label 1. Rows with repeated ids are scored
separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import fold, stored, table, work_folder
from geomart.llm.quality import labelled_sample
from geomart.llm.text_arrays import pieces, words

SAMPLE_ROWS = 20_000
LANDMARKS = 40
EVIDENCE = 4.0  # standard errors between a landmark's frequency in toxic and other documents
ORDER, GAP = 3, 0.6
WIDTH = 24
LEAST, CLOSE = 0.35, 0.5
PIECE_BYTES = 1 << 21
_LETTER = np.zeros(256, bool)
_LETTER[list(range(97, 123)) + list(range(128, 256))] = True
_BIT = np.uint32(1) << (np.arange(256) % 32).astype(np.uint32)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gap-weighted kernels of matching rows of two letter matrices (padded with zeros).

    The sum over common subsequences of ``ORDER`` letters of ``GAP`` to the length
    each one spans in both strings.
    """
    same = (a[:, :, None] == b[:, None, :]) & (a[:, :, None] != 0)
    inner = np.ones(same.shape)  # weights of shorter subsequences that end before a position of each string
    total = np.zeros(len(a))
    for order in range(1, ORDER + 1):
        ending = same * inner * GAP**2
        if order == ORDER:
            total = ending.sum(axis=(1, 2))
            break
        inner = np.zeros(same.shape)
        reach = np.zeros(ending.shape)  # spans grow by one factor for each letter passed over
        for i in range(a.shape[1]):
            reach[:, i] = ending[:, i] + (GAP * reach[:, i - 1] if i else 0)
        for j in range(b.shape[1]):
            reach[:, :, j] += GAP * reach[:, :, j - 1] if j else 0
        inner[:, 1:, 1:] = reach[:, :-1, :-1]
    return total


def _letters(texts: list[bytes]) -> np.ndarray:
    out = np.zeros((len(texts), WIDTH), np.uint8)
    for k, text in enumerate(texts):
        out[k, :len(text[:WIDTH])] = list(text[:WIDTH])
    return out


def _candidates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a column's words, and the words' starts, ends and rows; long words as windows, spelt-out ones joined."""
    w = words(column)
    kept = np.concatenate([[0], np.cumsum(_LETTER[w.data])])
    data, start, end, row = w.data[_LETTER[w.data]], kept[w.start], kept[w.end], w.rows
    single = np.concatenate([[-1], np.where(end - start == 1, row, -1), [-1]])  # the row of a single letter
    edge = np.flatnonzero(single[1:] != single[:-1])
    low, high = edge[:-1], edge[1:]
    spelt = (single[low + 1] >= 0) & (high - low >= ORDER)
    low, high = low[spelt], high[spelt]
    start, end, row = np.concatenate([start, start[low]]), np.concatenate([end, end[high - 1]]), np.concatenate([row, row[low]])
    parts = np.maximum(1, -(-(end - start - WIDTH // 2) // (WIDTH // 2)))
    which = np.repeat(np.arange(len(start)), parts)
    step = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = start[which] + step * (WIDTH // 2)
    end, row = np.minimum(end[which], start + WIDTH), row[which]
    keep = end - start >= ORDER
    return data, start[keep], end[keep], row[keep]


@dataclass
class Landmarks:
    """Landmark words with their letters, letter sets, own kernels and the whitening matrix."""

    letters: np.ndarray
    own: np.ndarray
    white: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Landmarks:
        letters = _letters([t.encode() for t in texts])
        n = len(texts)
        pairs = subsequence_kernel(np.repeat(letters, n, axis=0), np.tile(letters, (n, 1))).reshape(n, n)
        own = np.diag(pairs).copy()
        values, vectors = np.linalg.eigh(pairs / np.sqrt(np.outer(own, own)) + 1e-3 * np.eye(n)) if n else (own, pairs)
        return cls(letters, own, vectors / np.sqrt(np.maximum(values, 1e-9)) @ vectors.T)

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: whitened best kernel values with each landmark, and the logarithm of the number of close words."""
        rows, n = len(column), len(self.own)
        best, close = np.zeros((rows, n)), np.zeros(rows)
        data, start, end, row = _candidates(column)
        if n and len(start):
            bits = np.bitwise_or.reduceat(np.append(_BIT[data], np.uint32(0)), np.stack([start, end], axis=1).ravel())[::2]
            near = np.zeros(len(start))
            for k, letters in enumerate(self.letters):
                wanted = np.bitwise_or.reduce(_BIT[letters[letters > 0]])
                enough = max(ORDER - 1, int(wanted).bit_count() - 1)
                at = np.flatnonzero(np.bitwise_count(bits & wanted) >= enough)
                if not len(at):
                    continue
                place = start[at][:, None] + np.arange(WIDTH)
                text = np.where(place < end[at][:, None], data[np.minimum(place, len(data) - 1)], 0).astype(np.uint8)
                names, back = np.unique(text.view(f"V{WIDTH}").ravel(), return_inverse=True)
                text = names.view(np.uint8).reshape(-1, WIDTH)
                value = np.zeros(len(text))
                fits = _ordered(text, letters)
                found = text[fits]
                size = int((letters > 0).sum())
                for low in range(0, len(found), 2048):
                    part = found[low:low + 2048]
                    part = part[:, :max(1, int((part > 0).sum(axis=1).max()))]
                    cross = subsequence_kernel(part, np.broadcast_to(letters[:size], (len(part), size)))
                    maybe = cross >= LEAST * self.own[k]
                    cross[~maybe] = 0
                    cross[maybe] /= np.sqrt(subsequence_kernel(part[maybe], part[maybe]) * self.own[k])
                    value[np.flatnonzero(fits)[low:low + 2048]] = cross
                value[value < LEAST] = 0
                value = value[back]
                np.maximum.at(best[:, k], row[at], value)
                near[at] = np.maximum(near[at], value)
            close = np.bincount(row, near > CLOSE, rows)
        return np.column_stack([best @ self.white, np.log1p(close)])


def _ordered(text: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Whether a text holds all but one of the landmark's neighbouring letter pairs' share in order (a cheap first test)."""
    size = int((letters > 0).sum())
    longest = np.zeros((len(text), size + 1), np.int8)
    for column in text.T:
        grown = longest[:, :-1] + (column[:, None] == letters[:size])
        longest[:, 1:] = np.maximum.accumulate(np.maximum(longest[:, 1:], grown), axis=1)
    return longest[:, -1] >= max(ORDER, int(np.ceil(0.7 * size)))


@dataclass
class Machine:
    """A linear support vector machine with a sigmoid over its margins."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * (x @ self.weights[:-1] + self.weights[-1]) + self.offset)))


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> Machine:
    """Squared-hinge support vectors by Newton steps, then the sigmoid by Newton steps on the log-likelihood."""
    share = (y.sum() + 1) / (len(y) + 2)
    flat = Machine(np.zeros(x.shape[1] + 1), 0.0, float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return flat
    one, sign = np.column_stack([x, np.ones(len(x))]), 2 * y - 1
    weights, ridge = np.zeros(one.shape[1]), np.eye(one.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        support = one[sign * (one @ weights) < 1]
        target = sign[sign * (one @ weights) < 1]
        new = np.linalg.solve(ridge + 2 * cost * support.T @ support, 2 * cost * support.T @ target)
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    margin = np.column_stack([one @ weights, np.ones(len(x))])
    line = np.array([0.0, flat.offset])
    for _ in range(50):
        p = 1 / (1 + np.exp(-margin @ line))
        curve = (margin * (p * (1 - p))[:, None]).T @ margin + 1e-3 * np.eye(2)
        line = line + np.linalg.solve(curve, margin.T @ (y - p) - 1e-3 * line)
    return Machine(weights, float(line[0]), float(line[1]))


def _features(landmarks: Landmarks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=PIECE_BYTES):
            x = landmarks.features(piece.column("text"))
            found = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1])
            yield pa.record_batch([piece.column("id"), found.cast(pa.list_(pa.float64()))], names=["id", "features"])
    return run


def _predict(machine: Machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch([batch.column("id"), pa.array(machine.score(x))], names=["id", "score"])
    return run


def marking_words(texts: DataFrame, count: int = LANDMARKS) -> list[str]:
    """Words that far more texts with label 1 hold than texts with label 0; ``texts`` has text and label."""
    totals = texts.groupBy("label").count().toPandas().set_index("label")["count"]
    ones, zeros = float(totals.get(1, 0)), float(totals.get(0, 0))
    if not ones or not zeros:
        return []
    word = F.explode(F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", ""), r"\s+")))
    share, other = F.col("toxic") / ones, (F.col("n") - F.col("toxic")) / zeros
    both = F.col("n") / (ones + zeros)
    error = F.sqrt(both * (1 - both) * (1 / ones + 1 / zeros) + 1e-12)
    found = (texts.select("label", word.alias("word")).where(f"length(word) between {ORDER + 1} and {WIDTH}")
             .groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where("toxic >= 3")
             .withColumn("evidence", (share - other) / error).where(F.col("evidence") >= EVIDENCE)
             .orderBy(F.desc("evidence"), "word").limit(count))
    return [r["word"] for r in found.collect() if len(r["word"].encode()) <= WIDTH]


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(id, score) of every document: how likely its toxicity label is 1. Labels of ``held_out`` ids aren't used."""
    root, kind = work_folder(docs.sparkSession), dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(labelled_sample(labels, label_col, held_out, id_col, sample_rows), f"{root}/sample")
    known = stored(texts.join(sample, "id"), f"{root}/labelled")
    landmarks = Landmarks.of(marking_words(known))
    features = stored(texts.mapInArrow(_features(landmarks), f"id {kind}, features array<double>"), f"{root}/features")
    fit = features.join(sample, "id").toPandas()
    width = len(landmarks.own) + 1
    x = np.stack(fit["features"].to_list()) if len(fit) else np.zeros((0, width))
    machine = fit_machine(x, fit["label"].to_numpy(float))
    return features.mapInArrow(_predict(machine), f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, by the CRC-32 of their ids, is kept out of training."""
    held_out = fold(F.col("doc_id"), 5) == 0
    return (toxicity_scores(table(spark, tables, "documents"), table(spark, tables, "labels"), held_out)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
