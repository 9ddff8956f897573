"""Document quality by histogram gradient-boosted trees over text statistics.

One pass turns every whole text into a short row of statistics (lengths, shares of
character kinds, repetition), which is stored. Trees are grown on the driver from a
bounded sample of labelled rows (``SAMPLE_ROWS``, chosen by a hash of the id), on
features cut into at most ``BINS`` quantile bins, and flattened into heap-ordered
arrays, so a batch of rows walks a tree one level at a time in numpy.

Null and empty texts get the statistics of an empty text and a score like any other.
Labels that are null, or have no document, are ignored; without any labels every
score is 0.5. Rows with repeated ids are scored separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import fold, stored, table, work_folder
from geomart.llm.text_arrays import distinct, ngrams, pieces, row_sums, text_bytes, words

SAMPLE_ROWS = 20_000
BINS = 48
TREES, DEPTH, RATE = 80, 4, 0.15

# Kinds of bytes, each with a share among the features; every other byte is of kind 0.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "|",
         "*#$%&", "<>{}[]()=/\\_@+~^", "'\"-"]
_KIND = np.zeros(256, np.int64)
for _k, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _k + 1
_KIND[128:] = len(KINDS) + 1
FEATURES = len(KINDS) + 2 + 8


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` statistics per text; null counts as empty."""
    raw, at = text_bytes(column)
    rows, sizes = len(column), np.diff(at)
    kinds = len(KINDS) + 2
    shares = np.bincount(np.repeat(np.arange(rows) * kinds, sizes) + _KIND[raw], minlength=rows * kinds).reshape(rows, kinds)
    w = words(column)
    per_word = np.maximum(w.counts, 1)
    repeated = np.concatenate([[False], (w.hash[1:] == w.hash[:-1])])[:len(w.hash)]
    first = w.first[:-1][w.counts > 0]
    repeated[first] = False
    unique = np.bincount(distinct(w.rows, w.hash)[0], minlength=rows)
    pairs, hashes = ngrams(w, 2, short=False)
    unique_pairs = np.bincount(distinct(pairs, hashes)[0], minlength=rows)
    last = _KIND[w.data[w.end - 1]]
    length = (w.end - w.start).astype(float)
    return np.column_stack([
        shares / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(w.counts), row_sums(length, w.first) / per_word,
        row_sums(repeated, w.first) / per_word, unique / per_word, unique_pairs / np.maximum(w.counts - 1, 1),
        row_sums((last >= 7) & (last <= 10), w.first) / per_word, row_sums(length > 20, w.first) / per_word])


@dataclass
class Trees:
    """Complete trees of equal depth as arrays: feature and threshold of inner nodes, values of leaves."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit boosted trees to 0/1 labels with second-order steps on binned features."""
    inner, share = (1 << DEPTH) - 1, (y.sum() + 1) / (len(y) + 2)
    out = Trees(float(np.log(share / (1 - share))), *(np.zeros((TREES if len(y) else 0, n), t)
                                                    for n, t in ((inner, np.int64), (inner, float), (inner + 1, float))))
    if not len(y):
        return out
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
    bins = np.column_stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)])
    slot = bins + np.arange(x.shape[1]) * BINS
    total, width = np.full(len(y), out.start), x.shape[1] * BINS
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slopes, curves = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            base, count = (1 << level) - 1, 1 << level
            at = ((node - base)[:, None] * width + slot).ravel()
            g, h = (np.bincount(at, np.repeat(v, x.shape[1]), count * width).reshape(count, -1, BINS).cumsum(axis=2)
                    for v in (slopes, curves))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g)**2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            feature, cut = best // BINS, best % BINS
            splits = gain.reshape(count, -1).max(axis=1) > 1e-6
            out.feature[tree, base:base + count] = feature
            out.threshold[tree, base:base + count] = [cuts[f][c] if s and c < len(cuts[f]) else np.inf
                                                    for f, c, s in zip(feature, cut, splits)]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[tree, node]] > out.threshold[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slopes, curves))
        out.leaf[tree] = RATE * g / (h + 1)
        total += out.leaf[tree, leaf]
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        found = pa.FixedSizeListArray.from_arrays(pa.array(text_statistics(piece.column("text")).ravel()), FEATURES)
        yield pa.record_batch([piece.column("id"), found.cast(pa.list_(pa.float64()))], names=["id", "features"])


def _predict(trees: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, FEATURES)
            yield pa.record_batch([batch.column("id"), pa.array(trees.score(x))], names=["id", "score"])
    return run


def labelled_sample(labels: DataFrame, label: str, held_out: Column, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids outside the held-out fold (id, label), chosen by a hash of the id."""
    return (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out)
            .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
            .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(rows))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(id, score) of every document: how likely its quality label is 1. Labels of ``held_out`` ids aren't used."""
    statistics = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                        .mapInArrow(_statistics, f"id {dict(docs.dtypes)[id_col]}, features array<double>"),
                        f"{work_folder(docs.sparkSession)}/statistics")
    known = statistics.join(labelled_sample(labels, label_col, held_out, id_col, sample_rows), "id").toPandas()
    x = np.stack(known["features"].to_list()) if len(known) else np.zeros((0, FEATURES))
    trees = boost(x, known["label"].to_numpy(float))
    return (statistics.mapInArrow(_predict(trees), f"id {dict(statistics.dtypes)['id']}, score double")
            .withColumnRenamed("id", id_col))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents; a fifth of them, by the CRC-32 of their ids, is kept out of training."""
    held_out = fold(F.col("doc_id"), 5) == 0
    return (quality_scores(table(spark, tables, "documents"), table(spark, tables, "labels"), held_out)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
