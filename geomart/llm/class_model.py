"""Perplexity scores from a class-based bigram model with Brown's exchange clustering.

A text is scored as a chain of word classes: the log-probability of each class
given the one before, plus that of each word within its class. The model learns
from every training document:

1. Count all words. The counts stay a distributed table; only the most frequent
   words reach the driver and the tasks (``FREQUENT`` rows).
2. Count neighbouring *items* over all texts: an item is one of the ``ITEMS`` most
   frequent words or, for all other words, one of 256 groups of word endings. Their
   bigram table has a fixed largest size, so the driver can cluster it: items move
   between classes while that raises the mutual information of neighbours.
3. Exchange the other frequent words too: the tasks count the classes on either side
   of each, and every word goes to the class where these counts add the most mutual
   information. Only words beyond the frequent ones keep the class of their ending.
4. Count neighbouring classes again, and score all texts in one pass. Words beyond the frequent ones are looked up in
   the distributed counts by a join, so no count is ever left out.

Words are those of ``text_arrays``; every document ends with one end token, which
counts as a token. Null and empty texts consist of that token alone. Words are
smoothed with ``SMOOTHING`` both in the class model and in the plain word
frequencies given for comparison. Rows with repeated ids are scored separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import fold, stored, table, work_folder
from geomart.llm.text_arrays import Tally, Words, pieces, row_sums, words

FREQUENT = 200_000
ITEMS = 1_000
ENDINGS = 256
CLASSES = 48
SWEEPS = 8
SMOOTHING = 0.1
_END = ITEMS + ENDINGS  # the item of the end token, which also stands before a text
_CLASS = _END + 1  # from here on, an item stands for a class itself


def word_ids(w: Words) -> np.ndarray:
    """64-bit word ids whose lowest byte is a hash of the word's last two bytes."""
    last = w.data[w.end - 1].astype(np.uint64)
    before = np.where(w.end - w.start > 1, w.data[np.maximum(w.end - 2, 0)], 0).astype(np.uint64)
    ending = (last * np.uint64(167) + before * np.uint64(13)) % np.uint64(ENDINGS)
    return (w.hash & ~np.uint64(ENDINGS - 1)) | ending


@dataclass
class Vocabulary:
    """The most frequent words by id, with their counts and items."""

    ids: np.ndarray
    counts: np.ndarray
    items: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (-1: not among the frequent words) and items of tokens."""
        items = (tokens & np.uint64(ENDINGS - 1)).astype(np.int64) + ITEMS
        if not len(self.ids):
            return np.full(len(tokens), -1), items
        at = np.minimum(np.searchsorted(self.ids, tokens), len(self.ids) - 1)
        known = self.ids[at] == tokens
        named = known & (self.items[at] >= 0)
        items[named] = self.items[at[named]]
        return np.where(known, self.counts[at], -1), items


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()
    result = lambda keys, counts: pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])
    for piece in pieces(batches):
        tally.add(word_ids(words(piece.column("text"))))
        if tally.full:
            yield result(*tally.flush())
    yield result(*tally.flush())


def _neighbours(items: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(before, after) of every token of the rows, the end token included."""
    ends = first[1:] + np.arange(len(first) - 1)
    after = np.full(len(items) + len(ends), _END)
    inner = np.ones(len(after), bool)
    inner[ends] = False
    after[inner] = items
    return np.concatenate([[_END], after[:-1]]), after


def _count_neighbours(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = _END + 1
        seen = np.zeros(size * size, np.int64)
        for piece in pieces(batches):
            w = words(piece.column("text"))
            before, after = _neighbours(vocabulary.find(word_ids(w))[1], w.first)
            pairs, n = np.unique(before * size + after, return_counts=True)
            seen[pairs] += n
        pairs = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(pairs), pa.array(seen[pairs])], names=["pair", "n"])
    return run


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Brown classes of items from their bigram counts; the last item keeps a class of its own.

    Every sweep moves each item to the class that gives neighbouring classes the
    highest mutual information, until no item moves.
    """
    size = len(bigrams)
    weight = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    of = np.empty(size, np.int64)
    of[np.argsort(-weight[:-1], kind="stable")] = np.arange(size - 1) % (classes - 1)
    of[-1] = classes - 1
    member = np.zeros((size, classes))
    member[np.arange(size), of] = 1
    after, before = bigrams @ member, (member.T @ bigrams).T  # of each item: counts with the classes beside it
    joint = member.T @ after
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for item in np.argsort(-weight[:-1], kind="stable"):
            if not weight[item]:
                continue
            own, itself = of[item], bigrams[item, item]
            right, left = after[item].copy(), before[item].copy()
            right[own] -= itself
            left[own] -= itself
            joint[own] -= right
            joint[:, own] -= left
            joint[own, own] -= itself
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            old = entropy(joint)
            gain = (entropy(joint + right) - old).sum(axis=1) + (entropy(joint.T + left) - old.T).sum(axis=1)
            middle = np.diag(joint)
            gain += (entropy(middle + right + left + itself) - entropy(middle + right) - entropy(middle + left)
                     + entropy(middle))
            gain -= entropy(rows + right.sum() + itself) - entropy(rows)
            gain -= entropy(columns + left.sum() + itself) - entropy(columns)
            gain[-1] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[own] + 1e-9 else own
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += itself
            if new != own:
                moved += 1
                of[item] = new
                after[:, own] -= bigrams[:, item]
                after[:, new] += bigrams[:, item]
                before[:, own] -= bigrams[item]
                before[:, new] += bigrams[item]
        if not moved:
            break
    return of


def _count_surroundings(vocabulary: Vocabulary, of: np.ndarray):
    """How often each class stands before and after each frequent word without an item of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()

        def counted() -> pa.RecordBatch:
            keys, n = (x.astype(np.int64) for x in tally.flush())
            return pa.record_batch([pa.array(keys // (2 * CLASSES)), pa.array(keys % (2 * CLASSES)), pa.array(n)], names=["place", "beside", "n"])

        for piece in pieces(batches):
            w = words(piece.column("text"))
            ids = word_ids(w)
            before, itself = (of[x] for x in _neighbours(vocabulary.find(ids)[1], w.first))
            at = np.arange(len(ids)) + w.rows  # each text before has one end token
            place = np.minimum(np.searchsorted(vocabulary.ids, ids), len(vocabulary.ids) - 1)
            open_ = (vocabulary.ids[place] == ids) & (vocabulary.items[place] < 0)
            key = place[open_] * 2 * CLASSES
            tally.add(np.concatenate([key + before[at[open_]], key + CLASSES + itself[at[open_] + 1]]).astype(np.uint64))
            if tally.full:
                yield counted()
        yield counted()
    return run


def _best_classes(worth: np.ndarray):
    """The class whose neighbours suit a word's own best; ``worth`` has a row per neighbouring class, before and after."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            beside, n = batch.column("beside"), batch.column("n")
            first = beside.offsets.to_numpy() - beside.offsets[0].as_py()
            gain = np.add.reduceat(worth[beside.flatten().to_numpy()] * n.flatten().to_numpy()[:, None], first[:-1], axis=0) \
                if batch.num_rows else np.zeros((0, worth.shape[1]))
            yield pa.record_batch([batch.column("place"), pa.array(gain.argmax(axis=1))], names=["place", "class"])
    return run


def assigned(training: DataFrame, vocabulary: Vocabulary, of: np.ndarray, joint: np.ndarray) -> Vocabulary:
    """The vocabulary with a class for every frequent word; at most ``FREQUENT`` rows reach the driver."""
    if not len(vocabulary.ids):
        return vocabulary
    smooth = joint + SMOOTHING
    mutual = np.log(smooth * smooth.sum() / np.outer(smooth.sum(axis=1), smooth.sum(axis=0)))
    worth = np.concatenate([mutual, mutual.T])  # a class before the word, then one after it
    worth[:, -1] = -np.inf  # the end token's own class
    found = (training.mapInArrow(_count_surroundings(vocabulary, of), "place long, beside long, n long")
             .groupBy("place", "beside").agg(F.sum("n").alias("n"))
             .groupBy("place").agg(F.collect_list(F.struct("beside", "n")).alias("counts"))
             .select("place", F.col("counts.beside").alias("beside"), F.col("counts.n").alias("n"))
             .mapInArrow(_best_classes(worth), "place long, class long").toPandas())
    items = vocabulary.items.copy()
    items[found["place"].to_numpy(np.int64)] = _CLASS + found["class"].to_numpy(np.int64)
    return Vocabulary(vocabulary.ids, vocabulary.counts, items)


def _count_classes(vocabulary: Vocabulary, of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES * CLASSES, np.int64)
        for piece in pieces(batches):
            w = words(piece.column("text"))
            before, after = (of[x] for x in _neighbours(vocabulary.find(word_ids(w))[1], w.first))
            seen += np.bincount(before * CLASSES + after, minlength=len(seen))
        yield pa.record_batch([pa.array(np.arange(len(seen))), pa.array(seen)], names=["pair", "n"])
    return run


@dataclass
class ClassModel:
    """Classes of items, log10 transition probabilities, and the log10 total of each class's words."""

    vocabulary: Vocabulary
    of: np.ndarray
    transition: np.ndarray
    total: np.ndarray
    end_count: int


def _score(model: ClassModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            w = words(piece.column("text"))
            ids = word_ids(w)
            counts, items = model.vocabulary.find(ids)
            before, after = (model.of[x] for x in _neighbours(items, w.first))
            tokens = w.first + np.arange(len(w.first))
            chain = row_sums(model.transition[before, after] - model.total[after], tokens)
            frequent = counts >= 0
            weights = row_sums(np.where(frequent, np.log10(np.maximum(counts, 0) + SMOOTHING), 0.0), w.first)
            rare = np.concatenate([[0], np.cumsum(~frequent)])[w.first].astype(np.int32)
            known = row_sums(frequent, w.first).astype(np.int64) + (model.end_count > 0)
            yield pa.record_batch([piece.column("id"), piece.column("held_out"), pa.array(w.counts + 1), pa.array(known),
                                   pa.array(weights + math.log10(model.end_count + SMOOTHING)), pa.array(chain),
                                   pa.ListArray.from_arrays(rare, pa.array(ids[~frequent].view(np.int64)))],
                                  names=["id", "held_out", "n_tokens", "n_known", "weights", "chain", "rare"])
    return run


def class_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all ``docs`` by a model of those that aren't ``held_out``.

    Returns per row: id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by word frequencies) and score (by
    the class model).
    """
    spark, root = docs.sparkSession, work_folder(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("not held_out").select("text")

    counts = stored(training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), f"{root}/words")
    end_count = training.count()
    all_tokens, all_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    all_tokens, all_words = all_tokens + end_count, all_words + (end_count > 0)

    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    ids, items = top["word"].to_numpy(np.int64).view(np.uint64), np.full(len(top), -1)
    items[:ITEMS] = np.arange(min(ITEMS, len(top)))
    order = np.argsort(ids)
    vocabulary = Vocabulary(ids[order], top["n"].to_numpy(np.int64)[order], items[order])

    pairs = training.mapInArrow(_count_neighbours(vocabulary), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    bigrams = np.zeros((_END + 1) ** 2)
    bigrams[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    bigrams = bigrams.reshape(_END + 1, -1)
    of = exchange_classes(bigrams)
    member = np.eye(CLASSES)[of]
    vocabulary = assigned(training, vocabulary, of, member.T @ bigrams @ member)
    of = np.concatenate([of, np.arange(CLASSES)])
    pairs = training.mapInArrow(_count_classes(vocabulary, of), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    joint = np.zeros(CLASSES ** 2)
    joint[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    joint = joint.reshape(CLASSES, -1)
    transition = np.log10((joint + SMOOTHING) / (joint.sum(axis=1, keepdims=True) + SMOOTHING * CLASSES))

    # Words and tokens of each item: those with a class of their own, and the rest by ending.
    named = vocabulary.items >= 0
    items, n = vocabulary.items[named], vocabulary.counts[named]
    ending = (vocabulary.ids[named] & np.uint64(ENDINGS - 1)).astype(np.int64) + ITEMS
    by_ending = counts.groupBy(F.pmod("word", F.lit(ENDINGS)).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, kinds = np.zeros(len(of)), np.zeros(len(of))
    for total, held, each in ((tokens, "n", n), (kinds, "words", 1)):
        total[ITEMS + by_ending["ending"].to_numpy(np.int64)] = by_ending[held]
        np.subtract.at(total, ending, each)
        np.add.at(total, items, each)
    tokens[_END], kinds[_END] = end_count, end_count > 0
    member = np.eye(CLASSES)[of]
    total = np.log10(member.T @ tokens + SMOOTHING * (member.T @ kinds + 1))

    model = ClassModel(vocabulary, of, transition, total, end_count)
    scored = stored(texts.mapInArrow(_score(model), "id long, held_out boolean, n_tokens long, n_known long, weights double, "
                                                    "chain double, rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), f"{root}/scored")
    found = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
             .groupBy("row").agg(F.count("n").alias("more_known"),
                                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("more")))
    weights = F.col("weights") + F.coalesce("more", F.lit(0.0))
    unit = math.log10(all_tokens + SMOOTHING * (all_words + 1))
    return (scored.drop("rare").join(found, "row", "left")
            .select(F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(all_tokens).cast("long").alias("train_tokens"), (weights - F.col("n_tokens") * unit).alias("base_score"),
                    (weights + F.col("chain")).alias("score")))


def document_perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """Class-model scores of all documents; a tenth of them, by the CRC-32 of their ids, is kept out of training."""
    return class_scores(table(spark, tables, "documents"), fold(F.col("doc_id"), 10) == 0)
