"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

Scores are inner products of vectors rounded down to whole numbers (``SCALE`` steps a
unit), so they are exact and ties are real. An anchor's positives are the rows of its own
label with the highest scores. Its negatives for one of them are the highest scores of
other labels inside a window, stated in percent of the positive's score.

Rows are dealt over shards. Each shard stores the angles of its rows to a few reference
directions, and packs rows of like label and angle into leaves. By the triangle
inequality the angles of an anchor to the same directions bound its angle to any row
of a leaf from both sides; the cosines times the norms, widened by more than rounding
can take, bound the scores. Only leaves whose bounds meet a window that still needs
rows are scored. Every shard is built once, and all anchors stream past it.

Rows with a null label, id or vector, or a component that is null or not finite, take no
part, nor do vectors so long that a score may not fit 64 bits. Vectors of different
lengths are never compared. An anchor is no candidate of its own, nor is any row with
its id; an anchor row that is repeated asks once, repeated candidates count each time.
Anchors with few candidates get what there is. Equal scores rank by the smaller id, an
empty table gives nothing, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.common import stored, table, work_folder

SCALE = 256
SHARD_ROWS = 1 << 15
LEAF_ROWS = 256
ANCHOR_ROWS = 1 << 10  # scored at once
REFERENCES = 16
LONGEST = 2.0 ** 62  # squared length: no score of two such vectors passes 64 bits
NONE = -(1 << 62)  # less than any score


class AngleIndex:
    """A shard's rows in leaves, with the range of their angles to the reference directions and of their norms."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        norm = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        # Whole numbers below 2**53 are exact as doubles, where products are fastest.
        self.kind = np.float64 if norm.max() ** 2 < 2.0 ** 52 else np.int64
        unit = vectors / np.maximum(norm, 1e-300)[:, None]
        self.references = self._spread(unit)
        angle = self.angles(unit)
        near = angle.argmin(axis=1)
        order = np.lexsort((angle[np.arange(len(ids)), near], near, labels))
        self.leaves = []
        for low in range(0, len(ids), LEAF_ROWS):
            rows = order[low:low + LEAF_ROWS]
            rows = rows[np.argsort(ids[rows], kind="stable")]
            self.leaves.append((ids[rows], labels[rows], vectors[rows].astype(self.kind)))
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.nearest, self.farthest = (f.reduceat(angle[order], starts) for f in (np.minimum, np.maximum))
        self.shortest, self.longest = (f.reduceat(norm[order], starts) for f in (np.minimum, np.maximum))

    @staticmethod
    def _spread(unit: np.ndarray) -> np.ndarray:
        """Reference directions: rows far from each other."""
        rows, closest = [0], unit @ unit[0]
        for _ in range(min(REFERENCES, len(unit)) - 1):
            rows.append(int(closest.argmin()))
            closest = np.maximum(closest, unit @ unit[rows[-1]])
        return unit[rows]

    def angles(self, unit: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(unit @ self.references.T, -1, 1))

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each vector with the rows of each leaf."""
        norm = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))[:, None]
        angle = self.angles(vectors / np.maximum(norm, 1e-300))
        close, wide = np.zeros((len(vectors), len(self.leaves))), np.full((len(vectors), len(self.leaves)), np.pi)
        for k in range(angle.shape[1]):
            a, low, high = angle[:, k, None], self.nearest[:, k], self.farthest[:, k]
            close = np.maximum(close, np.maximum(low - a, a - high))
            wide = np.minimum(wide, np.minimum(a + high, 2 * np.pi - a - low))
        high, low = np.cos(close), np.cos(wide)
        slack = 1 + 1e-6 * norm * self.longest
        return (norm * low * np.where(low > 0, self.shortest, self.longest) - slack,
                norm * high * np.where(high > 0, self.longest, self.shortest) + slack)

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows of each anchor in each of its windows: (scores, row ids), ``NONE`` where there are fewer.

        Only rows of the anchor's label count with ``same``, else only those of others.
        Windows are pairs of ``low`` and ``high``, one column each; low above high is an empty one.
        """
        kind = self.kind if np.abs(vectors).max(initial=0) < 2.0 ** 22 else np.int64
        best, found = np.full((*low.shape, k), NONE, kind), np.full((*low.shape, k), np.iinfo(np.int64).max)
        least, most = self.bounds(vectors)
        vectors = vectors.astype(kind)
        for leaf in np.argsort(-most.max(axis=0)):
            row_ids, row_labels, rows = self.leaves[leaf]
            reach = np.maximum(low, best[:, :, -1])
            open_ = (low <= high) & (most[:, leaf, None] >= reach) & (least[:, leaf, None] <= high)
            fitting = (labels >= row_labels.min()) & (labels <= row_labels.max()) if same else \
                ~((labels == row_labels.min()) & (labels == row_labels.max()))
            who = np.flatnonzero(open_.any(axis=1) & fitting)
            if not len(who):
                continue
            score = vectors[who] @ rows.astype(kind).T
            part = ((labels[who, None] == row_labels) == same) & (ids[who, None] != row_ids)
            for w in range(low.shape[1]):
                # Rows outside the window, and those that can't replace the k-th best, are left out.
                inside = part & (score >= reach[who, w, None]) & (score <= high[who, w, None])
                some = np.flatnonzero(inside.any(axis=1))
                if not len(some):
                    continue
                held = np.where(inside[some], score[some], NONE)
                top = np.argsort(-held, axis=1, kind="stable")[:, :k]  # rows lie by id, so ties fall to the smaller one
                at = who[some]
                both = np.concatenate([best[at, w], np.take_along_axis(held, top, 1)], axis=1)
                names = np.concatenate([found[at, w], row_ids[top]], axis=1)
                order = np.lexsort((names, -both), axis=1)[:, :k]
                best[at, w], found[at, w] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
        return best, found


def share(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of whole scores, rounded up or down, without passing 64 bits."""
    hundreds, rest = np.divmod(score, 100)
    part = percent * rest
    return percent * hundreds + (-(-part // 100) if up else part // 100)


def _vectors(batch: pa.Table) -> np.ndarray:
    return batch["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The stream cut where its shard, vector length or role changes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "width", "asks")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield tuple(keys[:, low].tolist()), batch.slice(low, high - low)


def _score_shards(k: int, windows: tuple[int, int] | None):
    """Anchors against the shard before them: its best rows of their label, or of others in the windows of their positives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, built = None, None
        for (shard, width, asks), parts in groupby(_stretches(batches), key=lambda s: s[0]):
            if not asks:
                rows = pa.Table.from_batches([p for _, p in parts])
                index, built = AngleIndex(rows["id"].to_numpy(), rows["label"].to_numpy(), _vectors(rows)), (shard, width)
                continue
            for _, part in parts:
                for start in range(0, part.num_rows if built == (shard, width) else 0, ANCHOR_ROWS):
                    yield _ask(index, pa.Table.from_batches([part.slice(start, ANCHOR_ROWS)]), k, windows)
    return run


def _ask(index: AngleIndex, anchors: pa.Table, k: int, windows: tuple[int, int] | None) -> pa.RecordBatch:
    if windows is None:
        low, high = np.full((anchors.num_rows, 1), NONE + 1), np.full((anchors.num_rows, 1), -NONE)
        goal = low
    else:
        goals = anchors["goals"].combine_chunks()
        size = goals.value_lengths().to_numpy()
        goal, given = np.zeros((anchors.num_rows, size.max()), np.int64), np.arange(size.max()) < size[:, None]
        goal[given] = goals.flatten().to_numpy()
        low, high = share(goal, windows[0], up=True), np.where(given, share(goal, windows[1], up=False), NONE)
    score, found = index.search(anchors["id"].to_numpy(), anchors["label"].to_numpy(), _vectors(anchors), low, high, k, windows is None)
    row, window, place = np.nonzero(score > NONE)
    return pa.record_batch([anchors["anchor"].combine_chunks().take(pa.array(row)), pa.array(goal[row, window]),
                            pa.array(found[row, window, place]), pa.array(score[row, window, place].astype(np.int64))],
                           names=["anchor", "goal", "found", "score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in the window.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    root = work_folder(vectors.sparkSession)
    usable = F.forall("raw", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    length = F.aggregate("raw", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x * SCALE).cast("double"), F.lit(2.0)))
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"),
                                 F.col(vector_col).cast("array<double>").alias("raw"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
                  .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("raw") > 0) & usable & (length < LONGEST))
                  .select("id", "label", "asks", F.transform("raw", lambda x: F.floor(x * SCALE).cast("long")).alias("vector"),
                          F.size("raw").alias("width")), f"{root}/rows")
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    dealt = rows.select("id", "label", "vector", "width", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).alias("shard"),
                        F.lit(0).alias("asks"), F.lit(None).cast("long").alias("anchor"), F.lit(None).cast("array<long>").alias("goals"))
    # Rows that share an id but not their vector or label are anchors of their own.
    anchors = (rows.where("asks").select("id", "label", "vector", "width").distinct()
               .withColumn("anchor", F.xxhash64("id", "label", "vector")).withColumn("goals", F.lit(None).cast("array<long>")))

    def scored(asking: DataFrame, k: int, windows: tuple[int, int] | None) -> DataFrame:
        everywhere = (asking.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
                      .withColumn("asks", F.lit(1)))
        met = (dealt.unionByName(everywhere).repartition("shard", "width").sortWithinPartitions("shard", "width", "asks")
               .mapInArrow(_score_shards(k, windows), "anchor long, goal long, found long, score long"))
        best = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "found")
        return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    near = stored(scored(anchors, positives, None).select("anchor", F.col("found").alias("positive_id"), F.col("score").alias("goal"),
                                                          F.col("rank").alias("place")), f"{root}/positives")
    goals = near.groupBy("anchor").agg(F.collect_set("goal").alias("goals"))
    below = scored(anchors.drop("goals").join(goals, "anchor"), negatives, (least_percent, most_percent))
    return (near.join(below, ["anchor", "goal"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), F.col("goal").alias("positive_score"),
                    F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh row counts under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, label)
