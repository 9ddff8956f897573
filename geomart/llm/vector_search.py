"""Nearest neighbours by cosine with one vantage-point tree per shard of vectors.

Equal vectors are stored once with their least ids, then dealt over shards of
about ``SHARD_ROWS`` vectors. Each shard builds a balanced vantage-point tree: a
node keeps a vantage vector and the median distance that parts its near from its
far half. For a block of queries the triangle inequality gives every leaf a lower
bound on its distance; a leaf is read only for the queries whose k-th best
distance so far reaches ``factor`` times that bound. A factor of one is exact
search, larger factors skip more leaves and may miss neighbours. All vectors as near
as the last one found are then ranked by score and id, however many tie. The best of
every shard are merged per query.

Vectors that are null, all zero, or hold a null or non-finite component take no
part, neither as query nor as candidate; vectors of different lengths are never
compared. Equal scores rank by the smaller id. A query with fewer candidates than
``k`` returns them all, an empty table none. Each row is a vector of its own: a
query leaves out the candidates with its own id. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.common import stored, table, work_folder

SHARD_ROWS = 1 << 13
LEAF_ROWS = 128
QUERY_ROWS = 64  # queries whose ties are settled at once
ROUNDING = 1e-7  # of a distance between unit vectors; keeps ties at the k-th place


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


class VantagePointTree:
    """A balanced vantage-point tree over unit vectors, as arrays: nodes in heap order, leaves as row ranges."""

    def __init__(self, unit: np.ndarray):
        self.depth = max(0, math.ceil(math.log2(max(1, len(unit)) / LEAF_ROWS)))
        self.order = np.arange(len(unit))
        self.vantage = np.zeros((1 << self.depth, unit.shape[1]))
        self.radius = np.zeros(1 << self.depth)
        bounds = [(0, len(unit))]
        for level in range(self.depth):
            halves = []
            for k, (low, high) in enumerate(bounds):
                node = (1 << level) + k
                rows = self.order[low:high]
                mean = unit[rows].mean(axis=0)
                far = rows[np.argmin(unit[rows] @ mean)]  # a point at the rim parts its node best
                distance = _distance(unit[rows] @ unit[far])
                middle = len(rows) // 2
                sort = np.argpartition(distance, middle)
                self.order[low:high] = rows[sort]
                self.vantage[node], self.radius[node] = unit[far], distance[sort[middle]]
                halves += [(low, low + middle), (low + middle, high)]
            bounds = halves
        self.leaves = bounds
        self.unit = unit[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Lower bounds of the distance from each query to each leaf, by the triangle inequality."""
        bound = np.zeros((len(queries), 1))
        for level in range(self.depth):
            nodes = slice(1 << level, 2 << level)
            beyond = _distance(queries @ self.vantage[nodes].T) - self.radius[nodes]
            bound = np.maximum(np.repeat(bound, 2, axis=1), np.stack([beyond, -beyond], axis=2).reshape(len(queries), -1))
        return bound

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> np.ndarray:
        """Row numbers of the ``k`` vectors found nearest to each query; -1 where there are fewer."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)
        bound = self.bounds(queries)
        nearest = bound.argmin(axis=1)

        def read(leaf: int, who: np.ndarray) -> None:
            low, high = self.leaves[leaf]
            if not len(who) or low == high:
                return
            distance = np.concatenate([best[who], _distance(queries[who] @ self.unit[low:high].T)], axis=1)
            rows = np.concatenate([found[who], np.broadcast_to(self.order[low:high], (len(who), high - low))], axis=1)
            pick = np.argpartition(distance, k - 1, axis=1)[:, :k]
            best[who], found[who] = np.take_along_axis(distance, pick, 1), np.take_along_axis(rows, pick, 1)

        for leaf in range(len(self.leaves)):
            read(leaf, np.flatnonzero(nearest == leaf))
        for leaf in np.argsort(bound.min(axis=0)):
            reach = best.max(axis=1) + ROUNDING
            read(leaf, np.flatnonzero((nearest != leaf) & (bound[:, leaf] * factor <= reach)))
        return found

    def within(self, queries: np.ndarray, reach: np.ndarray, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) of all vectors at most ``reach`` from each query."""
        bound, who, rows = self.bounds(queries) * factor, [], []
        for leaf, (low, high) in enumerate(self.leaves):
            asks = np.flatnonzero(bound[:, leaf] <= reach)
            if len(asks):
                a, b = np.nonzero(_distance(queries[asks] @ self.unit[low:high].T) <= reach[asks, None])
                who.append(asks[a])
                rows.append(self.order[low + b])
        return np.concatenate(who), np.concatenate(rows)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def _search_shard(k: int, factor: float):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "ids", "score"]
        if not vectors.num_rows or not queries.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.float64())], names)
        v, q = _matrix(vectors["vector"], vectors.num_rows), _matrix(queries["vector"], queries.num_rows)
        norm_v, norm_q = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (v, q))
        unit_v, unit_q = v / norm_v[:, None], q / norm_q[:, None]
        tree, least = VantagePointTree(unit_v), pc.list_element(vectors["ids"], 0).to_numpy()
        found = tree.search(unit_q, k + 2, factor)
        best = []
        for low in range(0, len(q), QUERY_ROWS):
            part = slice(low, low + QUERY_ROWS)
            distance = _distance(np.einsum("ij,ikj->ik", unit_q[part], unit_v[found[part]]))
            reach = np.where(found[part] >= 0, distance, np.inf).max(axis=1) + ROUNDING
            who, row = tree.within(unit_q[part], reach, factor)
            who += low
            score = np.concatenate([np.einsum("ij,ij->i", q[who[at:at + SHARD_ROWS]], v[row[at:at + SHARD_ROWS]])
                                    for at in range(0, len(who), SHARD_ROWS)]) / (norm_q[who] * norm_v[row])
            order = np.lexsort((least[row], -score, who))
            who, row, score = who[order], row[order], score[order]
            first = np.arange(len(who)) - np.searchsorted(who, who) < k + 2
            best.append((who[first], row[first], score[first]))
        who, row, score = (np.concatenate(x) for x in zip(*best))
        return pa.table([queries["id"].combine_chunks().take(pa.array(who)), vectors["ids"].combine_chunks().take(pa.array(row)),
                         pa.array(score)], names)
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every row that ``is_query`` selects: query_id, rank, vec_id, score (cosine)."""
    root = work_folder(vectors.sparkSession)
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & usable & F.exists("vector", lambda x: x != 0)))
    same = Window.partitionBy("vector").orderBy("id")
    unique = stored(rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), f"{root}/vectors")
    queries = rows.where("asks").select("id", "vector")
    shards, blocks = (max(1, math.ceil(df.count() / SHARD_ROWS)) for df in (unique, queries))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vector"), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .withColumn("width", F.size("vector")).groupBy("width", "shard", "block"))

    met = (dealt(unique, "shard", shards, "block", blocks).cogroup(dealt(queries, "block", blocks, "shard", shards))
           .applyInArrow(_search_shard(k, factor), "query_id long, ids array<long>, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding, by cosine."""
    return nearest_neighbours(table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)
