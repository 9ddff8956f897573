"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; linked documents form groups. The steps:

1. One pass over the texts gives each document its set's size, a 128-bit identity
   of the set, and a MinHash signature. Documents with equal sets collapse to the
   one with the least id, so thousands of copies cost one representative.
2. The forest holds several sorted orders ("trees") of the signatures, each
   starting at another hash. Documents that share no prefix of ``DEPTH`` values in
   any tree drop out. The others are range-partitioned by the sorted order, so a
   crowded region is cut at longer and longer prefixes until it fits a partition.
3. Inside the order a document meets its ``WINDOW`` neighbours on either side,
   those with the longest common prefixes. A second, longer sketch rates each
   meeting. The best neighbours of each document are confirmed on the full sets
   and joined into groups; then every other promising meeting *between*
   different groups is confirmed as well.
4. A region with more documents than a window holds leaves pairs that never meet.
   The documents of such regions form crowds, which are cut into blocks. Every two
   blocks of a crowd count the shared shingles of all their documents that are still
   in different groups, so no pair of a crowd is left out. Blocks inside one large
   group are not compared, and only links between groups leave a task.

Two documents that are 85 % alike share a region of some tree with a probability of
about 0.99999 (80 %: 0.9998), so the method is approximate only in which pairs it
looks at; each link is exact. Null and empty texts have no shingles and stay alone. A text with
fewer words than a shingle is one shingle. Rows that repeat an id are one document
twice and fall in one group. Rows with a null id are returned ungrouped. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.common import remove_stored, stored, table, work_folder
from geomart.llm.text_arrays import distinct, ngrams, pieces, words
from geomart.operators.graph import connected_components

TREES, DEPTH = 16, 4
HASHES = TREES * DEPTH
SKETCH = 512
WINDOW = 200
BEST = 2  # neighbours of each document confirmed first
MARGIN = 0.055  # over three standard deviations of the sketch's estimate
BLOCK = 1 << 21  # shingles in a block of a crowd, where each document counts as a thousand more
PARTS = 6  # least number of blocks of a crowd
_FACTORS = np.random.default_rng(7).integers(0, 2**64, HASHES + SKETCH, dtype=np.uint64) | np.uint64(1)


def _least(hashes: np.ndarray, first: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Per row and hash function the least hash value of the row's set; rows may not be empty."""
    out = np.empty((len(first), len(factors)), np.uint64)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(hashes * factor, first)
    return out


def _sets(piece: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the rows' shingle sets, the rows that have any, and the sets' hashes in row order."""
    rows, hashes = distinct(*ngrams(words(piece.column("text")), n))
    sizes = np.bincount(rows, minlength=piece.num_rows)
    return sizes, np.flatnonzero(sizes), hashes


def _fixed(values: np.ndarray, width: int) -> pa.Array:
    """Rows of a byte matrix as binary values."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets),
                                                            pa.py_buffer(np.ascontiguousarray(values))])


def _sign(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sizes, full, hashes = _sets(piece, n)
            first = np.cumsum(sizes)[full] - sizes[full]
            least = np.zeros((len(sizes), HASHES), np.uint32)
            ident = np.zeros((len(sizes), 2), np.int64)
            if len(full):
                least[full] = _least(hashes, first, _FACTORS[:HASHES]) >> np.uint64(24)
                for k in range(2):
                    mixed = hashes * _FACTORS[k]
                    mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTORS[k + 2]
                    ident[full, k] = np.add.reduceat(mixed, first).view(np.int64)
            yield pa.record_batch([piece.column("id"), pa.array(sizes), pa.array(ident[:, 0]), pa.array(ident[:, 1]),
                                   _fixed(least.view(np.uint8), 4 * HASHES)],
                                  names=["id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's place in every tree: the region (a hash of the first values) and the order inside it."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        for tree in range(TREES):
            turned = np.roll(values, -tree * DEPTH, axis=1)
            key = np.full(len(values), tree + 1, np.uint64)
            for k in range(DEPTH):
                key = (key ^ turned[:, k]) * _FACTORS[k]
                key ^= key >> np.uint64(31)
            rest = turned[:, DEPTH:DEPTH + 6].astype(">u4")
            yield pa.record_batch([batch.column("id"), pa.array(key.view(np.int64)), _fixed(rest.view(np.uint8), 24)],
                                  names=["id", "region", "place"])


def _contents(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sizes, full, hashes = _sets(piece, n)
            first = np.cumsum(sizes)[full] - sizes[full]
            sketch = np.zeros((len(sizes), SKETCH), np.uint8)
            if len(full):
                sketch[full] = (_least(hashes, first, _FACTORS[HASHES:]) >> np.uint64(20)).astype(np.uint8)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                             pa.array(hashes.view(np.int64)))
            yield pa.record_batch([piece.column("id"), lists, _fixed(sketch, SKETCH)], names=["id", "shingles", "sketch"])
    return run


def _meet(share: float, every: bool):
    """Neighbours in the sorted order whose sketches agree in at least ``share`` of their values.

    With ``every``, all of them that lie in different groups; else each document's
    best neighbour before and after it.
    """
    def compare(ids, groups, regions, sketches, new) -> Iterator[pa.RecordBatch]:
        n = len(ids)
        best = np.zeros((2, n), np.int32)
        other = np.full((2, n), -1)
        found = []
        for step in range(1, min(WINDOW, n - 1) + 1):
            low = np.flatnonzero(regions[:-step] == regions[step:])
            if not len(low):
                break
            low = low[(low + step >= new) & (groups[low] != groups[low + step])]
            agree = np.count_nonzero(sketches[low] == sketches[low + step], axis=1)
            good = agree >= share * SKETCH
            low, agree = low[good], agree[good]
            if every:
                found.append((low, low + step))
                continue
            for side, (at, to) in enumerate(((low, low + step), (low + step, low))):
                better = agree > best[side, at]
                best[side, at[better]], other[side, at[better]] = agree[better], to[better]
        if not every:
            found = [(np.flatnonzero(o >= 0), o[o >= 0]) for o in other]
        a = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in found)])
        b = np.concatenate([np.zeros(0, np.int64), *(x for _, x in found)])
        agree = np.count_nonzero(sketches[a] == sketches[b], axis=1)
        pairs = np.unique(np.column_stack([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), agree]), axis=0)
        yield pa.record_batch([pa.array(pairs[:, k]) for k in range(3)], names=["a", "b", "agree"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "group_id", "region")]
            now.append(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH))
            new = 0 if tail is None else len(tail[0])
            if new:
                now = [np.concatenate([x, y]) for x, y in zip(tail, now)]
            yield from compare(*now, new)
            tail = [x[-WINDOW:] for x in now]
    return run


def shared_counts(sets: pa.ListArray, split: int) -> np.ndarray:
    """Sizes of the intersections of the first ``split`` sets with the others; of all sets with all where none are left."""
    sizes, values = np.diff(sets.offsets.to_numpy()), sets.flatten().to_numpy()
    n, after = len(sizes), split if split < len(sizes) else 0
    row = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    row, values = row[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    times = np.diff(np.append(first, len(values)))
    name = np.repeat(np.arange(len(first)), times)
    shared = np.zeros((split, n - after), np.float32)

    # Shingles of many sets by matrix products, those of few sets pair by pair.
    many = times > max(8, n // 32)
    column = np.cumsum(many) - 1
    often = many[name]
    at, of = column[name[often]], row[often]
    for low in range(0, int(many.sum()), 2048):
        part = slice(*np.searchsorted(at, [low, low + 2048]))
        holds = np.zeros((n, 2048), np.float32)
        holds[of[part], at[part] - low] = 1
        shared += holds[:split] @ holds[after:].T
    name, row = name[~often], row[~often]
    for step in range(1, max(8, n // 32)):
        low = np.flatnonzero(name[:-step] == name[step:])
        if not len(low):
            break
        a, b = row[low], row[low + step]
        across = (a < split) & (b >= after)
        np.add.at(shared, (a[across], b[across] - after), 1)
    return shared


def _link_blocks(percent: int):
    """Pairs of groups that some link between two blocks joins."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("side").combine_chunks()
        groups, side = rows["group_id"].to_numpy(), rows["side"].to_numpy()
        split = int(np.searchsorted(side, 1))
        sets = rows["shingles"].combine_chunks()
        sizes, after = np.diff(sets.offsets.to_numpy()), split if split < len(side) else 0
        shared = shared_counts(sets, split)
        a, b = np.nonzero(100 * shared >= percent * (sizes[:split, None] + sizes[None, after:] - shared))
        a, b = groups[a], groups[b + after]
        pairs = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)])[a != b], axis=0)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, percent: int = 85, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (the least id of its group) and ``kept``.

    Documents are linked when 100 * |intersection| >= ``percent`` * |union| of their
    sets of ``shingle_words``-word shingles.
    """
    spark, root = docs.sparkSession, work_folder(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_sign(shingle_words), "id long, n_shingles long, set_a long, set_b long, signature binary"),
                    f"{root}/signed")
    alone = (F.col("n_shingles") == 0) | F.col("id").isNull()
    classes = stored(signed.where(~alone).groupBy("set_a", "set_b", "n_shingles")
                     .agg(F.min(F.struct("id", "signature")).alias("least")).select("set_a", "set_b", "n_shingles", "least.*"),
                     f"{root}/classes")

    placed = classes.select("id", "signature").mapInArrow(_regions, "id long, region long, place binary")
    shared = placed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
    placed = stored(placed.join(shared.select("region", (F.col("n") > WINDOW + 1).alias("crowded")), "region"), f"{root}/placed")
    contents = stored(texts.join(placed.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
                      .mapInArrow(_contents(shingle_words), "id long, shingles array<long>, sketch binary"), f"{root}/contents")

    def links(groups: DataFrame, every: bool, name: str) -> DataFrame:
        """Confirmed links among the neighbours of the forest that lie in different ``groups`` (id, group_id)."""
        order = (placed.join(contents.select("id", "sketch"), "id").join(groups, "id", "left")
                 .select("id", F.coalesce("group_id", "id").alias("group_id"), "region", "place", "sketch",
                         F.when(F.col("crowded"), F.col("place")).alias("cut")))  # only crowded regions may be parted
        near = (order.repartitionByRange("region", "cut").sortWithinPartitions("region", "place", "id")
                .select("id", "group_id", "region", "sketch").mapInArrow(_meet(percent / 100 - MARGIN, every), "a long, b long, agree long").distinct())
        if not every:
            first = Window.partitionBy("doc").orderBy(F.desc("agree"), "a", "b")
            near = (near.select("*", F.explode(F.array("a", "b")).alias("doc")).withColumn("rank", F.row_number().over(first))
                    .where(F.col("rank") <= BEST).select("a", "b").distinct())
        left, right = (contents.select(F.col("id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return stored(near.join(left, "a").join(right, "b")
                      .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"),
                      f"{root}/{name}")

    def components(edges: DataFrame) -> DataFrame:
        ends = edges.select(F.explode(F.array("a", "b")).alias("v"))
        return connected_components(ends, edges).select(F.col("v").alias("id"), F.col("componente").alias("group_id"))

    def joined(groups: DataFrame, between: DataFrame) -> DataFrame:
        """``groups`` after links ``between`` them, of which there are far fewer than between documents."""
        wider = components(between)
        known = (groups.join(wider.select(F.col("id").alias("group_id"), F.col("group_id").alias("wider")), "group_id", "left")
                 .select("id", F.coalesce("wider", "group_id").alias("group_id")))
        return known.unionByName(wider.join(groups.select("id"), "id", "left_anti"))

    def crowd_links(groups: DataFrame) -> DataFrame:
        """Links between different ``groups`` among all documents whose crowded regions hang together."""
        regions = placed.where("crowded").groupBy("id").agg(F.min("region").alias("v"), F.collect_set("region").alias("all"))
        edges = stored(regions.select(F.col("v").alias("a"), F.explode("all").alias("b")).distinct(), f"{root}/regions")
        crowds = connected_components(edges.select(F.col("a").alias("v")), edges).withColumnRenamed("componente", "crowd")
        members = stored(regions.select("id", "v").join(F.broadcast(crowds), "v").join(groups, "id", "left")
                         .join(contents.select("id", F.size("shingles").alias("size")), "id")
                         .select("id", "crowd", F.coalesce("group_id", "id").alias("group_id"), (F.col("size") + 1000).alias("size")),
                         f"{root}/crowds")
        # A group that fills a block has blocks of its own; all others share blocks.
        large = members.groupBy("crowd", "group_id").agg(F.sum("size").alias("total")).where(F.col("total") >= BLOCK)
        owned = (members.join(F.broadcast(large.select("crowd", "group_id", F.lit(True).alias("large"))), ["crowd", "group_id"], "left")
                 .withColumn("owner", F.when(F.col("large"), F.struct("group_id"))).withColumn("share", F.struct("crowd", "owner")))
        parts = owned.groupBy("share").agg(F.greatest(F.lit(PARTS), F.ceil(F.sum("size") / BLOCK)).alias("parts"))
        dealt = stored(owned.join(F.broadcast(parts), "share")
                       .select("id", "group_id", F.struct("share", F.pmod(F.xxhash64("id"), "parts").alias("part")).alias("block")), f"{root}/dealt")
        blocks = dealt.select("block").distinct()
        one, two = (F.col(f"{side}.block") for side in ("one", "two"))
        meetings = (blocks.alias("one").join(blocks.alias("two"), (one.share.crowd == two.share.crowd) & (one <= two)
                                             & (one.share.owner.isNull() | two.share.owner.isNull() | (one.share.owner != two.share.owner)))
                    .select(F.struct(one.alias("one"), two.alias("two")).alias("meeting")))
        sides = (meetings.select("meeting", F.col("meeting.one").alias("block"), F.lit(0).alias("side"))
                 .unionByName(meetings.where("meeting.one != meeting.two").select("meeting", F.col("meeting.two").alias("block"), F.lit(1).alias("side"))))
        return (dealt.join(contents.select("id", "shingles"), "id").join(F.broadcast(sides), "block")
                .select(F.xxhash64("meeting").alias("meeting"), "side", "group_id", "shingles")
                .groupBy("meeting").applyInArrow(_link_blocks(percent), "a long, b long").distinct())

    groups = components(links(spark.createDataFrame([], "id long, group_id long"), False, "links"))
    rest = links(groups, True, "more-links")
    if not rest.isEmpty():
        of = lambda c: groups.select(F.col("id").alias(c), F.col("group_id").alias(f"of_{c}"))
        groups = joined(groups, stored(rest.join(of("a"), "a", "left").join(of("b"), "b", "left")
                                       .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).distinct(), f"{root}/between"))
    if not placed.where("crowded").isEmpty():
        between = stored(crowd_links(groups), f"{root}/crowd-links")
        groups = groups if between.isEmpty() else joined(groups, between)

    found = (classes.join(groups, "id", "left")
             .select("set_a", "set_b", "n_shingles", F.coalesce("group_id", "id").alias("component_id")))
    grouped = signed.where(~alone).join(found, ["set_a", "set_b", "n_shingles"]).select("id", "n_shingles", "component_id")
    single = signed.where(alone).select("id", "n_shingles", F.col("id").alias("component_id"))
    found = stored(grouped.unionByName(single), f"{root}/groups")
    remove_stored(spark, root, keep=("groups",))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 85 % alike."""
    return near_duplicates(table(spark, tables, "documents"))
