"""Benchmark items inside documents: SimHash fingerprints of item-sized windows.

Items and documents are compared by their five-word shingles. Where a document has a
shingle of some item, the windows of that item's size that line up with it are
fingerprinted; a window without any of an item's shingles can't resemble it. The
64-bit fingerprints are looked up in a multi-index: two fingerprints at most
``RADIUS`` bits apart differ by at most ``RADIUS // 4`` bits in one of their four
16-bit blocks, so four table look-ups find every item within the radius. What they
find is confirmed by the exact weighted similarity of the two bags of shingles: the
sum of the smaller over the sum of the larger counts.

Documents stream past the items, which are sent to the tasks in blocks of
``BLOCK_ITEMS`` (one pass over the documents per block), so neither a large benchmark
nor a passage that a third of all documents hold gathers anywhere.

Items of fewer than five words match where their words stand in a row, unchanged but for
the case of A-Z. Empty and null items match nothing; neither do null and empty texts. Repeated items each match; rows that repeat a document's id are searched
separately. Items are identified by their own id column, documents by theirs; other
columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import table
from geomart.llm.text_arrays import Words, ngrams, pieces, words

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 19
BLOCK_ITEMS = 1_000
MATCHES = "id {}, item_id {}, start_word long, n_words long, similarity double"


def simhash(bags: list[np.ndarray]) -> np.ndarray:
    """One 64-bit fingerprint per bag of hashes: each bit is the majority among the bag's hashes."""
    sizes = np.array([len(b) for b in bags])
    bits = np.unpackbits(np.concatenate(bags).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    votes = np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0)
    return np.packbits(2 * votes > sizes[:, None], axis=1).view(np.uint64).ravel()


class HammingIndex:
    """All fingerprints within ``RADIUS`` bits of a given one, through tables of their 16-bit blocks."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        values = np.arange(1 << 16, dtype=np.uint16)
        blocks = prints.view(np.uint16).reshape(-1, 4)
        self.near = [np.packbits(np.bitwise_count(values[:, None] ^ blocks[:, k]) <= RADIUS // 4, axis=1) for k in range(4)]

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``prints``, item) of all pairs within the radius."""
        blocks = prints.view(np.uint16).reshape(-1, 4)
        maybe = reduce(np.bitwise_or, (self.near[k][blocks[:, k]] for k in range(4)))
        row, item = np.nonzero(np.unpackbits(maybe, axis=1)[:, :len(self.prints)])
        close = np.bitwise_count(prints[row] ^ self.prints[item]) <= RADIUS
        return row[close], item[close]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of hashes."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    shared = (a & b).total()
    return shared / max(1, a.total() + b.total() - shared)


@dataclass
class Items:
    """Benchmark items as bags of shingles, with an index from shingles to their places in items."""

    ids: list
    bags: list[np.ndarray]

    def __post_init__(self):
        hashes = np.concatenate(self.bags)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(self.bags)), [len(b) for b in self.bags])[order]
        self.offset = np.concatenate([np.arange(len(b)) for b in self.bags])[order]
        self.sizes = np.array([len(b) for b in self.bags])

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Items | None:
        rows, hashes = ngrams(words(texts), SHINGLE, short=False)
        kept = np.unique(rows)
        return cls([ids[r] for r in kept], [hashes[rows == r] for r in kept]) if len(kept) else None

    def windows(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Shingles of a piece's words, and (row, first shingle, end) of the windows in line with some item."""
        rows, hashes = ngrams(w, SHINGLE, short=False)
        seen = np.zeros(1 << 20, bool)
        seen[self.hashes >> np.uint64(44)] = True
        hit = np.flatnonzero(seen[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.hashes, hashes[hit], side) for side in ("left", "right"))
        count = high - low
        hit = np.repeat(hit, count)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        first, end = np.searchsorted(rows, rows[hit], "left"), np.searchsorted(rows, rows[hit], "right")
        start = hit - self.offset[entry]
        stop = np.minimum(start + self.sizes[self.item[entry]], end)
        found = np.unique(np.stack([rows[hit], np.maximum(start, first), stop], axis=1), axis=0)
        return hashes, *found.T


class ShortItems:
    """Items of fewer words than a shingle: each is one sequence, found only word for word."""

    def __init__(self, ids: list, texts: pa.Array):
        w = words(texts)
        self.sizes: dict[int, dict[int, list]] = {}
        for n in range(1, SHINGLE):
            rows, hashes = ngrams(w, n, short=False)
            for row, h in zip(rows.tolist(), hashes.tolist()):
                if w.counts[row] == n:
                    self.sizes.setdefault(n, {}).setdefault(h, []).append(ids[row])

    def find(self, w: Words) -> Iterator[tuple]:
        """(row, item, first word, words) of each text's first place of each item."""
        for n, items in self.sizes.items():
            rows, hashes = ngrams(w, n, short=False)
            hit = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))))
            _, first = np.unique(np.stack([rows[hit].astype(np.uint64), hashes[hit]], axis=1), axis=0, return_index=True)
            for at in hit[first].tolist():
                for item in items[int(hashes[at])]:
                    yield int(rows[at]), item, at - int(np.searchsorted(rows, rows[at])), n


def _search(items: Items | None, short: ShortItems):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HammingIndex(simhash(items.bags)) if items else None
        for piece in pieces(batches):
            w = words(piece.column("text"))
            exact = list(short.find(w))
            if exact:
                at, item, start, size = zip(*exact)
                yield pa.record_batch([piece.column("id").take(pa.array(at)), pa.array(item), pa.array(start, pa.int64()),
                                       pa.array(size, pa.int64()), pa.array([1.0] * len(at))],
                                      names=["id", "item_id", "start_word", "n_words", "similarity"])
            if not items:
                continue
            hashes, row, start, stop = items.windows(w)
            if not len(row):
                continue
            bags = [hashes[a:b] for a, b in zip(start, stop)]
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for window, item in zip(*index.find(simhash(bags))):
                alike = weighted_similarity(bags[window], items.bags[item])
                key = (int(row[window]), int(item))
                if alike >= SIMILARITY and alike > best.get(key, (0.0,))[0]:
                    best[key] = (alike, int(start[window]), len(bags[window]) + SHINGLE - 1)
            if not best:
                continue
            at = [r for r, _ in best]
            # Shingles count from the row's first one, as words do.
            rows = ngrams(w, SHINGLE, short=False)[0]
            begin = [s - int(np.searchsorted(rows, r)) for r, (_, s, _) in zip(at, best.values())]
            yield pa.record_batch([piece.column("id").take(pa.array(at)), pa.array([items.ids[i] for _, i in best]),
                                   pa.array(begin, pa.int64()), pa.array([n for _, _, n in best.values()], pa.int64()),
                                   pa.array([a for a, _, _ in best.values()])],
                                  names=["id", "item_id", "start_word", "n_words", "similarity"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ids, place in words and similarity of the best window."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = MATCHES.format(dict(docs.dtypes)[id_col], dict(benchmark.dtypes)[item_col])
    found = docs.sparkSession.createDataFrame([], schema)
    wanted = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    rows, block = wanted.toLocalIterator(), []
    for row in rows:
        block.append(row)
        if len(block) == BLOCK_ITEMS:
            found, block = found.unionByName(_block_matches(texts, block, schema)), []
    return found.unionByName(_block_matches(texts, block, schema)).withColumnRenamed("id", id_col)


def _block_matches(texts: DataFrame, block: list, schema: str) -> DataFrame:
    if not block:
        return texts.sparkSession.createDataFrame([], schema)
    ids, wanted = [r["item"] for r in block], pa.array([r["text"] for r in block], pa.string())
    return texts.mapInArrow(_search(Items.of(ids, wanted), ShortItems(ids, wanted)), schema)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents hold, whole or nearly so."""
    return benchmark_matches(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
