"""Phrases whose words stand together far more often than chance, from a weighted de Bruijn graph.

Nodes of the graph are word sequences, edges the longest sequences counted
(``longest`` words), each from its first words to its last ones. Every occurrence of a
word sends one edge through the graph: the words from it on, or fewer where its piece
of text ends. Only these edges are counted in the texts. A shorter sequence's count is
the flow through its node: the edges that leave it, and those that end there.

A path without branches carries one flow from end to end. Its shorter stretches always
go on the same way, so only the whole path is a phrase of its own.

No phrase can be more frequent than its rarest word, pair of neighbours or triple. A
first pass counts the words, a second one the pairs of frequent words, a third one the
triples of frequent pairs. The frequent ones of each are marked in a bitmap of fixed size
(``MARKS`` bits), and edges end before they would hold one without a mark: few different
edges are left. What shares a mark only costs time, so the counts are exact at any size;
words, pairs and triples count by a 32-bit hash there, phrases by their text. Most pairs
are rare, and there are nearly as many as words in the texts: their counts travel packed,
in two to three bytes each.

A-Z are lower-cased. Pieces end at ``. , ; : ! ?``, line ends, form feeds and the ends
of the text; words at spaces and tabs. Null and empty texts hold no words, a null
language counts as ``und``. Repeated rows count each time, other columns are ignored,
and an empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.common import stored, table, work_folder
from geomart.llm.text_arrays import Tally, mix, pieces, range_hashes, summed, text_bytes

MARKS = 1 << 27
PIECE_BYTES = 1 << 20
HASH = np.uint64((1 << 32) - 1)
RANGE_BITS = np.uint64(20)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), list(b" \t"))
_STOP = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))


@dataclass
class PieceWords:
    """Words of a column: their row, their piece, their bytes with one space after each, and a hash with the language."""

    row: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lang: np.ndarray
    key: np.ndarray

    def links(self, marked: np.ndarray) -> np.ndarray:
        """Where a word (or the pair that begins there) and the next one are marked and stand in one piece."""
        return marked[:-1] & marked[1:] & (self.piece[1:len(marked)] == self.piece[:len(marked)][:-1])


def piece_words(texts: pa.Array, langs: pa.Array) -> PieceWords:
    raw, at = text_bytes(texts)
    data = np.append(_LOWER[raw], np.uint8(32))
    stop = _STOP[data]
    inside = np.concatenate([[False], ~(_BLANK[data] | stop)])
    cut = np.zeros(len(data) + 1, bool)  # a word never runs on into the next row
    cut[at] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:-1])) + 1
    row = np.searchsorted(at, begin, "right") - 1
    size = end - begin + 1
    start = np.cumsum(size) - size
    text = data[np.arange(int(size.sum())) + np.repeat(begin - start, size)]
    text[start + size - 1] = 32
    lang_data, lang_at = text_bytes(langs)
    # Mixed once more: the word "es" in the language "en" must not meet "en" in "es".
    lang = mix(range_hashes(lang_data, lang_at[:-1], lang_at[1:]) + np.uint64(1))[row]
    end = start + size - 1
    # Stops and rows both only grow along the text, so their sum changes where either does.
    return PieceWords(row, np.cumsum(stop)[begin] + row, text, start, end, lang, mix(range_hashes(text, start, end) + lang))


def _has_mark(marks, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(MARKS - 1)
    return (np.frombuffer(marks.value, np.uint8)[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def packed(keys: np.ndarray, counts: np.ndarray, least: int) -> pa.RecordBatch:
    """Counts of sorted 32-bit keys, one row for each range of keys.

    Counts stop at ``least``, which is all that tells whether their sum reaches it. The
    bytes of a range lie by their place in the number, so that compression removes all
    but the lowest two of a key.
    """
    both = (np.minimum(counts, least).astype(np.uint64) << np.uint64(32)) | keys
    part = (keys >> RANGE_BITS).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    rows = [x.view(np.uint8).reshape(-1, 8).T.tobytes() for x in np.split(both, first[1:])] if len(first) else []
    return pa.record_batch([pa.array(part[first]), pa.array(rows, pa.binary())], names=["part", "counts"])


def frequent_keys(rows: pa.ChunkedArray, least: int) -> np.ndarray:
    """The keys whose counts in the packed ``rows`` add up to ``least`` or more."""
    both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T.ravel() for x in rows]).view(np.uint64)
    keys, n = summed(both & HASH, both >> np.uint64(32))
    return keys[n >= least]


def _stretches(words: PieceWords, marks: list) -> tuple[list[np.ndarray], np.ndarray]:
    """Where the marked words, pairs and so on begin, one array for each of ``marks``; hashes of what is made of the last ones."""
    found, possible, hashes = [], np.ones(len(words.key), bool), words.key
    for size, mark in enumerate(marks, 1):
        found.append(possible & _has_mark(mark, hashes))
        possible = words.links(found[-1])
        hashes = mix(hashes[:-1] + mix(words.key[size:] + np.uint64(1)))
    return found, hashes[possible]


def _count(least: int, marks: list):
    """Packed counts of all words; with their marks given, of all pairs of marked words; with those too, of triples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for part in pieces(batches, size=PIECE_BYTES):
            words = piece_words(part.column("text"), part.column("lang"))
            tally.add(_stretches(words, marks)[1] & HASH)
            if tally.full:
                yield packed(*tally.flush(), least)
        yield packed(*tally.flush(), least)
    return run


def edges(words: PieceWords, marked: np.ndarray, linked: np.ndarray, longest: int,
          onward: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the place in ``text`` where its edge ends, and the number of words on it; none from an unmarked word.

    ``onward`` tells where three words may stand on one edge: by default, wherever they are linked.
    """
    here = np.arange(len(words.row))
    onward = linked[:-1] & linked[1:] if onward is None else onward
    halts = np.flatnonzero(~np.append(onward, [False, False]))
    more = np.where(np.append(linked, False), halts[np.searchsorted(halts, here)] - here + 1, 0)
    count = np.where(marked, np.minimum(longest, more + 1), 0)
    return np.where(marked, words.end[here + np.maximum(count, 1) - 1], words.start), count


def _count_edges(marks: list, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, size=PIECE_BYTES):
            words = piece_words(part.column("text"), part.column("lang"))
            if not len(words.row):
                continue
            marked, linked, *onward = _stretches(words, marks)[0]
            end, count = edges(words, marked, linked, longest, *onward)
            _, some, n = np.unique(mix(range_hashes(words.text, words.start, end) + words.lang), return_index=True, return_counts=True)
            begin, size = words.start[some], end[some] - words.start[some]
            at = np.concatenate([[0], np.cumsum(size)])
            text = words.text[np.arange(at[-1]) + np.repeat(begin - at[:-1], size)]
            phrase = pa.Array.from_buffers(pa.string(), len(some), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(text)])
            yield pa.record_batch([part.column("lang").take(pa.array(words.row[some])), phrase,
                                   pa.array(count[some].astype(np.int32)), pa.array(n)], names=["lang", "phrase", "words", "n"])
    return run


def _marks(frequent: DataFrame) -> bytes:
    """The bitmap of the frequent keys; at most ``MARKS`` bits reach the driver, whatever their number."""
    place = F.col("key").bitwiseAND(F.lit(MARKS - 1)) + 1  # Spark's bitmap positions count from one
    found = (frequent.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    out = bytearray(MARKS // 8)
    for r in found.toLocalIterator():
        low = (r["bucket"] - 1) * len(r["bits"])
        out[low:low + len(r["bits"])] = r["bits"]
    return bytes(out)


def _first(count: Column) -> Column:
    """The first ``count`` words of the phrase, the last ones if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text",
                  lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases with at least ``least`` occurrences; (lang, total) words of each language."""
    spark, root = docs.sparkSession, work_folder(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))

    marks = []
    for _ in range(3):
        frequent = (texts.mapInArrow(_count(least, marks), "part int, counts binary").groupBy("part")
                    .applyInArrow(lambda t: pa.table({"key": frequent_keys(t.column("counts"), least).view(np.int64)}), "key long"))
        marks.append(spark.sparkContext.broadcast(_marks(frequent)))
    graph = stored(texts.mapInArrow(_count_edges(marks, longest), "lang string, phrase string, words int, n long")
                   .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")), f"{root}/edges")
    nodes, found = None, []
    for size in range(longest, 0, -1):
        flow = graph.where(F.col("words") == size).select("lang", "phrase", "n")  # edges that end here
        if nodes is not None:
            leaving = nodes.select("lang", _first(F.lit(size)).alias("phrase"), "n")
            flow = flow.unionByName(leaving).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            flow = stored(flow, f"{root}/nodes_{size}")
        nodes = flow
        found.append(nodes.where(F.col("n") >= least).withColumn("words", F.lit(size)))
    frequent = found[0]
    for more in found[1:]:
        frequent = frequent.unionByName(more)
    return stored(frequent, f"{root}/phrases"), graph.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they stand than their parts would by chance.

    Columns: lang, rank, phrase, its count ``a``, the counts ``l`` and ``r`` of the parts at its
    weakest cut, the language's words ``n``, and ``score``: 1000 * a * n / (l * r), rounded down.
    """
    phrases, totals = phrase_counts(docs, least, longest, text_col, lang_col)
    several = phrases.where("words > 1")
    ends = F.array(_first(F.col("words") - 1), _first(1 - F.col("words")))
    within = (several.select("lang", F.explode(ends).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    whole = (several.join(within, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (F.col("longer") < F.col("n")))
             .select("lang", "phrase", "words", F.col("n").alias("a")))
    cuts = (whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", _first(F.col("cut")))
            .withColumn("right", _first(F.col("cut") - F.col("words"))))
    parts = phrases.select("lang", "phrase", "n")
    scored = (cuts.join(parts.withColumnsRenamed({"phrase": "left", "n": "l"}), ["lang", "left"])
              .join(parts.withColumnsRenamed({"phrase": "right", "n": "r"}), ["lang", "right"])
              .join(totals.withColumnRenamed("total", "n"), "lang")
              # Decimals of 38 digits: the products may pass 64 bits.
              .withColumn("score", F.expr("(cast(a as decimal(20,0)) * cast(n as decimal(20,0)) * 1000) div "
                                          "(cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return collocations(table(spark, tables, "documents"))
