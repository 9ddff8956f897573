"""Token ids of a corpus in Huffman-coded binary files.

Texts are sorted by id over range partitions and tokenized there. The counts of all
ids give one canonical prefix code, no code longer than ``LIMIT`` bits, so a decoder
needs only the code lengths and one lookup table. The files are a Parquet dataset with
two tables, readable from any storage Spark reaches:

* ``blocks``: some million ids each, as one bit string. A block can be decoded on its
  own; it carries the position of its first id in the whole corpus, its documents with
  their numbers of ids, and the bit offset of every ``STRIDE``-th id, from which the
  ids are decoded side by side.
* ``codes``: the code length of every id in use.

Null and empty texts hold the end id alone. Rows that repeat a document id are kept,
next to each other. An empty table gives empty files. Other columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import stored, table, work_folder
from geomart.llm.text_arrays import pieces, text_bytes, words

LIMIT = 18
STRIDE = 256
PIECE_BYTES = 1 << 21
KNOWN_PARTS = 1_000_000  # remembered at once; forgotten ones are tokenized again
_SHARED: dict = {}
END_ID = 1
_BLOCK = "before long, docs array<long>, sizes array<int>, ids binary"

# Kinds of bytes for cutting words: ASCII letters, and punctuation that no tokenizer
# rule joins to a letter before it (apostrophes start contractions, <| |> special tokens).
_ASCII_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"))


class PartTokenizer:
    """Ids of whole columns of text; every different part of a text is tokenized once.

    Made for tokenizers that lower-case the text, drop white space, and split letters
    from punctuation before they merge: there a text's ids are those of its parts in
    turn. With ``by_part`` off, each text goes through the tokenizer whole, which suits
    any tokenizer.
    """

    def __init__(self, definition: str, by_part: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer, self.by_part = Tokenizer.from_str(definition), by_part
        self._forget()

    @classmethod
    def shared(cls, definition: str, by_part: bool) -> PartTokenizer:
        """One tokenizer per Python worker: the tasks it runs in turn share the parts already seen."""
        key = (definition, by_part)
        if key not in _SHARED:
            _SHARED.clear()
            _SHARED[key] = cls(definition, by_part)
        return _SHARED[key]

    def _forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, parts: list[bytes]) -> None:
        model, found, other = self.tokenizer.model, [None] * len(parts), []
        for k, part in enumerate(parts):
            if part.isalpha():  # of bytes: ASCII letters only, which the tokenizer's own preparation leaves whole
                found[k] = [t.id for t in model.tokenize(part.decode())]
            else:
                other.append(k)
        encoded = self.tokenizer.encode_batch_fast([parts[k].decode() for k in other], add_special_tokens=False)
        for k, e in zip(other, encoded):
            found[k] = e.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.uint32, int(sizes.sum()))])
        place = np.searchsorted(self.keys, keys)  # both sorted
        self.at = np.insert(self.at, place, np.arange(len(keys)) + len(self.first) - 1)
        self.keys = np.insert(self.keys, place, keys)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in turn, and the number of ids of each text."""
        if not self.by_part:
            found = self.tokenizer.encode_batch_fast([t or "" for t in column.to_pylist()], add_special_tokens=False)
            sizes = np.fromiter((len(e.ids) for e in found), np.int64, len(found))
            return np.fromiter((i for e in found for i in e.ids), np.uint32, int(sizes.sum())), sizes
        raw, at = text_bytes(column)
        cut = np.flatnonzero(_ASCII_LETTER[raw[:-1]] & _PUNCTUATION[raw[1:]]) + 1 if len(raw) else np.zeros(0, np.int64)
        # A space at each cut makes the parts words of their own.
        spaced = np.full(len(raw) + len(cut), 32, np.uint8)
        place = np.ones(len(spaced), bool)
        place[cut + np.arange(len(cut))] = False
        spaced[place] = raw
        ends = (at + np.searchsorted(cut, at, "left")).astype(np.int64)
        w = words(pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(spaced)]))
        if len(self.keys) > KNOWN_PARTS:
            self._forget()
        keys, some, back = np.unique(w.hash, return_index=True, return_inverse=True)
        known = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        if len(self.keys):
            new = self.keys[np.minimum(known, len(self.keys) - 1)] != keys
        if new.any():
            data = w.data.tobytes()
            self._learn(keys[new], [data[a:b] for a, b in zip(w.start[some[new]].tolist(), w.end[some[new]].tolist())])
        part = self.at[np.searchsorted(self.keys, keys)][back]
        begin, size = self.first[part], self.first[part + 1] - self.first[part]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
        return ids, np.diff(total[w.first])


def _tokenize(definition: str, by_part: bool, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before = PartTokenizer.shared(definition, by_part), 0
        for piece in pieces(batches, size=PIECE_BYTES):
            ids, sizes = tokenizer.encode(piece.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            docs = pa.array([piece.column("id").to_pylist()], pa.list_(pa.int64()))
            yield pa.record_batch([pa.array([before]), docs, pa.array([sizes + 1], pa.list_(pa.int32())),
                                   pa.array([ids.astype(np.uint32).tobytes()], pa.binary())], names=["before", "docs", "sizes", "ids"])
            before += len(ids)
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            found = np.bincount(np.frombuffer(ids.as_buffer(), np.uint32))
            total, found = (total, found) if len(total) >= len(found) else (found, total)
            total[:len(found)] += found
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits, by merging packages of the least counts level by level."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} ids don't fit codes of {limit} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.float64)
    merged, levels = np.zeros(0), []
    for _ in range(limit):
        weights = np.concatenate([single, merged])
        sort = np.argsort(weights, kind="stable")
        levels.append(sort < n)
        weights = weights[sort]
        merged = weights[0:len(weights) // 2 * 2:2] + weights[1::2][:len(weights) // 2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(levels):
        taken = int(is_single[:take].sum())  # the singles taken at a level are always the least ones
        lengths[:taken] += 1
        take = 2 * (take - taken)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class PrefixCode:
    """The canonical code of ids with given code lengths: shorter codes first, equal ones by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, lengths = ids[order].astype(np.uint32), lengths[order]
        start = np.concatenate([[0], np.cumsum(1 << (LIMIT - lengths))]).astype(np.int64)
        size = int(ids.max()) + 1 if len(ids) else 0
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[self.ids], self.length[self.ids] = (start[:-1] >> (LIMIT - lengths)).astype(np.uint64), lengths
        self.symbol = np.zeros(1 << LIMIT, np.uint32)  # the id and length that the next LIMIT bits begin with
        self.step = np.ones(1 << LIMIT, np.int64)
        self.symbol[:start[-1]] = np.repeat(self.ids, np.diff(start))
        self.step[:start[-1]] = np.repeat(lengths, np.diff(start))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string of ids, and the bit offset of every ``STRIDE``-th id."""
        length = self.length[ids]
        end = np.cumsum(length)
        at = end - length
        bits = self.code[ids] << (64 - (at & 31) - length).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        out = np.zeros(int(end[-1] >> 5) + 3, np.uint64)
        out[word[first]] = np.add.reduceat(bits >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(bits & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes(), at[::STRIDE]

    def decode(self, data: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a bit string; all strides advance together, one id a step."""
        half = np.frombuffer(data, ">u4").astype(np.uint64)
        pair = (half[:-1] << np.uint64(32)) | half[1:]
        at, out = offsets.astype(np.int64), np.zeros((STRIDE, len(offsets)), np.uint32)
        last = len(pair) - 1
        for k in range(min(STRIDE, count)):
            ahead = (pair[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)) >> np.uint64(64 - LIMIT)
            out[k] = self.symbol[ahead]
            at += self.step[ahead]
        return out.T.ravel()[:count]


def _encode(code: PrefixCode):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                data, offsets = code.encode(np.frombuffer(row.column("ids")[0].as_buffer(), np.uint32))
                yield pa.record_batch([row.column("first"), row.column("docs"), row.column("sizes"), pa.array([offsets], pa.list_(pa.int64())),
                                       pa.array([data], pa.binary())], names=["first", "docs", "sizes", "offsets", "bits"])
    return run


def write_token_files(docs: DataFrame, path: str, definition: str, by_part: bool = True, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize all texts in ascending id order and write them under ``path``.

    ``definition`` is the tokenizer's JSON text; ``end_id`` follows each document.
    """
    spark = docs.sparkSession
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    ids = stored(ordered.mapInArrow(_tokenize(definition, by_part, end_id), _BLOCK)
                 .withColumn("part", F.spark_partition_id()), f"{work_folder(spark)}/ids")
    counts = ids.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    used = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    (spark.createDataFrame(list(zip(used.tolist(), lengths.tolist())), "id long, length long").coalesce(1)
     .write.parquet(f"{path}/codes"))
    total = F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))
    parts = ids.groupBy("part").agg(total.alias("n")).orderBy("part").collect()  # one row per partition
    begin = np.cumsum([0] + [p["n"] for p in parts]).tolist()
    starts = spark.createDataFrame([(p["part"], b) for p, b in zip(parts, begin)], "part int, begin long")
    (ids.join(starts, "part").withColumn("first", F.col("begin") + F.col("before")).select("first", "docs", "sizes", "ids")
     .mapInArrow(_encode(PrefixCode(used, lengths)), "first long, docs array<long>, sizes array<int>, offsets array<long>, bits binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, per_document, schema: str) -> DataFrame:
    """Decode the files under ``path``: ``per_document(doc_id, start, ids)`` gives each document's row of ``schema``."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    code = PrefixCode(codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                first, docs, sizes, offsets, bits = (batch.column(c)[k] for c in ("first", "docs", "sizes", "offsets", "bits"))
                ends = np.cumsum(sizes.values.to_numpy(), dtype=np.int64)
                ids = code.decode(bits.as_py(), offsets.values.to_numpy(), int(ends[-1]))
                rows = [per_document(doc, first.as_py() + end - size, ids[end - size:end])
                        for doc, end, size in zip(docs.as_py(), ends.tolist(), sizes.as_py())]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], kinds)

    names = spark.createDataFrame([], schema).columns
    kinds = spark.createDataFrame([], schema).toArrow().schema
    return spark.read.parquet(f"{path}/blocks").mapInArrow(run, schema)


def _digest(doc, start: int, ids: np.ndarray) -> tuple:
    return doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())


def document_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back, and return each document's place and checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = f"{work_folder(spark)}/tokens"
    write_token_files(table(spark, tables, "documents"), path, definition)
    return read_token_files(spark, path, _digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
