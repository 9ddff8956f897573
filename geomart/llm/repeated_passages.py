"""Passages that repeat anywhere in a corpus, found by induced suffix sorting.

Every byte covered by a string of ``LENGTH`` bytes that also starts at another place,
in the same text or another, is a repeat. All is judged on the input as it came.

1. **Anchors.** In every string of ``LENGTH`` bytes the part of half that length with the least
   hash is its anchor. Equal strings have equal anchors at the same place, so only
   suffixes around the same anchor can share ``LENGTH`` bytes. That shards the suffixes
   of the corpus by content, about one anchor per hundred bytes.
2. **Equal surroundings** (200 bytes before the anchor, 400 from it on) are counted and
   kept once, however many copies there are.
3. **Induced sorting.** Spark's external sort, which spills to disk, orders the
   different surroundings of an anchor by their suffix from the anchor on. The order of
   the suffixes that start one byte earlier follows from that by a stable sort on that
   byte, and so on to the left. Common-prefix lengths are carried along: neighbours in
   the new order share one byte more than the least value between their old places.
   Where neighbours share ``LENGTH`` bytes, both repeat.

An anchor with more than ``CROWD`` different surroundings is not sorted by one task:
its strings are counted by their hashes across the cluster.

Passages can also be measured in words. Each word then stands as eight bytes, its hash, and
the same search finds the strings of that many words, whatever white space parts them. A
run of over ``LONG_WORD`` bytes without white space, as in scripts that have none, keeps its
bytes, so that eight of them count as a word.

Texts are UTF-8 bytes. Null and empty texts, and texts shorter than ``LENGTH``, have no
repeats. Rows that repeat a document are copies like any other. An empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import remove_stored, stored, table, work_folder
from geomart.llm.text_arrays import Words, mix, pieces, range_hashes, text_bytes, words

LENGTH = 400
CROWD = 20_000
WORD, LONG_WORD = 8, 40
_PLACE_BITS = np.uint64(31)


def _code_places(w: Words) -> np.ndarray:
    """Where each word starts in the code of a piece's words, and where the code ends."""
    size = w.end - w.start
    return np.concatenate([[0], np.cumsum(np.where(size > LONG_WORD, size, WORD))])


def word_codes(column: pa.Array) -> pa.Array:
    """Texts as the hashes of their words; long words keep their bytes."""
    out = [pa.array([], pa.binary())]
    for piece in pieces([pa.record_batch([column], names=["text"])]):
        w = words(piece.column("text"), lower=False)
        at = _code_places(w)
        code = np.empty(at[-1], np.uint8)
        long = w.end - w.start > LONG_WORD
        code[at[:-1][~long, None] + np.arange(WORD)] = w.hash[~long].view(np.uint8).reshape(-1, WORD)
        for k in np.flatnonzero(long):
            code[at[k]:at[k + 1]] = w.data[w.start[k]:w.end[k]]
        out.append(pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer(at[w.first].astype(np.int32)), pa.py_buffer(code)]))
    return pa.concat_arrays(out)


def _in_text(text: str, runs: list[dict]) -> list[dict]:
    """Runs of a text's code as runs of its bytes: whole words, or parts of long ones."""
    w = words(pa.array([text]), lower=False)
    at, found = _code_places(w), []
    for run in runs:
        first, last = int(np.searchsorted(at, run["low"])), int(np.searchsorted(at, min(run["high"], at[-1]), "right")) - 1
        low = w.start[first] if first < len(w.start) else len(w.data)
        high = w.end[last - 1] if last else 0
        if at[first] > run["low"] and w.end[first - 1] - w.start[first - 1] > LONG_WORD:
            low = w.start[first - 1] + run["low"] - at[first - 1]
        if at[last] < run["high"] and last < len(w.start) and w.end[last] - w.start[last] > LONG_WORD:
            high = w.start[last] + run["high"] - at[last]
        if low < high:
            found.append({"low": int(low), "high": int(high)})
    return found


def anchors(data: np.ndarray, at: np.ndarray, size: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place in the piece, hash) of the anchors of all strings of ``size`` bytes inside rows."""
    none, part = np.zeros(0, np.int64), size // 2
    shifts = size - part
    if len(data) < size:
        return none, none, none.view(np.uint64)
    start = np.arange(len(data) - part + 1)
    hashes = range_hashes(data, start, start + part)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = (hashes & ~low) | start.astype(np.uint64)
    width = 1
    while 2 * width <= shifts + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = shifts + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    inside = np.concatenate([np.arange(a, max(a, b - size + 1)) for a, b in zip(at[:-1], at[1:])] or [none])
    place = (least[inside] & low).astype(np.int64)
    place = place[np.concatenate([[True], place[1:] != place[:-1]])] if len(place) else place
    return np.searchsorted(at, place, "right") - 1, place, hashes[place]


def _lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, at = text_bytes(piece.column("text"))
            row, place, hashes = anchors(data, at, length)
            begin, end = np.maximum(place - (length - length // 2), at[row]), np.minimum(place + length, at[row + 1])
            around = range_hashes(data, begin, end) if len(place) else hashes
            around = mix(around + (place - begin).astype(np.uint64))
            # A text that repeats itself has the same surroundings many times over: one entry holds their places.
            sort = np.lexsort((place, around, hashes, row))
            row, place, hashes, around = row[sort], place[sort], hashes[sort], around[sort]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]) | (around[1:] != around[:-1])
            first = np.flatnonzero(new)
            counts = np.bincount(row[first], minlength=piece.num_rows)
            places = _lists((place - at[row]).astype(np.int64), np.diff(np.append(first, len(row))))
            yield pa.record_batch([piece.column("key_a"), piece.column("key_b"), _lists(places, counts),
                                   _lists(hashes[first].view(np.int64), counts), _lists(around[first].view(np.int64), counts)],
                                  names=["key_a", "key_b", "places", "anchor", "around"])
    return run


def shared_starts(group: np.ndarray, before: np.ndarray, size: np.ndarray, after: np.ndarray, length: np.ndarray,
                  wanted: int = LENGTH) -> np.ndarray:
    """Which strings around anchors repeat: a flag per row and number of bytes the string starts before its anchor.

    Rows are sorted by ``group`` and ``after`` (the bytes from the anchor on, ``length``
    of them); ``before`` holds the ``size`` bytes before the anchor, nearest first.
    """
    part = wanted // 2
    shifts = wanted - part
    found = np.zeros((len(group), shifts + 1), bool)
    same = (after[1:] == after[:-1]) & (np.arange(after.shape[1]) < np.minimum(length[1:], length[:-1])[:, None])
    common = np.where(same.all(axis=1), after.shape[1], same.argmin(axis=1))
    common = np.concatenate([[0], np.where(group[1:] == group[:-1], common, 0)])
    order = np.arange(len(group))
    for shift in range(shifts + 1):
        if shift:
            letter = group[order] * 256 + before[order, shift - 1]
            sort = np.argsort(letter, kind="stable")
            alike = letter[sort[1:]] == letter[sort[:-1]]
            low, high = sort[:-1][alike] + 1, sort[1:][alike] + 1
            new = np.zeros(len(order), np.int64)
            if len(low):
                between = np.minimum.reduceat(np.append(common, 0), np.stack([low, high], axis=1).ravel())[::2]
                new[1:][alike] = between + 1
            order, common = order[sort], new
        full = common >= wanted
        found[order[full], shift] = True
        found[order[np.flatnonzero(full) - 1], shift] = True
        # Each further step adds one byte at most: drop what can't reach the length any more.
        best = np.maximum(common, np.append(common[1:], 0))
        keep = np.flatnonzero((best >= part + shift) & (size[order] > shift))
        if not len(keep):
            break
        common = np.minimum.reduceat(common[:keep[-1] + 1], np.concatenate([[0], keep[:-1] + 1]))
        order = order[keep]
    return found


def _matrix(column: pa.Array, width: int, from_end: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as rows of a matrix, padded with zeros; ``from_end`` reads them backwards."""
    data, at = text_bytes(column)
    size, step = np.diff(at), np.arange(width)
    place = at[1:, None] - 1 - step if from_end else at[:-1, None] + step
    padded = data[np.clip(place, 0, max(0, len(data) - 1))] if len(data) else np.zeros((len(size), width), np.uint8)
    return np.where(step < size[:, None], padded, 0).astype(np.uint8), size


def _induce(length: int):
    shifts = length - length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solve(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            names = rows["anchor"].to_numpy()
            group = np.cumsum(np.concatenate([[0], names[1:] != names[:-1]]))
            found = shared_starts(group, *_matrix(rows["before"], shifts, True), *_matrix(rows["after"], length), length)
            row = np.flatnonzero(found.any(axis=1))
            # All strings around an anchor hold it, so together they cover one run of bytes.
            first, last = found[row].argmax(axis=1), shifts - found[row, ::-1].argmax(axis=1)
            take = pa.array(row)
            return pa.record_batch([rows["anchor"].take(take).combine_chunks(), rows["around"].take(take).combine_chunks(),
                                    pa.array(-last), pa.array(length - first)], names=["anchor", "around", "low", "high"])

        for batch in batches:
            for start in range(0, batch.num_rows, CROWD // 2):
                held.append(batch.slice(start, CROWD // 2))
                if sum(b.num_rows for b in held) < CROWD // 2:
                    continue
                rows = pa.Table.from_batches(held)
                names = rows["anchor"].to_numpy()
                whole = int(np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))[-1])  # the last group may go on
                if whole:
                    yield solve(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield solve(pa.Table.from_batches(held))
    return run


def _hash_strings(length: int):
    """All strings of crowded anchors by hash, with how far before the anchor they start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                data, at = text_bytes(part.column("bytes"))
                count = np.maximum(np.diff(at) - length + 1, 0)
                row = np.repeat(np.arange(part.num_rows), count)
                step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = at[row] + step
                name = range_hashes(data, start, start + length) if len(row) else np.zeros(0, np.uint64)
                ahead = part.column("ahead").to_numpy()[row] - step
                yield pa.record_batch([part.column("anchor").take(pa.array(row)), part.column("around").take(pa.array(row)),
                                       pa.array(name.view(np.int64)), pa.array(ahead)], names=["anchor", "around", "name", "ahead"])
    return run


def _cut(in_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, texts = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, end, kept = (text.as_py() or "").encode(), 0, []
                count, found = 0, runs.as_py() or []
                if found and in_words:
                    found = _in_text(text.as_py(), found)
                for run in sorted(found, key=lambda r: r["low"]):
                    if run["low"] > end or not count:
                        kept.append(data[end:run["low"]])
                        count += 1
                    end = max(end, run["high"])
                kept = b"".join(kept) + data[end:]
                removed.append(len(data) - len(kept))
                spans.append(count)
                texts.append(kept)
            yield pa.record_batch([batch.column("row"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(texts, pa.binary()),
                                   pa.array([t.decode("utf-8", "ignore") for t in texts], pa.string())],
                                  names=["row", "n_removed", "n_spans", "kept", "rest"])
    return run


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, in_words: bool = False) -> DataFrame:
    """Per row: ``row`` (a struct of its other columns), n_removed and n_spans (removed bytes and runs), the
    remaining bytes as ``kept``, and as text without the characters that a cut has split as ``rest``.

    A passage counts from ``length`` bytes on, or ``length`` words with ``in_words``."""
    least, length = (2 * length - 1, WORD * length) if in_words else (length, length)
    shifts = length - length // 2
    code = F.arrow_udf(word_codes, "binary")("text") if in_words else F.encode("text", "UTF-8")
    root = work_folder(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    texts = docs.select(others.alias("row"), text.alias("text"), F.xxhash64(id_col, text).alias("key_a"),
                        F.xxhash64(text, F.lit(1), id_col).alias("key_b"))
    keys = ["key_a", "key_b"]

    found = stored(texts.where(F.octet_length("text") >= least).select(*keys, code.alias("text"))
                   .mapInArrow(_find_anchors(length), "key_a long, key_b long, places array<array<long>>, anchor array<long>, around array<long>"),
                   f"{root}/anchors")
    places = found.select(*keys, F.explode(F.arrays_zip("places", "anchor", "around")).alias("a")).select(*keys, "a.*")
    again = places.groupBy("anchor").agg(F.sum(F.size("places")).alias("n")).where("n > 1").select("anchor")
    places = stored(places.join(again, "anchor"), f"{root}/places")
    remove_stored(docs.sparkSession, root, keep=("places",))
    kinds = stored(places.groupBy("anchor", "around")
                   .agg(F.sum(F.size("places")).alias("n"), F.min(F.struct(*keys, F.col("places")[0].alias("place"))).alias("one")),
                   f"{root}/surroundings")

    # One example of each kind of surroundings, for anchors that have several kinds.
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    begin = F.greatest(F.col("place") - shifts, F.lit(0))
    part = lambda start, end: F.substring("code", (start + 1).cast("int"), (end - start).cast("int"))
    examples = stored(kinds.join(several, "anchor").select("anchor", "around", "kinds", "one.*")
                      .join(texts.select(*keys, code.alias("code")), keys)
                      .select("anchor", "around", "kinds", part(begin, F.col("place")).alias("before"),
                              part(F.col("place"), F.col("place") + length).alias("after")), f"{root}/examples")
    shared = (examples.where(F.col("kinds") <= CROWD).select("anchor", "around", "before", "after")
              .dropDuplicates(["anchor", "around"]).repartition("anchor").sortWithinPartitions("anchor", "after")
              .mapInArrow(_induce(length), "anchor long, around long, low long, high long"))
    strings = (examples.where(F.col("kinds") > CROWD).dropDuplicates(["anchor", "around"])
               .select("anchor", "around", F.concat("before", "after").alias("bytes"), F.length("before").cast("long").alias("ahead"))
               .mapInArrow(_hash_strings(length), "anchor long, around long, name long, ahead long"))
    twice = strings.groupBy("anchor", "name", "ahead").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "name", "ahead")
    crowded = (strings.join(twice, ["anchor", "name", "ahead"]).groupBy("anchor", "around")
               .agg((-F.max("ahead")).alias("low"), (length - F.min("ahead")).alias("high")))
    whole = kinds.where("n > 1").select("anchor", "around", F.lit(-shifts).cast("long").alias("low"), F.lit(length).cast("long").alias("high"))
    repeats = (whole.unionByName(shared).unionByName(crowded).groupBy("anchor", "around")
               .agg(F.min("low").alias("low"), F.max("high").alias("high")))

    span = lambda place: F.struct(F.greatest(place + F.col("low"), F.lit(0)).alias("low"), (place + F.col("high")).alias("high"))
    runs = stored(places.join(repeats, ["anchor", "around"]).select(*keys, F.transform("places", span).alias("runs"))
                  .groupBy(*keys).agg(F.flatten(F.collect_set("runs")).alias("runs")), f"{root}/runs")
    remove_stored(docs.sparkSession, root, keep=("runs",))
    cut = texts.join(runs, keys, "left").select("row", "text", "runs")
    return cut.mapInArrow(_cut(in_words), f"row {cut.schema['row'].dataType.simpleString()}, n_removed long, n_spans long, kept binary, rest string")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, in_words: bool = False) -> DataFrame:
    """``docs`` with every repeated passage cut from its texts; null texts become empty, other columns stay."""
    cut = cut_repeats(docs, id_col, text_col, length, in_words)
    return cut.select(*[F.col("rest").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of what is left."""
    return (cut_repeats(table(spark, tables, "documents"))
            .select("row.doc_id", (F.col("n_removed") + F.length("kept")).alias("n_bytes"), "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))
