"""SentencePiece ids of whole texts, and back, by backtracking instead of merging.

The models served here merge neighbouring pieces by score, best first. The outcome is
the only way to cut a text so that any two neighbouring pieces, merged again on their
own, come out as the same two pieces. So a text is cut from left to right: take the
longest piece that starts here (an Aho-Corasick automaton finds them all in one pass)
and fits its predecessor, else the next shorter one; where none fits, mark the place as
failed and take back the piece before. Each place fails at most once, which keeps the
work in proportion to the text.

No merge crosses a pair of neighbouring bytes that no piece holds. Texts are cut there
first, and each different part is encoded once per Python worker. Characters the model
doesn't know become byte pieces.

Null and empty texts hold the end id alone. Rows that repeat an id are kept, an empty
table gives none, and other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import table
from geomart.llm.text_arrays import pieces, range_hashes, text_bytes

PIECE_BYTES = 1 << 19
KNOWN = 300_000  # parts, and pairs of pieces, remembered at once; forgotten ones are worked out again
SPACE = "▁"  # stands for a space inside pieces
_SHARED: dict = {}


class PieceModel:
    """A SentencePiece merge model: whole columns of text to ids."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.text = [None if i in special else self.library.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        self.id = {p: i for i, p in enumerate(self.text) if p is not None}
        self.score = {p: self.library.get_score(i) for p, i in self.id.items()}
        self.byte = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = self.library.eos_id()
        self.automaton = ahocorasick.Automaton()
        for p, i in self.id.items():
            self.automaton.add_word(p, i)
        self.automaton.make_automaton()
        self.shorter = [self._shorter(p) for p in self.text]
        self.joins = np.zeros((256, 256), bool)  # bytes that stand side by side inside some piece
        for p in self.id:
            data = np.frombuffer(p.encode(), np.uint8)
            self.joins[data[:-1], data[1:]] = True
        self.joins[:, 0x80:0xC0] = True  # never cut inside a character
        self.fits: dict = {}
        self.parts: dict = {}

    @classmethod
    def shared(cls, model: bytes) -> PieceModel:
        """One model per Python worker: the tasks it runs in turn share the parts already seen."""
        if model not in _SHARED:
            _SHARED.clear()
            _SHARED[model] = cls(model)
        return _SHARED[model]

    def _shorter(self, piece: str | None) -> int:
        """The longest piece that ``piece`` begins with, itself left out; -1 if there is none."""
        return next((self.id[piece[:n]] for n in range(len(piece or "") - 1, 0, -1) if piece[:n] in self.id), -1)

    def merged(self, text: str) -> list[str]:
        """A short text by merging: the best-scored pair first, of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: (self.score.get(parts[k] + parts[k + 1], -np.inf), -k))
            both = parts[best] + parts[best + 1]
            if both not in self.score:
                break
            parts[best:best + 2] = [both]
        return parts

    def fit(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when their joint text is merged again; ``left`` is -1 at the start."""
        key = left * len(self.text) + right
        known = self.fits.get(key)
        if known is None:
            pair = [self.text[i] for i in (left, right) if i >= 0]
            known = self.fits[key] = self.merged("".join(pair)) == pair
        return known

    def cut(self, text: str) -> list[int]:
        """The ids of a text of known characters."""
        longest = [-1] * len(text)
        for last, i in self.automaton.iter(text):  # by their ends, so the longest of each start comes last
            longest[last + 1 - len(self.text[i])] = i
        failed, found, at = bytearray(len(text) + 1), [], 0
        piece = longest[0]
        while at < len(text):
            before = found[-1] if found else -1
            while piece >= 0 and (failed[at + len(self.text[piece])] or not self.fit(before, piece)):
                piece = self.shorter[piece]
            if piece >= 0:
                found.append(piece)
                at += len(self.text[piece])
                piece = longest[at] if at < len(text) else -1
            else:
                failed[at] = 1
                piece = found.pop()
                at -= len(self.text[piece])
                piece = self.shorter[piece]
        return found

    def encode_part(self, part: bytes) -> bytes:
        """The ids of a part, as 32-bit integers in a row."""
        text, ids, start = part.decode(), [], 0
        for k, c in enumerate(text):
            if c not in self.id:
                ids += (self.cut(text[start:k]) if k > start else []) + [self.byte[b] for b in c.encode()]
                start = k + 1
        ids += self.cut(text[start:]) if start < len(text) else []
        return np.array(ids, np.int32).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in turn, without end ids, and the number of ids of each text."""
        raw, at = text_bytes(column)
        # Texts start with a space of their own, as the model's training texts did.
        filled = np.flatnonzero(np.diff(at))
        data = np.insert(raw, at[filled], 32)
        if SPACE.encode() in data.tobytes():
            return self._encode_written_spaces(column)
        first = at + np.concatenate([[0], np.cumsum(np.diff(at) > 0)])
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = ~self.joins[data[:-1], data[1:]] if len(data) else edge[1:-1]
        edge[first] = True
        bounds = np.flatnonzero(edge) if len(data) else np.zeros(1, np.int64)
        start, end = bounds[:-1], bounds[1:]
        _, some, back = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
        whole, encoded = data.tobytes(), []
        for known in (self.parts, self.fits):
            if len(known) > KNOWN:
                known.clear()
        for a, b in zip(start[some].tolist(), end[some].tolist()):
            part = whole[a:b]
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self.encode_part(part)
            encoded.append(ids)
        size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        begin, held = np.cumsum(size) - size, np.frombuffer(b"".join(encoded), np.int32)
        total = np.concatenate([[0], np.cumsum(size[back])])
        ids = held[np.arange(total[-1]) + np.repeat(begin[back] - total[:-1], size[back])]
        return ids, np.diff(total[np.searchsorted(start, first)])

    def _encode_written_spaces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For texts that hold the sign for a space itself: it counts as one."""
        return self.encode(pa.array([t and t.replace(SPACE, " ") for t in column.to_pylist()], pa.large_string()))


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = PieceModel.shared(model)
        for part in pieces(batches, size=PIECE_BYTES):
            ids, size = pieces_of.encode(part.column("text"))
            ids = np.insert(ids, np.cumsum(size), pieces_of.end_id)
            at = np.concatenate([[0], np.cumsum(size + 1)])
            yield pa.record_batch([part.column("id"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))],
                                  names=["id", "ids"])
    return run


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for low in range(0, batch.num_rows, 8):
                part = batch.slice(low, 8)
                texts = [library.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.record_batch([part.column("id"), part.column("ids"), pa.array(texts, pa.string())], names=["id", "ids", "text"])
    return run


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every text under the model in ``model`` (the bytes of its file); the end id comes last."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _encode(model), f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """(id, ids, text): the text that each row's ids stand for."""
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(_decode(model), f"id {kind}, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; returns the number of ids and checksums of both results."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    both = decode_ids(encode_texts(table(spark, tables, "documents"), model), model)
    return both.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(F.col("text"), 256).alias("decoded_sha256"))
