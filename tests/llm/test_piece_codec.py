"""Piece ids against the sentencepiece library, and the way back."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from geomart.llm.piece_codec import PieceModel, decode_ids, encode_texts
from tests.llm.helpers import ODD, documents


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def made_up_texts():
    rng = random.Random(11)
    signs = "etaoin shrdlu   THE.,;:()'\n\t=-_/0123456789éçñöя日本語▁🤔\u0000"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(150))) for _ in range(400)]
    texts += ["".join(rng.choice(["the", "ing", "ation", "er", "re", "an"]) for _ in range(rng.randrange(900))) for _ in range(30)]
    texts += [" " * n + "a" + " " * n for n in range(40)] + ["a" * 20000, "=-" * 9000]
    return texts + ODD


def test_ids_and_texts_equal_the_library(spark, model):
    library, texts = SentencePieceProcessor(model_proto=model), made_up_texts()
    encoded = encode_texts(documents(spark, enumerate(texts)), model)
    got = {r["id"]: r for r in decode_ids(encoded, model).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert (got[k]["ids"], got[k]["text"]) == (want, library.decode(want))
    assert encode_texts(documents(spark, []), model).count() == 0


def test_a_failed_place_is_taken_back(model):
    """Text by text, the longest piece first is often wrong, and merging alone gives the same cut."""
    m = PieceModel(model)
    greedy = 0
    for word in ("reations", "thereation", "ingation", "anderstation", "interesteded"):
        got = [m.text[i] for i in m.cut(word)]
        assert got == m.merged(word)
        first = next(p for n in range(len(word), 0, -1) for p in [word[:n]] if p in m.id)
        greedy += got[0] == first
    assert greedy < 5
    assert m.encode(pa.array([], pa.string()))[0].tolist() == []
