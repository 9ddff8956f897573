"""Classifiers and the language model: held-out accuracy, exact base figures, odd rows."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from geomart.llm.class_model import (_CLASS, _END, CLASSES, Vocabulary, assigned, class_scores, exchange_classes,
                                     word_ids)
from geomart.llm.common import fold
from geomart.llm.languages import chain, fit_field, languages
from geomart.llm.quality import quality_scores
from geomart.llm.text_arrays import words as text_words
from geomart.llm.toxicity import Landmarks, subsequence_kernel, toxicity_scores
from tests.llm.helpers import ODD, documents, prose, words

NOBODY = "false"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_tells_shouting_from_prose(spark):
    texts = [prose(s, 80) if s % 2 else prose(s, 80).upper().replace(" ", "!! ") for s in range(120)]
    docs = documents(spark, list(enumerate(texts + ODD)))
    marks = labels(spark, [(k, k % 2, 0) for k in range(60)] + [(1, 1, None), (None, 0, 0), (999, 0, 0), (3, None, 1)])
    got = {r["doc_id"]: r["score"] for r in quality_scores(docs, marks, F.expr(NOBODY)).collect()}
    assert len(got) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    assert all((got[k] > 0.5) == bool(k % 2) for k in range(60, 120))
    assert {r["score"] for r in quality_scores(docs, marks.limit(0), F.expr(NOBODY)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), marks, F.expr(NOBODY)).count() == 0


def test_toxicity_finds_disguised_insults(spark):
    # Made-up sentences with mild insults, so that the classifier has something to learn.
    insults = ["blockhead", "numbskull"]
    texts = [f"{prose(s, 30)} {insults[s % 4 // 2]} {prose(s + 500, 30)}" if s % 2 else prose(s, 60) for s in range(80)]
    disguised = ["you b.l.o.c.k.h.e.a.d", "n u m b s k u l l", "such a numbskulll", "a BLOCKxHEAD, really"]
    docs = documents(spark, list(enumerate(texts + disguised + ODD)))
    marks = labels(spark, [(k, 1, k % 2) for k in range(80)])
    got = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, marks, F.expr(NOBODY)).collect()}
    assert all(got[80 + k] > 0.5 for k in range(len(disguised)))
    assert all((got[k] > 0.5) == bool(k % 2) for k in range(80))
    assert all(got[84 + k] < 0.5 for k in range(len(ODD)))
    assert toxicity_scores(docs.limit(0), marks, F.expr(NOBODY)).count() == 0
    assert len({r["score"] for r in toxicity_scores(docs, marks.limit(0), F.expr(NOBODY)).collect()}) == 1


def test_subsequence_kernel_equals_its_definition():
    from itertools import combinations
    a, b = b"banana", b"bxanna"
    value = sum(0.6 ** (i[-1] - i[0] + 1 + j[-1] - j[0] + 1) for i in combinations(range(6), 3) for j in combinations(range(6), 3)
                if [a[k] for k in i] == [b[k] for k in j])
    row = lambda t: np.frombuffer(t + b"\0\0", np.uint8)[None]
    assert math.isclose(subsequence_kernel(row(a), row(b))[0], value)
    assert Landmarks.of([]).features(pa.array(["x", None])).shape == (2, 1)


def test_forward_backward_equals_enumeration():
    from itertools import product
    rng = np.random.default_rng(0)
    evidence, move = rng.random((2, 5)) + 0.1, rng.random((2, 2)) + 0.1
    weight = {p: np.prod([move[:, p[0]].mean() if not t else move[p[t - 1], p[t]] for t in range(5)]) * np.prod(evidence[p, range(5)])
              for p in product(range(2), repeat=5)}
    expected = [[sum(w for p, w in weight.items() if p[t] == k) / sum(weight.values()) for t in range(5)] for k in range(2)]
    assert np.allclose(chain(evidence, np.array([0, 5]), move)[0], expected)


def test_languages_of_held_out_and_mixed_texts(spark):
    made = {"xx": ["kar", "lom", "tik"], "yy": ["ouè", "sen", "vra"]}  # two invented languages
    rng = np.random.default_rng(2)
    text = lambda lang, n: " ".join("".join(rng.choice(made[lang], 2)) for _ in range(n))
    rows = [(k, text("xx" if k % 3 else "yy", 40), "xx" if k % 3 else "yy") for k in range(90)]
    docs = spark.createDataFrame(rows + [(100 + k, t, None) for k, t in enumerate(ODD)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages(docs, F.col("doc_id") % 4 == 2).collect()}
    assert all(got[k][0] == lang for k, _, lang in rows)
    assert [got[100 + k] for k in (0, 1, 2, 6)] == [("und", 0.0)] * 4 and got[105][0] != "und"
    assert {r["lang_pred"] for r in languages(docs, F.lit(True)).collect()} == {"und"}
    field = fit_field(pa.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
    _, share = field.label(pa.array([text("xx", 30) + " " + text("yy", 10)]))
    assert 0.7 < share[0] < 0.8


def test_base_scores_are_exact_and_classes_do_better(spark):
    texts = list(enumerate([f"{prose(s, 40)} ." for s in range(60)] + ODD))
    got = {r["doc_id"]: r for r in class_scores(documents(spark, texts), fold(F.col("doc_id"), 10) == 0).collect()}
    counts = Counter()
    for k, text in texts:
        if zlib.crc32(str(k).encode()) % 10:
            counts.update([*words(text), None])
    total, kinds = sum(counts.values()), len(counts)
    for k, text in texts:
        tokens = [*words(text), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
        assert math.isclose(got[k]["base_score"], base, rel_tol=1e-9)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert class_scores(documents(spark, []), F.expr(NOBODY)).count() == 0


def test_exchange_recovers_alternating_classes():
    bigrams = np.zeros((9, 9))
    bigrams[:4, 4:8] = bigrams[4:8, :4] = np.random.default_rng(5).integers(5, 20, (4, 4))
    of = exchange_classes(bigrams, classes=3)
    assert len(set(of[:4])) == len(set(of[4:8])) == 1 and of[0] != of[4] and of[8] == 2


def test_a_rare_word_joins_the_class_its_neighbours_ask_for(spark):
    """Made-up words: ``a`` and ``b`` take turns, and every other word stands where one of them would."""
    w = text_words(pa.array(["a b r1 r2 s1 s2"]))
    ids = word_ids(w)
    order = np.argsort(ids)
    vocabulary = Vocabulary(ids[order], np.ones(6, np.int64), np.array([0, 1, -1, -1, -1, -1])[order])
    of = np.full(_END + 1, 5)
    of[[0, 1, _END]] = 0, 1, CLASSES - 1
    joint = np.zeros((CLASSES, CLASSES))
    joint[0, 1] = joint[1, 0] = 1000
    texts = spark.createDataFrame([("b r1 b r2 b",), ("a s1 a s2 a",), (None,), ("",)], "text string")
    items = assigned(texts, vocabulary, of, joint).items[np.argsort(order)]
    assert (items[2:] - _CLASS).tolist() == [0, 0, 1, 1] and items[:2].tolist() == [0, 1]
