"""Phrases against a plain count of all word sequences."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geomart.llm.collocations import collocations, edges, frequent_keys, packed, piece_words
from tests.llm.helpers import LOWER, ODD


def by_hand(rows, least, longest, top):
    """All word sequences counted one by one, then scored with whole numbers."""
    f, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            f.update((lang, *w[i:i + k]) for i in range(len(w)) for k in range(1, longest + 1) if i + k <= len(w))
    often = {p: n for p, n in f.items() if n >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, n in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and f[(p[0], *p[i:j])] == n}
    out = []
    for p, a in often.items():
        if p in inside:
            continue
        n = total[p[0]]
        cuts = [(1000 * a * n // (f[p[:k]] * f[(p[0], *p[k:])]), k) for k in range(2, len(p))]
        score, k = min(cuts)
        out.append((p[0], -score, -a, " ".join(p[1:]), f[p[:k]], f[(p[0], *p[k:])], n))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(out, key=lambda r: (*r[:3], r[3].encode())):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase, -a, left, right, n, -score))
    return ranked


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["lo", "Mi", "té", "ka", "or", "as", "x" * rng.randrange(1, 40)])
    mark = lambda: rng.choice([" "] * 12 + ["\t ", ", ", ".", "\n", "! ", " ; "])
    rows = [("".join(word() + mark() for _ in range(rng.randrange(80))), rng.choice(["en", "en", "pt", None])) for _ in range(300)]
    rows += [("pt lo pt lo", "en"), ("en lo en lo", "pt")] * 40  # words that are names of languages
    rows += [("Alpha beta gamma delta epsilon zeta. alpha  beta\tgamma", "pt")] * 30 + [(t, "en") for t in ODD]
    df = spark.createDataFrame([(t, la, "x", 1) for t, la in rows], "text string, lang string, phrase string, n long")
    for least, longest, top in ((20, 5, 2000), (7, 3, 10)):
        got = [tuple(r) for r in collocations(df, least, longest, top).orderBy("lang", "rank").collect()]
        assert got == by_hand(rows, least, longest, top) and got
    assert collocations(df.limit(0)).count() == 0


def test_an_edge_ends_with_its_piece_and_before_what_has_no_mark():
    w = piece_words(pa.array(["a b  c, d", None, "e f g h i"]), pa.array(["en"] * 3))
    marked = np.array([True] * 5 + [False] + [True] * 3)
    linked = w.links(marked)
    assert linked.tolist() == [True, True, False, False, False, False, True, True]
    linked[7] = False  # a rare pair of frequent words
    end, count = edges(w, marked, linked, 2)
    assert count.tolist() == [2, 2, 1, 1, 1, 0, 2, 1, 1]
    assert [w.text[a:b].tobytes().decode() for a, b in zip(w.start, end)] == ["a b", "b c", "c", "d", "e", "", "g h", "h", "i"]


def test_an_edge_ends_before_a_rare_triple():
    w = piece_words(pa.array(["a b c d e", "f g", "h"]), pa.array(["en"] * 3))
    marked = np.ones(8, bool)
    linked = w.links(marked)
    onward = w.links(linked)
    assert onward.tolist() == [True, True, True, False, False, False]
    assert edges(w, marked, linked, 5)[1].tolist() == [5, 4, 3, 2, 1, 2, 1, 1]
    onward[1] = False  # "b c d" is rare
    assert edges(w, marked, linked, 5, onward)[1].tolist() == [3, 2, 3, 2, 1, 2, 1, 1]
    one = piece_words(pa.array(["a"]), pa.array(["en"]))
    assert edges(one, np.ones(1, bool), np.zeros(0, bool), 5)[1].tolist() == [1]


def test_counts_of_rare_pairs_travel_in_few_bytes_and_add_up():
    rng = np.random.default_rng(3)
    parts = [np.unique(rng.integers(0, 1 << 32, 1_000_000, dtype=np.uint64)) for _ in range(2)]
    often = parts[0][::1000]
    parts[1] = np.union1d(parts[1], often)
    rows = [packed(keys, np.where(np.isin(keys, often), 60, 1), 100) for keys in parts]
    sizes = [len(pa.compress(b"".join(r.column("counts").to_pylist()), "lz4", asbytes=True)) for r in rows]
    assert sum(sizes) < 3 * sum(map(len, parts))
    table = pa.Table.from_batches(rows)
    found = [frequent_keys(table.filter(pc.equal(table["part"], p))["counts"], 100) for p in table["part"].unique()]
    assert np.array_equal(np.sort(np.concatenate(found)), often)
    assert packed(often[:0], often[:0], 100).num_rows == 0
