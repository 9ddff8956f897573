"""Near duplicates and repeated passages against brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_repeated_passages
from geomart.llm.near_duplicates import near_duplicates
from geomart.llm.repeated_passages import cut_repeats, without_repeats
from geomart.session import shared_dir
from tests.llm.helpers import ODD, documents, prose, words


def shingles(text, n):
    w = words(text)
    return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def components(texts, n, percent):
    sets, label = {k: shingles(t, n) for k, t in texts}, {k: k for k, _ in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            union = len(sets[a] | sets[b])
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * union and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k], label[k] == k) for k in sets}


def edited(text, seed, share):
    rng, w = random.Random(seed), text.split()
    for _ in range(max(1, int(len(w) * share))):
        w[rng.randrange(len(w))] = f"neu{rng.randrange(999)}"
    return " ".join(w)


@pytest.mark.parametrize("n, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, n, percent):
    base = prose(1, 150)
    texts = [base] * 5 + [edited(base, s, 0.004 * (s % 6)) for s in range(60)] + [prose(s, 60) for s in range(40, 60)] + ODD
    texts = list(enumerate(texts, start=3))
    got = near_duplicates(documents(spark, texts), n, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == components(texts, n, percent)
    assert len(got) == len(texts)


def test_links_in_a_template_group_far_larger_than_the_window(spark):
    # Made-up letters of one template with 5 words changed, each with a copy that changes 6 more.
    rng, n = random.Random(3), 2400
    texts = []
    for k in range(n):
        text = list(texts[-1]) if k % 2 else [f"w{place}" for place in range(260)]
        for place in rng.sample([p for p in range(0, 260, 4) if text[p] == f"w{p}"], 6 if k % 2 else 5):
            text[place] = f"own{k}x{place}"
        texts.append(text)
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    sets = [shingles(t, 3) for _, t in rows]
    times = Counter(s for x in sets for s in x)
    common = {s: column for column, s in enumerate(s for s in times if times[s] > 1)}
    holds = np.zeros((n, len(common)), np.float32)
    for k, x in enumerate(sets):
        holds[k, [common[s] for s in x if s in common]] = 1
    shared, size = holds @ holds.T, np.array([len(x) for x in sets])
    label = np.arange(n)
    for a, b in np.argwhere(np.triu(100 * shared >= 85 * (size[:, None] + size - shared), 1)):
        label[label == max(label[a], label[b])] = min(label[a], label[b])
    assert n / 3 < len(set(label)) < n
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, rows)).collect()}
    assert [got[k] for k in range(n)] == label.tolist()


def test_repeated_and_unnamed_rows(spark):
    got = near_duplicates(documents(spark, [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (9, "A b c d")])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in got) == [
        (-1, -1, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicates(none).count() == 0
    assert without_repeats(none).count() == 0


def removed(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone, end = bytearray(len(d)), 0
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[max(k, end):k + length] = b"\1" * (k + length - max(k, end))
                end = k + length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((sum(gone), sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    return out


def test_cut_passages_equal_brute_force(spark):
    passage, other = prose(5, 120), prose(6, 200)
    texts = [prose(s, 50) + passage + prose(s + 99, 30) for s in range(12)] + [other, other, other[:399], other[3:403], other[100:]]
    texts += ["ü" * 350, "x" + "ü" * 350, (prose(8, 40) + "\n") * 6, *ODD[:-3], "a" * 900, passage[:450] + other[50:600]]
    rows = cut_repeats(documents(spark, list(enumerate(texts)))).select("row.doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"))
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], r["sha"]) for r in rows.collect()}
    assert [got[k] for k in range(len(texts))] == removed(texts)


def test_crowded_anchors_give_the_same_cuts(spark, monkeypatch):
    monkeypatch.setattr("geomart.llm.repeated_passages.CROWD", 3)
    texts = [prose(s, 50) + prose(5, 120) + prose(s + 99, 30) for s in range(9)]
    rows = cut_repeats(documents(spark, list(enumerate(texts)))).select("row.doc_id", "n_removed")
    got = {r["doc_id"]: r["n_removed"] for r in rows.collect()}
    assert [got[k] for k in range(len(texts))] == [n for n, _, _ in removed(texts)]


def test_passages_of_more_than_fifty_words_are_cut(spark):
    passage = [f"p{k}" for k in range(51)]
    unspaced = "".join(chr(0x4E00 + k * 37 % 5000) for k in range(200))
    texts = ["a1 " + " ".join(passage) + " a2", "b1 b2\n" + "  ".join(passage) + " b3", "c1 " + " ".join(passage[:50]) + " c2",
             "d1 " + unspaced + "d", "e1 e" + unspaced + " e2", None, ""]
    got = without_repeated_passages(spark, documents(spark, list(enumerate(texts))), "").collect()
    assert {r["doc_id"]: r["text"].split() for r in got} == {
        0: ["a1", "a2"], 1: ["b1", "b2", "b3"], 2: texts[2].split(), 3: ["d1", "d"], 4: ["e1", "e", "e2"], 5: [], 6: []}


def test_other_columns_stay(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert without_repeats(docs).orderBy("doc_id").collect() == docs.fillna("", ["text"]).orderBy("doc_id").collect()


@pytest.mark.parametrize("job, left", [(near_duplicates, ["groups"]), (cut_repeats, ["runs"])])
def test_only_the_table_that_the_result_reads_stays_stored(spark, job, left):
    shared = shared_dir(spark).removeprefix("file:")
    before, text = set(os.listdir(shared)), prose(1, 120)
    out = job(documents(spark, [(1, text), (2, text + " end"), (3, prose(2, 120)), (4, None)]))
    new = [f for f in set(os.listdir(shared)) - before if f.startswith("llm-")]
    assert sorted(name for f in new for name in os.listdir(f"{shared}/{f}") if not name.endswith(".crc")) == left
    assert out.count() == 4
