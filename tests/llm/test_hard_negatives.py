"""Hard negatives against scores computed one by one with whole numbers of any size."""

import math

import numpy as np
from pyspark.sql import functions as F

from geomart.llm import hard_negatives as H
from geomart.llm.hard_negatives import AngleIndex, hard_negatives, share


def by_hand(rows, every, positives, negatives):
    rows = [(i, la, [math.floor(256 * x) for x in v]) for i, la, v in rows
            if i is not None and la is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, la, v in rows:
        if i % every:
            continue
        scores = sorted((-dot(v, w), j, lb) for j, lb, w in rows if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scores if s[2] == la][:positives]:
            fits = [(n, m) for n, m, lb in scores if lb != la and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out |= {(i, j, r, m, -p, -n) for r, (n, m) in enumerate(fits, 1)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "SHARD_ROWS", 150)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(0, 6, 500)] + 0.4 * rng.normal(size=(500, 8))).round(1)
    rows = [(k, int(la), list(map(float, v))) for k, (la, v) in enumerate(zip(rng.integers(0, 4, 500), vectors))]
    same = [1.0] * 8
    rows += [(k, k % 2, same) for k in range(600, 700)]  # one vector many times, under two labels
    rows += [(700, None, same), (710, 1, None), (720, 1, [float("nan")] * 8), (730, 1, [1.0, None] * 4), (740, 1, [0.0] * 8),
             (750, 1, [float("inf")] * 8), (760, 1, []), (770, 1, [1.0, 2.0]), (781, 2, [1.0, 2.0]), (791, 1, [2.0, 2.0]), (None, 1, same)]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, label int, embedding array<double>, id int, anchor int")
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, F.col("label")).collect()]
    assert len(got) == len(set(got)) > 300
    assert set(got) == by_hand(rows, 10, 5, 3)
    assert hard_negatives(df.limit(0), F.lit(True), F.col("label")).count() == 0


def test_scores_beyond_exact_doubles_and_beyond_64_bits(spark):
    big = [2.0 ** 22, 1.0]
    rows = [(0, 1, big), (1, 1, [2.0 ** 22, 3.0]), (2, 2, [2.0 ** 21 * 1.8, 5.0]), (3, 2, [2.0 ** 21 * 1.8, 6.0]), (4, 1, [1e300, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = {tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0, F.col("label")).collect()}
    assert got == {r for r in by_hand(rows[:4], 10, 5, 3) if r[0] == 0} and len(got) == 2


def test_bounds_hold_every_score_and_skip_leaves():
    rng = np.random.default_rng(3)
    rows = np.floor(256 * (rng.normal(size=(10, 16))[rng.integers(0, 10, 4000)] + 0.1 * rng.normal(size=(4000, 16)))).astype(np.int64)
    index = AngleIndex(np.arange(4000), np.zeros(4000, np.int64), rows)
    low, high = index.bounds(rows[:50])
    skipped = 0
    for leaf, (_, _, held) in enumerate(index.leaves):
        score = rows[:50] @ held.astype(np.int64).T
        assert (score >= low[:, leaf, None]).all() and (score <= high[:, leaf, None]).all()
        skipped += (high[:, leaf] < 0.8 * (rows[:50] ** 2).sum(axis=1)).sum()
    assert skipped > 50 * len(index.leaves) / 3


def test_shares_round_towards_the_window():
    scores = np.array([-7, -1, 0, 1, 99, 101, 2**62 - 1])
    assert share(scores, 50, True).tolist() == [-(-50 * int(s) // 100) for s in scores]
    assert share(scores, 95, False).tolist() == [95 * int(s) // 100 for s in scores]
