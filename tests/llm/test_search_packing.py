"""Vector search, benchmark matches, length buckets and token files."""

import itertools
import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geomart.llm.decontamination import benchmark_matches
from geomart.llm.packing import bucket_bounds, packed_batches
from geomart.llm.token_files import PartTokenizer, PrefixCode, code_lengths, read_token_files, write_token_files
from geomart.llm.vector_search import VantagePointTree, nearest_neighbours
from tests.llm.helpers import ODD, documents, prose, words


def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 6)).round(1)] + [[1.0] * 6] * 20
    odd = [None, [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, ids string")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    v = np.array(vectors, np.float32).astype(float)
    for query in range(0, len(vectors), 10):
        score = v @ v[query] / np.linalg.norm(v, axis=1) / np.linalg.norm(v[query])
        best = sorted((-round(s, 12), k) for k, s in enumerate(score) if k != query)[:5]
        assert [k for k, _ in got[query]] == [k for _, k in best]
        assert np.allclose([s for _, s in got[query]], [-s for s, _ in best], atol=1e-11)
    assert set(got) == set(range(0, len(vectors), 10))
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_relaxed_pruning_misses_few_and_exact_none():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(20, 16))[rng.integers(0, 20, 5000)] + 0.3 * rng.normal(size=(5000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree, queries = VantagePointTree(points), points[::100]
    truth = np.argsort(-(queries @ points.T), axis=1)[:, :5]
    recall = lambda factor: np.mean([len({*a} & {*b}) / 5 for a, b in zip(tree.search(queries, 5, factor), truth)])
    assert recall(1.0) == 1.0
    assert 0.5 < recall(3.0) <= 1.0


def test_benchmark_items_are_found_whole_or_nearly(spark):
    items = [prose(s, 60) for s in range(5)] + ["too short", None, ""]
    changed = items[1].split()
    changed[0] = "other"
    texts = [prose(50, 300), f"{prose(51, 90)} {items[0].replace("k", "K")} {prose(52, 20)}", " ".join(changed), items[2] + "\n" + items[3],
             " ".join(items[4].split()[:30]), *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = benchmark_matches(documents(spark, list(enumerate(texts))), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 0), (2, 1), (3, 2), (3, 3)}
    place = next(r for r in got if r["doc_id"] == 1)
    assert (place["start_word"], place["n_words"], place["similarity"]) == (90, 60, 1.0)
    assert benchmark_matches(documents(spark, []), benchmark).count() == 0
    assert benchmark_matches(documents(spark, [(1, items[0])]), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_match_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "To be"), (2, "or  not to"), (3, "be"), (4, " "), (5, None), (6, "to BE"), (7, "not be")],
                                      "item_id long, text string")
    texts = ["x to be or not to be", "to", "tobe", "TO\nbe", None, "or not"]
    got = {(r["doc_id"], r["item_id"], r["start_word"], r["n_words"], r["similarity"])
           for r in benchmark_matches(documents(spark, enumerate(texts)), benchmark).collect()}
    assert got == {(0, 1, 1, 2, 1.0), (0, 6, 1, 2, 1.0), (0, 2, 3, 3, 1.0), (0, 3, 2, 1, 1.0), (3, 1, 0, 2, 1.0), (3, 6, 0, 2, 1.0),
                   (3, 3, 1, 1, 1.0)}


def test_bucket_bounds_are_optimal():
    counts = np.array([0, 5, 0, 1, 7, 2, 0, 3, 1])
    lengths = np.flatnonzero(counts)
    cost = lambda bounds: sum(counts[n] * (min(b for b in bounds if b >= n) - n) for n in lengths)
    best = min(cost([*c, 8]) for c in itertools.combinations(range(1, 8), 2))
    assert cost(bucket_bounds(counts, 3)) == best
    assert bucket_bounds(counts, 99) == lengths.tolist()


def test_batches_hold_every_token_once(spark):
    texts = list(enumerate([prose(s, 1 + s * 7) for s in range(40)] + ODD))
    got = packed_batches(documents(spark, texts), context=50, buckets=4, batch_tokens=200).collect()
    spans = {}
    for r in got:
        spans.setdefault(r["doc_id"], []).append((r["start"], r["n_tokens"]))
        assert r["n_tokens"] <= r["padded_length"] <= 50
    for k, text in texts:
        ends = [0, *(a + n for a, n in sorted(spans[k]))]
        assert [a for a, _ in sorted(spans[k])] == ends[:-1] and ends[-1] == len(words(text)) + 1
    batches = {}
    for r in got:
        batches.setdefault(r["batch_id"], []).append(r)
    assert all(sum(r["padded_length"] for r in b) <= 200 and sorted(r["place"] for r in b) == list(range(len(b))) for b in batches.values())


def test_code_lengths_are_limited_and_optimal():
    free = code_lengths(np.array([1, 1, 2, 3, 5, 8, 13, 21]), 12)
    assert free.tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    short = code_lengths(np.array([1, 1, 2, 3, 5, 8, 13, 21]), 4)
    assert short.max() == 4 and math.isclose(sum(2.0 ** -short), 1)
    ids = np.random.default_rng(1).zipf(1.3, 5000) % 3000
    used, n = np.unique(ids, return_counts=True)
    code = PrefixCode(used, code_lengths(n))
    data, offsets = code.encode(ids)
    assert (code.decode(data, offsets, len(ids)) == ids).all()


@pytest.mark.parametrize("by_part", [True, False])
def test_token_files_hold_the_tokenizers_ids(spark, scratch, by_part):
    texts = ODD + [prose(3, 500), "It's <|endoftext|> don't-stop!! U.S.A... l'été ́x é   a b 12.5% #tag *** Σας", "'S 'll x'"]
    rows = [(k * 3 % 17 + 100 * (k > 16), t) for k, t in enumerate(texts)]
    write_token_files(documents(spark, rows), f"{scratch}/{by_part}", definition(), by_part)
    got = read_token_files(spark, f"{scratch}/{by_part}", lambda d, s, ids: (d, s, ids.tolist()), "doc_id long, start long, ids array<long>")
    tokenizer, start = Tokenizer.from_str(definition()), 0
    found = {r["doc_id"]: r for r in got.collect()}
    for k, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[k]["start"], found[k]["ids"]) == (start, ids), text
        start += len(ids)


def test_an_empty_table_gives_empty_token_files(spark, scratch):
    write_token_files(documents(spark, []), f"{scratch}/none", definition())
    assert read_token_files(spark, f"{scratch}/none", lambda *r: r[:1], "doc_id long").count() == 0


def test_parts_are_tokenized_once():
    tokenizer = PartTokenizer(definition())
    ids, sizes = tokenizer.encode(pa.array(["a b a.", None, "A"]))
    assert sizes.tolist() == [4, 0, 1] and len(tokenizer.keys) == 3


def test_many_equal_scores_rank_by_id(spark):
    rows = [(k, [2.0 ** (k * 7 % 40), 0.0]) for k in range(1, 41)] + [(0, [1.0, 1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == [1, 2, 3, 4, 5]
