"""The numbered territory tree, totals at every level, and consolidated places."""

import random
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from geomart.operators.order import numbered
from geomart.plans.places import PLACES, consolidate_places, consolidated, place_rows, repaired
from geomart.plans.tree import LEVELS, POPULATION_ROLLUP_SQL, beneath, memberships, population_rollup, territory_tree
from geomart.sources.tables import read_flat
from tests.oracle import assert_same


def test_numbers_follow_the_order_over_many_tasks(spark, scratch):
    values = random.Random(2).sample(range(10**6), 5000)
    got = numbered(spark.createDataFrame([(v,) for v in values], "v int").repartition(7), ["v"], "k", f"{scratch}/n")
    assert [r.v for r in got.orderBy("k").collect()] == sorted(values)
    assert [r.k for r in got.orderBy("k").collect()] == list(range(1, 5001))
    assert numbered(spark.range(0), ["id"], "k", f"{scratch}/none").count() == 0


def walk(spark, tables):
    """The tree by recursion over plain dictionaries."""
    inside, children = {None}, defaultdict(list)
    for nivel, table, own, parent in LEVELS:
        options = defaultdict(set)
        for r in read_flat(spark, tables, table).collect():
            if r[own] is not None:
                options[r[own]].add(r[parent] if parent else None)
        chosen = {i: min(p & inside, key=lambda x: x or 0) for i, p in options.items() if p & inside}
        for i, p in sorted(chosen.items()):
            children[(len([1 for n, *_ in LEVELS[:[x[0] for x in LEVELS].index(nivel)]]) - 1, p)].append((nivel, i, p))
        inside = set(chosen)
    out, count = [], 0

    def visit(depth, place):
        nonlocal count
        count += 1
        start = count
        for child in children[(depth, place[1])]:
            visit(depth + 1, child)
        out.append((*place, start, count))

    for region in children[(-1, None)]:
        visit(0, region)
    return sorted(out, key=str)


def test_the_tree_equals_a_walk_and_one_range_finds_what_lies_beneath(spark, sf0001, scratch):
    tree = territory_tree(spark, sf0001, scratch)
    assert sorted((tuple(r) for r in tree.collect()), key=str) == walk(spark, sf0001)
    states = tree.where("nivel = 'estado'").select("nivel", "id")
    found = Counter(r.acima_id for r in beneath(tree.where("nivel = 'subdistrito'").select("nivel", "id"), tree, states).collect())
    up = {(r.nivel, r.id): r.id_pai for r in tree.collect()}
    want = Counter()
    for (nivel, i), p in up.items():
        if nivel == "subdistrito":
            for level in ("distrito", "municipio", "microrregiao", "mesorregiao"):
                p = up[(level, p)]
            want[p] += 1
    assert found == want and want


def test_totals_at_every_level_equal_sql(spark, sf0001, sf001):
    for tables in (sf0001, sf001):
        assert_same(population_rollup(spark, tables), tables, POPULATION_ROLLUP_SQL)


def test_a_municipality_of_two_states_counts_once_in_their_region(spark):
    mun = spark.createDataFrame([(1, 5, 6, 11), (1, 5, 6, 12), (1, 5, 6, 12), (2, None, None, None)],
                                "municipio_id long, microrregiao_id long, mesorregiao_id long, mesorregiao_uf_id long")
    est = spark.createDataFrame([(11, 1), (12, 1), (12, 1)], "estado_id long, regiao_id long")
    got = sorted((tuple(r) for r in memberships(mun, est).collect()), key=str)
    assert got == sorted([(1, "microrregiao", 5), (1, "mesorregiao", 6), (1, "estado", 11), (1, "estado", 12), (1, "regiao", 1),
                          (1, "pais", None), (2, "pais", None)], key=str)


def fixed(name):
    out, k = "", 0
    while name and k < len(name):
        if name[k] in "ÃÂ" and k + 1 < len(name) and "\u0080" <= name[k + 1] <= "¿":
            out, k = out + name[k:k + 2].encode("latin-1").decode(), k + 2
        else:
            out, k = out + name[k], k + 1
    return unicodedata.normalize("NFC", out).strip() or None


def test_broken_characters_are_repaired_once_from_left_to_right(spark):
    names = ["SÃ£o JosÃ©", "Ã\u0083Â©", "Â¿", "Ã", "ÃÃ£", "plain", "çÃ§\nÂ ", "𝄞Ã£"]
    got = spark.createDataFrame([(n,) for n in names], "s string").select(repaired(F.col("s"))).collect()
    once = [n and fixed("|" + n + "|")[1:-1] for n in names]
    assert [r[0] for r in got] == once


def by_hand(rows):
    ids = defaultdict(list)
    for e, i, n, p in rows:
        ids[(e, i)].append((fixed(n), p))
    for (e, i), held in ids.items():
        names, parents = Counter(n for n, _ in held if n), Counter(p for _, p in held if p is not None)
        letters = lambda n: [c for c in n if c.isalpha()]
        broken = lambda n: any(a in "ÃÂ" and "\u0080" <= b <= "¿" for a, b in zip(n, n[1:]))
        defects = lambda n: broken(n) + ("¿" in n) + (len(letters(n)) >= 2 and not any(c.islower() for c in n)) + (len(n) > 100)
        name = min(names, key=lambda n: (defects(n), -names[n], n), default=None)
        parent = min(parents, key=lambda p: (-parents[p], p), default=None)
        good = {n.lower() for n in names if not defects(n)}
        yield e, i, name, parent, len(parents) > 1 or len(good) > 1, len(held)


def test_places_equal_a_plain_consolidation(spark, sf0001, scratch):
    rows = [(t, r[i], r[n], r[p]) for t, i, n, p in PLACES for r in read_flat(spark, sf0001, t).collect()]
    got = {tuple(r) for r in consolidate_places(spark, sf0001, scratch).collect()}
    assert got == set(by_hand(rows))
    made_up = [("m", 1, "ABC", 1), ("m", 1, "abc", 1), ("m", 1, "Abc", 2), ("m", 2, " ", None), ("m", 2, None, None), ("m", 3, "JOÃO", 5),
               ("m", 3, "JoÃ£o", 5), ("m", 3, "João", 5), ("m", 4, "x y", 9), ("m", 4, "x z", 9), ("m", 4, "x z", 9)]
    df = spark.createDataFrame(made_up, "entidade string, id long, nome string, id_pai long")
    assert {tuple(r) for r in consolidated(df).collect()} == set(by_hand(made_up))


def test_no_task_counts_a_whole_file_of_places(spark, scratch):
    for table, *columns in PLACES:
        made_up = spark.range(0, 4000, 1, 1).select(*[F.col("id").cast("string" if "nome" in c else "long").alias(c) for c in columns])
        made_up.write.parquet(f"{scratch}/{table}.parquet")
    held = [r["count"] for r in place_rows(spark, scratch).groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(held) == 4000 * len(PLACES) and max(held) < 2000
