"""Name clusters against a brute-force pairwise check on rows built here."""

import itertools
import unicodedata

from geomart.plans.names import name_clusters

MUN_SCHEMA = ("municipio_id long, municipio_nome string, mesorregiao_uf_id long")


def _brute(rows):
    by_state = {}
    for _, name, uf in rows:
        if name is None or uf is None:
            continue
        by_state.setdefault(uf, set()).add(unicodedata.normalize("NFC", name.strip()).lower())

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        if abs(len(a) - len(b)) != 1:
            return False
        short, long_ = sorted((a, b), key=len)
        return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))

    out = {}
    for uf, names in by_state.items():
        parent = {n: n for n in names}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in itertools.combinations(sorted(names), 2):
            if one_edit(a, b):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
        groups = {}
        for n in names:
            groups.setdefault(find(n), []).append(n)
        for members in groups.values():
            for n in members:
                out[(uf, n)] = (min(members), len(members))
    return out


def test_clusters_match_brute_force(spark):
    rows = [(1, "Abc", 1), (2, " abd ", 1), (3, "abde", 1), (4, "xbde", 1), (5, "bac", 1),  # chain and a swap
            (6, "São", 1), (7, "São", 1), (8, "Sãa", 1),  # NFD form folds into NFC
            (9, "abc", 2), (10, "", 2), (11, "a", 2), (12, None, 2), (13, "zz", None), (14, "ab", 2)]
    df = spark.createDataFrame(rows, MUN_SCHEMA)
    got = {(r.id_estado, r.nome): (r.grupo, r.tamanho) for r in name_clusters(df).collect()}
    assert got == _brute(rows)


def test_long_chains_and_dense_groups_match_brute_force(spark):
    import random
    rng = random.Random(7)
    chain = ["b" * i + "a" * (40 - i) for i in range(41)]  # each one substitution from the next
    dense = {"".join(rng.choice("ab") for _ in range(rng.randint(3, 6))) for _ in range(200)}
    sparse = {"".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5))) for _ in range(200)}
    names = [(n, 1) for n in chain] + [(n, 2) for n in sorted(dense)] + [(n, 3) for n in sorted(sparse)]
    rows = [(i, n, uf) for i, (n, uf) in enumerate(names)]
    df = spark.createDataFrame(rows, MUN_SCHEMA)
    got = {(r.id_estado, r.nome): (r.grupo, r.tamanho) for r in name_clusters(df).collect()}
    assert got == _brute(rows)
