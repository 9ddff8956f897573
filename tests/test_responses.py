"""Exchange-log queries checked against brute force or the batch extraction."""

import json

import pytest
from pyspark.sql import functions as F

from geomart.operators.responses import spread
from geomart.plans import extract, territory
from geomart.sources.tables import read_respostas
from geomart.streaming.landing import page_rows, stream_land_subdistritos
from tests.oracle import duck, rows_of


def test_streaming_landing_equals_batch_extraction(spark, sf0001):
    streamed = stream_land_subdistritos(spark, sf0001)
    assert rows_of(streamed.drop("url", "pagina")) == rows_of(extract.extract_entity(read_respostas(spark, sf0001), "subdistritos"))
    pages = {(r.url, r.pagina) for r in streamed.select("url", "pagina").distinct().collect()}
    resp = read_respostas(spark, sf0001).where(F.col("entidade") == "subdistritos")
    assert pages <= {(r.url, r.pagina) for r in resp.select("url", "pagina").collect()}


def test_approximate_sketches_within_their_bounds(spark, sf001):
    sub = spark.read.parquet(f"{sf001}/subdistritos.parquet").where("distrito_id is not null")
    exact = {r.distrito_id: (r.c, r.d) for r in sub.groupBy("distrito_id")
             .agg(F.count("*").alias("c"), F.count_distinct("bairro_nome").alias("d")).collect()}
    approx = {r.distrito_id: (r.linhas, r.nomes)
              for r in territory.approx_distinct_subdistrict_names(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, (c, d) in exact.items():
        linhas, nomes = approx[k]
        assert linhas == c
        assert (nomes == d) if d <= 100 else abs(nomes - d) <= 0.05 * d
    n = sum(c for c, _ in exact.values())
    heavy = {r.distrito_id: r.linhas_estimadas for r in territory.approx_heavy_districts(spark, sf001).collect()}
    for k, (c, _) in exact.items():
        if c > 0.01 * n:
            assert k in heavy
        if k in heavy:
            assert c >= 0.009 * n and abs(heavy[k] - c) <= 0.001 * n


def test_approximate_median_rank_window(spark, sf001):
    from geomart.plans import series
    got = {(r.id_estado, r.ano): (r.n, r.mediana) for r in series.approx_median_municipal_population(spark, sf001)
           .collect()}
    con = duck(sf001)
    cells = con.execute(series.POPULATION_MUNICIPAL_VS_STATE_SQL.split("state as (")[0].rstrip().rstrip(",")
                        + "\nselect l.id_estado, c.ano, c.valor from muni_cells c join links l "
                          "on c.localidade_id = l.localidade_id").fetchall()
    values = {}
    for st, ano, v in cells:
        values.setdefault((st, ano), []).append(v)
    assert got.keys() == values.keys()
    for key, vs in values.items():
        vs.sort()
        n, med = got[key]
        assert n == len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == med]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_latest_version_rows_keeps_every_row_of_the_newest_copy(spark):
    from collections import defaultdict
    from datetime import datetime

    from geomart.operators.responses import latest_version_rows
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    # A hot page with many rows in two versions, repeated rows and a tie on time; a one-row page.
    rows = ([("u1", 1, t1, 1, i) for i in range(50)] + [("u1", 1, t2, 2, i) for i in range(40)]
            + [("u1", 1, t2, 2, 7)] * 5 + [("u1", 1, t2, 3, 0)] * 3 + [("u2", 1, t1, 4, 0), ("u1", 2, t1, 5, 9)])
    log = spark.createDataFrame(rows, "url string, pagina int, recebido_em timestamp, resposta_id long, x int")
    latest = defaultdict(tuple)
    for u, p, t, r, _ in rows:
        latest[(u, p)] = max(latest[(u, p)], (t, r))
    want = sorted(r for r in rows if (r[2], r[3]) == latest[(r[0], r[1])])
    got = sorted(tuple(r) for r in latest_version_rows(log).collect())
    assert got == want


def test_a_task_parses_only_part_of_a_file_block(spark, sf0001):
    log = read_respostas(spark, sf0001)
    dealt = spread(log)
    assert dealt.rdd.getNumPartitions() >= 8 * log.rdd.getNumPartitions()
    assert dealt.exceptAll(log).isEmpty() and log.exceptAll(dealt).isEmpty()


@pytest.mark.parametrize("batch", [lambda log: page_rows(log, "subdistritos")])
def test_a_batch_of_a_stream_is_parsed_once(spark, sf0001, batch):
    plan = batch(read_respostas(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
