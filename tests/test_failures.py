"""Bodies, models and stores that must fail loudly, and reports against rows counted in Python."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geomart.functions.json import parse_array
from geomart.plans import landing, reports, series, territory
from geomart.sources.tables import TableStore, read_flat
from geomart.streaming import health, landing as stream_landing
from tests.oracle import rows_of


@pytest.mark.parametrize("body, size", [
    ("[]", 0), (' [1, {"a": [2]}]\n', 2), ('[{"id":1,"id":2}]', 1), ("[1] lixo", None), ("[1][2]", None), ("[1],[2]", None),
    ('{"a": 1}', None), ("[1", None), ("", None), ("null", None), ("7", None), ('[1],"x"', None), ('[1],"end of the body",null', None), (None, None)])
def test_only_a_whole_array_is_usable(spark, body, size):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(body,)], "b string").select(F.size(parse_array(F.col("b"))).alias("n"))
    assert df.first()["n"] == (size if size is not None else None)


def _tables(spark, source, target, name, df):
    for table in os.listdir(source):
        if table != f"{name}.parquet":
            os.symlink(os.path.join(source, table), os.path.join(target, table))
    df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_a_fact_that_cannot_be_read_keeps_the_old_view(spark, sf0001, scratch):
    first = {r.modelo: r.linhas for r in landing.build_warehouse(spark, sf0001).collect()}
    assert first["fato_populacao"] == spark.table("fato_populacao").count()
    pop = read_flat(spark, sf0001, "populacao")
    bad = pop.withColumn("serie_2015", F.when(F.col("localidade_nivel_nome") == "Unidade da Federação", "...").otherwise(F.col("serie_2015")))
    second = {r.modelo: r.linhas for r in landing.build_warehouse(spark, _tables(spark, sf0001, scratch, "populacao", bad)).collect()}
    assert second["fato_populacao"] is None and second["dim_estado"] == first["dim_estado"]
    assert len(spark.table("fato_populacao").collect()) == first["fato_populacao"]


def test_a_damaged_commit_record_is_an_error(spark, scratch):
    store = TableStore(spark, scratch, fallback="/nowhere")
    assert store.current_path("t") is None
    store.write("t", spark.range(1))
    folder = f"{scratch}/_commits/tabela=t/versao=99999999999999999999-x"
    os.makedirs(folder)
    with open(f"{folder}/part-0.json", "w") as f:
        f.write('{"caminho": ')
    with pytest.raises(Exception):
        store.read("t").count()


@pytest.mark.parametrize("job", [health.stream_response_health, stream_landing.stream_land_subdistritos])
def test_restartable_jobs_go_on_under_their_root(spark, sf0001, scratch, job):
    first = rows_of(job(spark, sf0001, root=scratch))
    assert rows_of(job(spark, sf0001, root=scratch)) == first and first


def test_counts_of_odd_names_and_cells(spark, scratch):
    spark.createDataFrame([(1, "", 5, "m"), (2, "a", 5, "m"), (3, None, 5, "m")],
                          "bairro_id long, bairro_nome string, distrito_id long, municipio_nome string").write.parquet(f"{scratch}/subdistritos.parquet")
    assert territory.approx_distinct_subdistrict_names(spark, scratch).first()["nomes"] == 2
    assert territory.approx_heavy_districts(spark, scratch, fracao=0.001).count() == 1
    assert spark.range(1).select(series.cell_kind(F.lit("9" * 40))).first()[0] == series.VALID_CELL


def test_reports_equal_counts_in_python(spark, sf001):
    read = lambda name: [r.asDict() for r in read_flat(spark, sf001, name).collect()]
    estados, municipios = read("estados"), read("municipios")
    copies = Counter((r["regiao_id"], r["regiao_nome"]) for r in read("regioes"))
    by_state, by_region = Counter(), Counter()
    for row in read("populacao"):
        if row["localidade_nivel_nome"] != "Unidade da Federação":
            continue
        for e in estados:
            if str(e["estado_id"]) != row["localidade_id"]:
                continue
            for year in (*range(2014, 2022), 2024):
                if (value := row[f"serie_{year}"]) is None:
                    continue
                if year == 2024:
                    by_state[e["estado_nome"]] += int(value)
                for region in copies:
                    if region[0] == e["regiao_id"]:
                        by_region[region[1], year] += int(value) * copies[region]
    assert {r.nome_estado: r.populacao_total for r in reports.population_by_state(spark, sf001).collect()} == by_state
    assert {(r.nome_regiao, r.ano): r.populacao_total for r in reports.population_by_region_year(spark, sf001).collect()} == by_region

    counted = Counter((e["estado_nome"], e["estado_sigla"]) for m in municipios for e in estados if m["mesorregiao_uf_id"] == e["estado_id"])
    got = {(r.nome_estado, r.sigla_estado): r.total_municipios for r in reports.municipality_count_by_state(spark, sf001).collect()}
    assert got == counted

    name, state = next((e["estado_nome"], e["estado_id"]) for e in estados if e["estado_id"] in {m["mesorregiao_uf_id"] for m in municipios})
    names, per_district, total = {}, Counter(s["distrito_id"] for s in read("subdistritos")), Counter()
    for m in municipios:
        if m["mesorregiao_uf_id"] == state:
            names.setdefault(m["municipio_id"], []).append(m["municipio_nome"])
    for d in read("distritos"):
        for municipality in names.get(d["municipio_id"], []):
            if per_district[d["distrito_id"]] and d["distrito_id"] is not None:
                total[municipality] += per_district[d["distrito_id"]]
    assert {r.nome_municipio: r.total_subdistritos for r in reports.subdistrict_count_by_municipality(spark, sf001, name).collect()} == total
