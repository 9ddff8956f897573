"""Landing jobs: atomic publication, gate verdicts and a refresh that is stopped and resumed."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geomart.plans.entities import entity
from geomart.plans.landing import LandingArea, upsert_landing
from geomart.sources.tables import TableStore, read_respostas
from tests.oracle import rows_of


def test_table_store_keeps_previous_version_when_a_write_fails(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.write("t", spark.createDataFrame([(1,), (2,)], "x int"))
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.write("t", spark.createDataFrame([(7,)], "x int"))
    assert [r.x for r in store.read("t").collect()] == [7]


def test_failed_gate_keeps_previous_landing_file(spark, sf0001):
    prev = sf0001
    area = LandingArea(spark, tempfile.mkdtemp(prefix="area-", dir="/tmp"), previous=prev)
    resp = read_respostas(spark, sf0001)
    # Made up for the test: every region response replaced by one whose ids are quoted strings.
    broken = resp.withColumn("corpo", F.when(F.col("entidade") == "regioes",
                                             F.lit('[{"id": "1", "sigla": "AA", "nome": "A"}]'))
                             .otherwise(F.col("corpo")))
    result = {r.entidade: r for r in area.refresh(broken, entities=("regioes", "estados")).collect()}
    assert not result["regioes"].aprovado and result["estados"].aprovado
    assert rows_of(area.read("regioes")) == rows_of(spark.read.parquet(os.path.join(prev, "regioes.parquet")))


def test_land_raises_on_a_failed_gate_and_keeps_the_old_file(spark, sf0001):
    from geomart.plans.landing import GateFailed
    area = LandingArea(spark, tempfile.mkdtemp(prefix="area-", dir="/tmp"), previous=sf0001)
    good = spark.createDataFrame([(1, "AA", "Alfa"), (1, "AA", "Alfa"), (None, None, None)],
                                 "regiao_id long, regiao_sigla string, regiao_nome string")
    area.land("regioes", good)  # repeated and all-null rows only warn
    assert area.read("regioes").count() == 3
    with pytest.raises(GateFailed, match="coluna"):
        area.land("regioes", spark.createDataFrame([(1, "A")], "regiao_id long, REGIAO_SIGLA string"))
    with pytest.raises(GateFailed, match="tipo"):
        area.land("regioes", spark.createDataFrame([("1", "A", "x")],
                                                   "regiao_id string, regiao_sigla string, regiao_nome string"))
    with pytest.raises(GateFailed, match="vazio"):
        area.land("regioes", good.limit(0))
    with pytest.raises(ValueError):
        area.land("paises", good)
    assert area.read("regioes").count() == 3


def test_refresh_on_odd_rows_lands_what_extraction_gives(spark):
    from geomart.plans.extract import extract_entity
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    resp = read_respostas(spark, odd)
    area = LandingArea(spark, tempfile.mkdtemp(prefix="area-", dir="/tmp"), previous=odd)
    verdicts = {r.entidade: r for r in area.refresh(resp).collect()}
    for name, v in verdicts.items():
        extracted = extract_entity(resp, name)
        assert v.linhas == extracted.count()
        if v.aprovado:
            assert rows_of(area.read(name)) == rows_of(extracted)
        else:
            assert rows_of(area.read(name)) == rows_of(spark.read.parquet(os.path.join(odd, f"{name}.parquet")))
    # The report of pages without a usable exchange, against a direct grouping of the log.
    from geomart.operators.responses import pages_without_usable
    cols = ["entidade", "url", "pagina", "tentativas"]
    report = TableStore(spark, area.root + "/relatorios").read("paginas_sem_resposta")
    assert rows_of(report.select(*cols)) == rows_of(pages_without_usable(resp).select(*cols))


def test_a_merge_stores_landing_rows_without_field_types(spark, sf0001, scratch):
    upsert_landing(spark, sf0001, scratch)
    assert spark.read.parquet(f"{scratch}/_trabalho/distritos/*").columns == entity("distritos").column_names
