"""Numbers in response bodies keep their characters and their JSON type (bodies are made up for the test)."""

import json

from pyspark.sql import functions as F

from geomart.operators.responses import parse_response_records
from geomart.plans.extract import extract_entity
from geomart.plans.extraction import extract_distritos, extract_populacao
from geomart.plans.landing import LandingArea, dq_dominant_type
from geomart.sources.tables import RESPOSTAS_SCHEMA, read_respostas

NUMBERS = ["1.50", "1.0", "1e3", "-0", "1E-2", "12345678901234567890", "-9223372036854775808", "0.10", "7", "-12"]


def log(spark, folder, bodies, name="distritos"):
    rows = [(k, name, f"u{k}", None, 1, None, 200, b, None) for k, b in enumerate(bodies)]
    (spark.createDataFrame(rows, RESPOSTAS_SCHEMA).withColumn("recebido_em", F.lit("2026-01-01").cast("timestamp"))
     .write.parquet(f"{folder}/respostas.parquet"))
    return read_respostas(spark, folder)


def test_text_columns_keep_a_numbers_characters(spark, scratch):
    body = "[" + ", ".join(f'{{"id": {n}, "nome": {n} , "x": "1.5 \\" 2.50, {n}"}}' for n in NUMBERS) + "]"
    rows = extract_entity(log(spark, scratch, [body]), "distritos").collect()
    assert [r.distrito_nome for r in rows] == NUMBERS
    assert [r.distrito_id for r in rows] == [None, None, None, 0, None, None, -9223372036854775808, None, 7, -12]
    records = parse_response_records(read_respostas(spark, scratch)).orderBy("posicao").collect()
    assert [json.loads(r.registro, parse_int=str, parse_float=str) for r in records] == json.loads(body, parse_int=str, parse_float=str)


def test_text_that_is_no_json_stays_unusable(spark, scratch):
    bad = ["[1.5.2]", "[01.5]", "[1.5 2.5]", "[1.]", "[-]", "[1.5", '["1.5]', "[1e]", "[.5]", "[--1.5]", "[1.5]x"]
    good = ["[1.5]", "[]", '["\\\\", 1.5]', "[ -1.5e+10 ]"]
    assert extract_entity(log(spark, scratch, bad + good), "distritos").count() == 4


def test_a_number_without_fraction_or_exponent_is_an_integer_at_any_length(spark, scratch):
    ids = ["12345678901234567890"] * 3 + ["1.0", "1e2", '"7"', "null", "true"]
    log(spark, scratch, ["[" + ",".join(f'{{"id": {i}, "nome": "n"}}' for i in ids) + "]"])
    got = {r.campo: (r.dominante, r.contagem, r.outros, r.aprovado) for r in dq_dominant_type(spark, scratch).where("entidade = 'distritos'").collect()}
    assert got == {"distrito_id": ("integer", 3, 4, True), "distrito_nome": ("string", 8, 0, True),
                   "municipio_id": (None, 0, 0, False), "regiao_imediata_regiao_intermediaria_uf_nome": (None, 0, 0, False)}


def test_an_extraction_lands_only_what_passes_its_gate(spark, scratch):
    place = '{"id": %s, "nome": "n", "municipio": {"id": 1, "regiao-imediata": {"regiao-intermediaria": {"UF": {"nome": "u"}}}}}'
    for name, ids, landed in (("good", ["1", "2"], [1, 2]), ("bad", ['"1"', '"2"'], [9])):
        folder = f"{scratch}/{name}"
        log(spark, folder, ["[" + ",".join(place % i for i in ids) + "]", "cut off"])
        (spark.createDataFrame([(9, "old", 1, "u")], "distrito_id long, distrito_nome string, municipio_id long, "
                               "regiao_imediata_regiao_intermediaria_uf_nome string").write.parquet(f"{folder}/distritos.parquet"))
        assert extract_distritos(spark, folder, f"{folder}/run").count() == 2
        area = LandingArea(spark, f"{folder}/run", previous=folder)
        assert sorted(r.distrito_id for r in area.read("distritos").collect()) == landed
        assert [r.url for r in area.reports.read("paginas_sem_resposta").collect()] == ["u1"]
    assert extract_populacao(spark, f"{scratch}/good").count() == 0
