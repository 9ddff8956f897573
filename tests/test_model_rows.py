"""Rows of the models and of two reports against plain Python over the flat tables."""

import pytest

from geomart.plans import models, reports
from geomart.plans.entities import HIERARCHY, LEVEL_MUNICIPALITY, LEVEL_STATE, POPULATION_YEARS, entity
from geomart.sources.tables import read_flat


def plain(spark, tables, name):
    return [r.asDict() for r in read_flat(spark, tables, name).collect()]


def in_order(rows):
    return sorted(map(repr, rows))


@pytest.mark.parametrize("name", [e.name for e in HIERARCHY] + ["populacao"])
def test_staging_keeps_every_row_and_the_contract_columns(spark, sf0001, name):
    df = getattr(models, f"stg_{name}")(spark, sf0001)
    assert df.columns == entity(name).column_names
    assert in_order(tuple(r) for r in df.collect()) == in_order(tuple(r[c] for c in df.columns) for r in plain(spark, sf0001, name))


@pytest.mark.parametrize("ent", HIERARCHY, ids=lambda e: e.mart)
def test_dimensions_rename_only(spark, sf0001, ent):
    df = getattr(models, ent.mart)(spark, sf0001)
    assert df.columns == [c.mart for c in ent.columns]
    assert in_order(tuple(r) for r in df.collect()) == in_order(tuple(r[c.name] for c in ent.columns) for r in plain(spark, sf0001, ent.name))


def test_municipal_fact_holds_the_valid_cells(spark, sf0001):
    want = []
    for r in plain(spark, sf0001, "populacao"):
        if r["localidade_nivel_nome"] == LEVEL_MUNICIPALITY and r["localidade_id"].isdecimal():
            cells = [(y, (r[f"serie_{y}"] or "").strip()) for y in POPULATION_YEARS]
            want += [(int(r["localidade_id"]), r["localidade_nome"], y, int(v)) for y, v in cells if v.isdecimal()]
    assert in_order(tuple(r) for r in models.fato_populacao_municipio(spark, sf0001).collect()) == in_order(want) and want


def test_growth_and_municipalities_of_a_state(spark, sf001):
    states = plain(spark, sf001, "estados")
    names = {r["estado_id"]: r["estado_nome"] for r in states}
    largest = {}
    for r in plain(spark, sf001, "populacao"):
        if r["localidade_nivel_nome"] == LEVEL_STATE and int(r["localidade_id"]) in names:
            for year in (2014, 2024):
                if r[f"serie_{year}"] is not None:
                    pair = largest.setdefault(names[int(r["localidade_id"])], {})
                    pair[year] = max(pair.get(year, 0), int(r[f"serie_{year}"]))
    want = [(n, p.get(2014), p.get(2024), p[2024] - p[2014] if len(p) == 2 else None) for n, p in largest.items()]
    assert in_order(tuple(r) for r in reports.population_growth(spark, sf001).collect()) == in_order(want)
    name = states[3]["estado_nome"]
    own = {r["estado_id"] for r in states if r["estado_nome"] == name}
    want = [(r["municipio_id"], r["municipio_nome"]) for r in plain(spark, sf001, "municipios") if r["mesorregiao_uf_id"] in own]
    assert in_order(tuple(r) for r in reports.municipalities_of_state(spark, sf001, name).collect()) == in_order(want) and want
