"""What refreshes changed, the municipality bridge and the marts without defects."""

import datetime

from geomart.plans import bridge, checks, history, quarantine
from geomart.sources.tables import TableStore
from tests.oracle import assert_same

VERSION = "entidade string, id long, nome string, id_pai long"
DAY = datetime.date(2024, 5, 2)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_revisions_and_bridge_match_reference_sql(spark, sf001):
    revisions = history.population_revisions(spark, sf001)
    assert revisions.count() > 0
    assert_same(revisions, sf001, history.POPULATION_REVISIONS_SQL)
    assert_same(bridge.bridge_municipio_imediata(spark, sf001), sf001, bridge.BRIDGE_MUNICIPIO_IMEDIATA_SQL)


def test_versions_end_when_replaced_or_surely_gone(spark):
    known = spark.createDataFrame(
        [("municipios", 1, "Old", 11, None, None), ("municipios", 2, "Same", None, None, None),
         ("municipios", 3, "Gone", 11, None, None), ("distritos", 4, "Absent", 1, None, None),
         ("distritos", 5, None, 1, None, None)], VERSION + ", desde date, ate date")
    current = spark.createDataFrame([("municipios", 1, "New", 11), ("municipios", 2, "Same", None), ("distritos", 5, "Named", 1)], VERSION)
    once = history.updated_history(known, current, ["municipios"], DAY)
    assert rows(once) == sorted([
        ("municipios", 1, "Old", 11, None, DAY), ("municipios", 1, "New", 11, DAY, None), ("municipios", 2, "Same", None, None, None),
        ("municipios", 3, "Gone", 11, None, DAY), ("distritos", 4, "Absent", 1, None, None),
        ("distritos", 5, None, 1, None, DAY), ("distritos", 5, "Named", 1, DAY, None)], key=str)
    assert rows(history.updated_history(once, current, ["municipios"], DAY)) == rows(once)


def test_history_is_stored_and_repeating_a_refresh_changes_nothing(spark, sf0001, scratch):
    once = rows(history.territory_history(spark, sf0001, scratch))
    assert {r[0] for r in once} == set(history.PARENTS)
    assert any(r[4] for r in once) and any(r[5] for r in once)
    assert len({r[:4] for r in once}) == len(once)
    assert rows(history.territory_history(spark, sf0001, scratch)) == once


def test_a_row_is_set_aside_for_its_first_reason(spark):
    table = spark.createDataFrame([(1, "a", 7)] * 3 + [(2, "b", 7), (2, "c", 7), (2, "c", 7), (3, None, 7), (3, None, 7), (3, "d", 7),
                                                       (4, "e", 8), (4, "e", 8), (None, "f", 7)], "id long, name string, up long")
    parents = spark.createDataFrame([(7,)], "up long")
    assert rows(quarantine.judged_rows(table, "id", "up", parents).select("id", "name", "motivo", "linhas")) == sorted([
        (1, "a", None, 1), (1, "a", "copia", 2), (2, "b", "id_repetido", 1), (2, "c", "id_repetido", 1), (2, "c", "copia", 1),
        (3, None, "nulo", 2), (3, "d", None, 1), (4, "e", "orfao", 1), (4, "e", "copia", 1), (None, "f", "nulo", 1)], key=str)
    assert quarantine.judged_rows(table, key="up", parent_ids=parents).where("motivo is null").count() == 7


def test_published_marts_pass_every_check_and_no_row_is_lost(spark, sf0001, scratch):
    aside = {}
    for r in quarantine.quarantine_marts(spark, sf0001, scratch).collect():
        aside[r["modelo"]] = aside.get(r["modelo"], 0) + r["linhas"]
    store, marts = TableStore(spark, scratch), checks.Marts(spark, sf0001)
    assert checks.constraint_tests(store.read).where("not aprovado").count() == 0
    for name in checks.NOT_NULL_MODELS:
        assert store.read(name).count() + aside.get(name, 0) == marts.model(name).count(), name
    assert aside["dim_regiao"] >= 1
