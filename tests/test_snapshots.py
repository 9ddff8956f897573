"""Versions of several tables, the refresh that publishes them, and the reports kept from changes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from geomart.plans.entities import entity
from geomart.plans.extract import extract_entity
from geomart.plans.landing import ENTITY_ORDER
from geomart.plans.maintain import MaintainedReports, maintain_reports, report_lines
from geomart.plans.models import Marts
from geomart.plans.reports import population_by_region_year, population_by_state, population_by_year, population_growth
from geomart.plans.snapshot import SnapshotRefresh
from geomart.sources.snapshots import Conflict, SnapshotStore
from geomart.sources.tables import read_flat, read_respostas
from tests.oracle import rows_of

REPORTS = {f.__name__: f for f in (population_by_state, population_by_region_year, population_growth, population_by_year)}


def test_a_version_changes_all_tables_at_once_and_refuses_a_late_writer(spark, scratch):
    store, other = SnapshotStore(spark, scratch), SnapshotStore(spark, scratch)
    assert store.latest() == 0 and store.tables() == {}
    one = {t: store.write_aside(t, spark.range(1)) for t in "ab"}
    assert store.publish(one, 0) == 1
    new = store.write_aside("a", spark.range(2))
    assert store.read("a").count() == 1  # written, but not published
    late = other.write_aside("a", spark.range(3))
    assert store.publish({"a": new}, 1) == 2
    with pytest.raises(Conflict):
        other.publish({"a": late}, 1)
    assert [store.read(t).count() for t in "ab"] == [2, 1]
    assert store.read("a", 1).count() == 1 and store.versions() == [1, 2]


def by_hand(spark, tables, log):
    """Whole listings and kept rows, worked out in Python."""
    landed = {n: [tuple(r) for r in read_flat(spark, tables, n).select(entity(n).column_names).collect()] for n in ENTITY_ORDER}
    usable = {(r.entidade, r.url, r.pagina) for r in log.where("status = 200 and try_parse_json(corpo) is not null "
                                                               "and schema_of_variant(try_parse_json(corpo)) like 'ARRAY%'").collect()}
    whole = {}
    for r in log.select("entidade", "chave_pai", "url", "pagina").distinct().collect():
        key = (r.entidade, r.chave_pai)
        whole[key] = whole.get(key, True) and (r.entidade, r.url, r.pagina) in usable
    sigla = {r[1]: r[0] for r in landed["estados"]}
    key_at = {"intermediarias": lambda r: r[2], "municipios": lambda r: r[6], "subdistritos": lambda r: r[2], "imediatas": lambda r: sigla.get(r[3])}
    out, new = {}, {}
    for n in ("regioes", "estados", "distritos", "populacao", "intermediarias", "imediatas", "municipios", "subdistritos"):
        pages = log.where(F.col("entidade") == n)
        good = [k for (e, k), ok in whole.items() if e == n and ok]
        chosen = pages.where(F.col("chave_pai").isin(good) | (F.col("chave_pai").isNull() & F.lit(None in good)))
        got = [tuple(r) for r in extract_entity(chosen, n).collect()]
        key = key_at.get(n, lambda r: None)
        kept = [r for r in landed[n] if not whole.get((n, key(r)))]
        if n in key_at:
            kept = [r for r in kept if key(r) in {p[0] for p in new["distritos" if n == "subdistritos" else "estados"]}]
        new[n], out[n] = got + kept, (len(got) + len(kept), len(kept))
    return out, new


def test_failed_listings_keep_their_landed_rows(spark, sf0001, scratch):
    log = read_respostas(spark, sf0001)
    # One state's municipalities and the whole list of regions fail for good.
    log = log.withColumn("status", F.when((F.col("entidade") == "regioes") | ((F.col("entidade") == "municipios") & (F.col("chave_pai") % 10 == 1)), 500)
                         .otherwise(F.col("status")))
    job = SnapshotRefresh(spark, sf0001, scratch)
    got = {r.entidade: (r.linhas, r.mantidas) for r in job.run(log).collect()}
    want, rows = by_hand(spark, sf0001, log)
    assert got == want and got["regioes"][1] > 0 and got["municipios"][0] > got["municipios"][1] > 0
    for n in ENTITY_ORDER:
        assert sorted(map(repr, rows[n])) == sorted(repr(tuple(r)) for r in job.read(n).collect())
    assert job.store.read("listagens").where("not inteira and entidade = 'regioes'").count() == 1
    assert rows_of(job.read("regioes", 0)) == rows_of(read_flat(spark, sf0001, "regioes"))


def test_maintained_reports_equal_a_full_computation(spark, sf001, scratch):
    lines = maintain_reports(spark, sf001, scratch)
    log = read_respostas(spark, sf001)
    current = lambda name: extract_entity(log, name)
    for figure, source in (("anterior", sf001), ("atual", current)):
        full = report_lines({n: f(spark, source) for n, f in REPORTS.items()}, figure)
        keys = ["relatorio", "nome", "ano"]
        stored = {tuple(r) for r in lines.where(F.col(figure).isNotNull()).select(*keys, figure).collect()}
        assert stored == {tuple(r) for r in full.where(F.col(figure).isNotNull()).collect()}
    kept = MaintainedReports(spark, scratch)
    for name, df in kept.reports().items():
        assert rows_of(df) == rows_of(REPORTS[name](spark, current))
    again = maintain_reports(spark, sf001, scratch)
    assert kept.store.versions() == [1, 2] and again.where("not (anterior <=> atual)").count() == 0


def marts(spark, cells, regions=((1, "R1"), (2, "R2")), states=((11, "A", 1), (12, "A", 1), (21, "B", 2))):
    from geomart.plans.entities import LEVEL_STATE, population_columns
    rows = [(str(i), LEVEL_STATE, "x", *([None] * 9)) for i, _ in cells]
    rows = [(*r[:3], a, *([None] * 7), b) for r, (_, (a, b)) in zip(rows, cells)]
    tables = {"populacao": spark.createDataFrame(rows, ", ".join(f"{c} string" for c in population_columns())),
              "estados": spark.createDataFrame([(i, "s", n, r) for i, n, r in states], entity("estados").schema),
              "regioes": spark.createDataFrame([(i, "s", n) for i, n in regions], entity("regioes").schema)}
    return Marts(spark, tables.__getitem__)


def test_changes_in_any_table_reach_the_reports_and_a_bad_cell_none(spark, scratch):
    """Made-up states: two share a name, rows repeat, a maximum goes away, a state and a region are renamed."""
    kept = MaintainedReports(spark, scratch)
    steps = [marts(spark, [(11, ("5", "9")), (12, ("7", "8")), (12, ("7", "8")), (21, ("1", None)), (99, ("4", "4"))]),
             marts(spark, [(11, ("5", "9")), (21, ("1", "2")), (99, ("4", "4"))]),
             marts(spark, [(11, ("5", "9")), (21, ("1", "2"))], ((1, "R9"), (2, "R2"), (2, "R2")), ((11, "C", 2), (21, "B", 1)))]
    kept.start(steps[0])
    for version, step in enumerate(steps, 1):
        assert kept.apply(step) == version
        for name, df in kept.reports().items():
            assert rows_of(df) == rows_of(REPORTS[name](spark, step.tables))
    with pytest.raises(PySparkException):
        kept.apply(marts(spark, [(11, ("5", "many"))]))
    assert kept.store.latest() == 3
