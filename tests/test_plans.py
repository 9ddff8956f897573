"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from geomart.plans import checks, extract, reports, series
from geomart.sources.tables import read_respostas


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_single_year_report_reads_only_that_year(spark, sf0001):
    text = plan(reports.population_by_state(spark, sf0001, ano=2024))
    assert "serie_2024" in text and "serie_2014" not in text


def test_fixed_size_dimensions_are_broadcast(spark, sf0001):
    assert plan(reports.population_by_region_year(spark, sf0001)).count("BroadcastExchange") >= 2


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf0001):
    text = plan(series.top_municipalities_by_population(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_subdistricts_are_counted_before_any_join(spark, sf0001):
    text = plan(reports.subdistrict_count_by_municipality(spark, sf0001, "x"))
    assert "partial_count(id_subdistrito" in text


def test_entity_filter_reaches_the_scan_and_bodies_parse_once(spark, sf0001):
    text = plan(extract.extract_entity(read_respostas(spark, sf0001), "subdistritos"))
    assert "EqualTo(entidade,subdistritos)" in text
    assert text.count("parseJson") == 1


def test_only_suspect_names_reach_the_normaliser(spark, sf0001):
    text = plan(checks.text_anomalies(spark, sf0001))
    for branch in text.split("ArrowEvalPython")[1:]:
        assert "RLIKE" in branch.split("FileScan")[0]
