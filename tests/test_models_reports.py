"""Edge cases of the models and reports on small tables built here."""

import pytest

from geomart.plans import checks, models, reports
from tests.helpers import write_tables

POP_SCHEMA = ("localidade_id string, localidade_nivel_nome string, localidade_nome string, "
              + ", ".join(f"serie_{y} string" for y in (2014, 2015, 2016, 2017, 2018, 2019, 2020, 2021, 2024)))
UF = "Unidade da Federação"


def pop_row(lid, name, level=UF, **cells):
    return (lid, level, name, *[cells.get(f"y{y}") for y in (2014, 2015, 2016, 2017, 2018, 2019, 2020, 2021, 2024)])


ESTADOS = ([(11, "AA", "Alfa", 1), (12, "BB", "Beta", 1), (13, "CC", "Beta", 2)],
           "estado_id long, estado_sigla string, estado_nome string, regiao_id long")
REGIOES = ([(1, "N", "Norte"), (2, "S", "Sul")], "regiao_id long, regiao_sigla string, regiao_nome string")


def test_fact_drops_null_cells_keeps_zero_and_other_levels_are_ignored(spark):
    pop = [pop_row("11", "Alfa", y2014="10", y2024="0"),
           pop_row("1", "País", level="País", y2014="..."),
           pop_row("12", "Beta", y2014=" 7 ")]
    folder = write_tables(spark, {"populacao": (pop, POP_SCHEMA)})
    rows = sorted(tuple(r) for r in models.fato_populacao_job(spark, folder).collect())
    assert rows == [(11, "Alfa", UF, 2014, 10), (11, "Alfa", UF, 2024, 0), (12, "Beta", UF, 2014, 7)]


def test_fact_fails_on_non_numeric_state_cell(spark):
    folder = write_tables(spark, {"populacao": ([pop_row("11", "Alfa", y2014="...")], POP_SCHEMA)})
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        models.fato_populacao_job(spark, folder).collect()


def test_reports_merge_namesakes_and_skip_unknown_states(spark):
    pop = [pop_row("11", "Alfa", y2014="100", y2024="150"),
           pop_row("12", "x", y2014="10", y2024="30"),
           pop_row("13", "y", y2024="5"),
           pop_row("99", "Unknown", y2014="1000", y2024="1000")]
    folder = write_tables(spark, {"populacao": (pop, POP_SCHEMA), "estados": ESTADOS, "regioes": REGIOES})
    by_state = [tuple(r) for r in reports.population_by_state(spark, folder, ano=2024).collect()]
    assert by_state == [("Alfa", 2024, 150), ("Beta", 2024, 35)]
    by_year = {r.ano: r.populacao_total for r in reports.population_by_year(spark, folder).collect()}
    assert by_year == {2014: 1110, 2024: 1185}
    growth = [tuple(r) for r in reports.population_growth(spark, folder).collect()]
    # Beta merges states 12 and 13: max per year, so 10 -> 30.
    assert growth == [("Alfa", 100, 150, 50), ("Beta", 10, 30, 20)]
    region = [tuple(r) for r in reports.population_by_region_year(spark, folder).collect()]
    assert region == [("Norte", 2014, 110), ("Norte", 2024, 180), ("Sul", 2024, 5)]


def test_growth_null_sorts_first(spark):
    pop = [pop_row("11", "Alfa", y2014="100", y2024="150"), pop_row("12", "Beta", y2024="30")]
    folder = write_tables(spark, {"populacao": (pop, POP_SCHEMA), "estados": ESTADOS})
    growth = [tuple(r) for r in reports.population_growth(spark, folder).collect()]
    assert growth == [("Beta", None, 30, None), ("Alfa", 100, 150, 50)]


MUN_SCHEMA = ("municipio_id long, municipio_nome string, microrregiao_id long, microrregiao_nome string, "
              "mesorregiao_id long, mesorregiao_nome string, mesorregiao_uf_id long, mesorregiao_uf_sigla string, "
              "mesorregiao_uf_nome string")


def mun(i, name, uf=11):
    return (i, name, 1, "m", 1, "m", uf, "AA", "Alfa")


def test_municipalities_sorted_under_unicode_collation(spark):
    folder = write_tables(spark, {"municipios": ([mun(1, "Zeta"), mun(2, "Água"), mun(3, "Bela"),
                                                  mun(4, "Sem UF", None)], MUN_SCHEMA),
                                  "estados": ESTADOS})
    names = [r.nome_municipio for r in reports.municipalities_of_state(spark, folder, "Alfa").collect()]
    assert names == ["Água", "Bela", "Zeta"]


def test_subdistrict_count_merges_namesakes_and_repeated_district_rows(spark):
    folder = write_tables(spark, {
        "municipios": ([mun(1, "Vila"), mun(2, "Vila"), mun(3, "Outra")], MUN_SCHEMA),
        "estados": ESTADOS,
        "distritos": ([(10, "d", 1, "Alfa"), (20, "e", 2, "Alfa"), (20, "e", 2, "Alfa"), (30, "f", 3, "Alfa")],
                      "distrito_id long, distrito_nome string, municipio_id long, "
                      "regiao_imediata_regiao_intermediaria_uf_nome string"),
        "subdistritos": ([(100, "a", 10, "Vila"), (101, "b", 20, "Vila"), (None, "c", 30, "Outra")],
                         "bairro_id long, bairro_nome string, distrito_id long, municipio_nome string"),
    })
    rows = [tuple(r) for r in reports.subdistrict_count_by_municipality(spark, folder, "Alfa").collect()]
    # District 20 appears twice, so its subdistrict counts twice; Outra only has a null id.
    assert rows == [("Vila", 3), ("Outra", 0)]


def test_unique_and_relationship_checks_count_exactly(spark):
    folder = write_tables(spark, {
        "regioes": ([(1, "a", "A"), (1, "a", "A"), (1, "b", "B"), (None, "c", "C"), (None, "d", "D")],
                    "regiao_id long, regiao_sigla string, regiao_nome string"),
        "estados": ([(11, "AA", "x", 1), (12, "BB", "y", 9), (13, "CC", "z", 9), (14, "DD", "w", None)],
                    "estado_id long, estado_sigla string, estado_nome string, regiao_id long"),
        "intermediarias": ([], "intermediaria_id long, intermediaria_nome string, uf_id long, uf_sigla string"),
        "imediatas": ([], "imediata_id long, imediata_nome string, regiao_intermediaria_id long, uf_sigla string, "
                          "uf_nome string"),
        "municipios": ([], MUN_SCHEMA),
        "distritos": ([], "distrito_id long, distrito_nome string, municipio_id long, "
                          "regiao_imediata_regiao_intermediaria_uf_nome string"),
        "subdistritos": ([], "bairro_id long, bairro_nome string, distrito_id long, municipio_nome string"),
    })
    uniq = [tuple(r) for r in checks.check_unique(spark, folder).collect()]
    assert uniq == [("dim_regiao", "id_regiao", 1, 3)]
    rel = [tuple(r) for r in checks.check_relationships(spark, folder).collect()]
    assert rel == [("dim_estado", "id_regiao", 9, 2)]


MUNI = "Município"


def meso_mun(i, meso, meso_name, uf=11):
    return (i, f"m{i}", 1, "micro", meso, meso_name, uf, "AA", "Alfa")


def test_mesoregion_totals_take_one_figure_per_municipality(spark):
    from geomart.plans import series
    pop = [pop_row("1", "m1", MUNI, y2024="100"), pop_row("1", "m1", MUNI, y2024="100"),  # repeated row
           pop_row("2", "m2", MUNI, y2024=" 50 "), pop_row("3", "m3", MUNI, y2024="..."),
           pop_row("4", "m4", MUNI, y2024="7"),  # no municipality row: no meso-region
           pop_row("11", "Alfa", UF, y2024="999")]
    muns = [meso_mun(1, 10, "Leste"), meso_mun(2, 10, "Leste"), meso_mun(3, 20, "Oeste"), meso_mun(2, 30, "Sul")]
    folder = write_tables(spark, {"populacao": (pop, POP_SCHEMA), "municipios": (muns, MUN_SCHEMA)})
    rows = {(r.id_mesorregiao, r.ano): (r.nome_mesorregiao, r.municipios, r.populacao)
            for r in series.population_by_mesoregion(spark, folder).collect()}
    assert rows == {(10, 2024): ("Leste", 2, 150), (30, 2024): ("Sul", 1, 50)}


def test_series_coverage_counts_missing_and_unusable_series(spark):
    from geomart.plans import series
    pop = [pop_row("1", "m1", MUNI, y2014="5"), pop_row("1", "m1", MUNI),
           pop_row("2", "m2", MUNI, y2024="-"), pop_row("9", "m9", MUNI, y2024="1")]
    muns = [mun(1, "a"), mun(1, "a"), mun(2, "b"), mun(3, "c"), mun(4, "d", 12), mun(5, "e", None)]
    folder = write_tables(spark, {"populacao": (pop, POP_SCHEMA), "municipios": (muns, MUN_SCHEMA)})
    rows = [tuple(r) for r in series.municipality_series_coverage(spark, folder).collect()]
    assert rows == [(11, 3, 2, 1, 1, 1 / 3), (12, 1, 0, 0, 1, 0.0)]


def test_municipal_growth_ranks_per_state_with_ties_and_gaps(spark):
    from geomart.plans import series
    pop = [pop_row("1", "m1", MUNI, y2014="10", y2024="30"), pop_row("1", "m1", MUNI, y2014="10", y2024="30"),
           pop_row("2", "m2", MUNI, y2014="5", y2024="25"),  # same growth as 1: the smaller id ranks first
           pop_row("3", "m3", MUNI, y2014="0", y2024="4"),  # no percentage from a zero start
           pop_row("4", "m4", MUNI, y2024="99"),  # no 2014 figure: left out
           pop_row("5", "m5", MUNI, y2014="50", y2024=" 40 ")]
    muns = [mun(1, "a"), mun(2, "b"), mun(3, "c"), mun(4, "d"), mun(5, "e"), mun(5, "e", 12)]
    folder = write_tables(spark, {"populacao": (pop, POP_SCHEMA), "municipios": (muns, MUN_SCHEMA)})
    rows = [tuple(r) for r in series.top_municipal_growth(spark, folder, k=3).collect()]
    assert rows == [(11, 1, 1, 10, 30, 20, 200.0), (11, 2, 2, 5, 25, 20, 400.0), (11, 3, 3, 0, 4, 4, None),
                    (12, 1, 5, 50, 40, -10, -20.0)]
    with pytest.raises(ValueError):
        series.top_municipal_growth(spark, folder, inicio=2022)
