"""Properties: results do not depend on partitioning, and a hot district is handled whole."""

import pytest

from geomart.plans import reports, series, territory
from tests.helpers import write_tables
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("job", [reports.population_by_region_year,
                                 territory.territory_profile_by_state, reports.subdistrict_count_by_municipality,
                                 series.top_municipal_growth, series.population_by_mesoregion])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(job(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_a_district_holding_a_third_of_the_rows(spark):
    """Made-up tables where one district holds a third of all subdistrict rows."""
    sub_rows = [(i, f"b{i % 50}", 7 if i % 3 == 0 else 100 + i % 40, "Vila") for i in range(3000)]
    folder = write_tables(spark, {
        "subdistritos": (sub_rows, "bairro_id long, bairro_nome string, distrito_id long, municipio_nome string"),
        "distritos": ([(7, "Vila", 1, "Alfa")] + [(100 + j, f"d{j}", 1 + j % 3, "Alfa") for j in range(40)],
                      "distrito_id long, distrito_nome string, municipio_id long, "
                      "regiao_imediata_regiao_intermediaria_uf_nome string"),
        "municipios": ([(1, "Vila", 1, "m", 1, "m", 11, "AA", "Alfa"), (2, "Outra", 1, "m", 1, "m", 11, "AA", "Alfa"),
                        (3, "Mais", 1, "m", 1, "m", 11, "AA", "Alfa")],
                       "municipio_id long, municipio_nome string, microrregiao_id long, microrregiao_nome string, "
                       "mesorregiao_id long, mesorregiao_nome string, mesorregiao_uf_id long, "
                       "mesorregiao_uf_sigla string, mesorregiao_uf_nome string"),
        "estados": ([(11, "AA", "Alfa", 1)], "estado_id long, estado_sigla string, estado_nome string, regiao_id long"),
        "regioes": ([(1, "N", "Norte")], "regiao_id long, regiao_sigla string, regiao_nome string"),
        "intermediarias": ([], "intermediaria_id long, intermediaria_nome string, uf_id long, uf_sigla string"),
        "imediatas": ([], "imediata_id long, imediata_nome string, regiao_intermediaria_id long, uf_sigla string, "
                          "uf_nome string"),
        "populacao": ([], "localidade_id string, localidade_nivel_nome string, localidade_nome string, "
                          + ", ".join(f"serie_{y} string" for y in (2014, 2015, 2016, 2017, 2018, 2019, 2020,
                                                                     2021, 2024))),
        "respostas": ([], "resposta_id long, entidade string, url string, chave_pai long, pagina int, "
                          "recebido_em timestamp, status int, corpo string, erro string"),
    })
    top = [tuple(r) for r in territory.top_districts_by_subdistricts(spark, folder, k=1).collect()]
    assert top == [(1, 7, 1000, 1000 / 3000)]
    heavy = {r.distrito_id: r.linhas_estimadas for r in territory.approx_heavy_districts(spark, folder).collect()}
    assert heavy[7] == 1000
    assert_same(reports.subdistrict_count_by_municipality(spark, folder, "Alfa"), folder, """
        select m.municipio_nome, count(s.bairro_id) from subdistritos s
        join distritos d on s.distrito_id = d.distrito_id join municipios m on d.municipio_id = m.municipio_id
        join estados e on m.mesorregiao_uf_id = e.estado_id where e.estado_nome = 'Alfa'
        group by m.municipio_nome""")
    assert territory.territory_paths(spark, folder).count() == 3000


def test_a_meso_region_holding_a_third_of_the_municipalities(spark):
    """Made-up tables where one meso-region holds a third of all municipalities and their series rows."""
    years = (2014, 2015, 2016, 2017, 2018, 2019, 2020, 2021, 2024)
    muns = [(i, f"m{i}", 1, "micro", 5 if i % 3 == 0 else 10 + i % 20, "meso", 11, "AA", "Alfa") for i in range(900)]
    pop = [(str(i), "Município", f"m{i}", *[str(i + y) for y in years]) for i in range(900)]
    folder = write_tables(spark, {
        "municipios": (muns, "municipio_id long, municipio_nome string, microrregiao_id long, microrregiao_nome string, "
                             "mesorregiao_id long, mesorregiao_nome string, mesorregiao_uf_id long, "
                             "mesorregiao_uf_sigla string, mesorregiao_uf_nome string"),
        "populacao": (pop, "localidade_id string, localidade_nivel_nome string, localidade_nome string, "
                           + ", ".join(f"serie_{y} string" for y in years)),
    })
    want = {}
    for m in muns:
        i, meso = m[0], m[4]
        for y in years:
            n, total = want.get((meso, y), (0, 0))
            want[(meso, y)] = (n + 1, total + i + y)
    got = {(r.id_mesorregiao, r.ano): (r.municipios, r.populacao)
           for r in series.population_by_mesoregion(spark, folder).collect()}
    assert got == want
    assert got[(5, 2024)][0] == 300


def test_a_state_holding_a_third_of_the_municipalities(spark):
    """Made-up tables where one state holds a third of all municipalities; growth top-k and coverage by brute force."""
    years = (2014, 2015, 2016, 2017, 2018, 2019, 2020, 2021, 2024)
    muns = [(i, f"m{i}", 1, "micro", 1, "meso", 11 if i % 3 == 0 else 12 + i % 5, "AA", "Alfa") for i in range(600)]
    # Every seventh municipality has no series row; every fifth has no 2014 figure.
    pop = [(str(i), "Município", f"m{i}", *[None if (y == 2014 and i % 5 == 0) else str((i * 37) % 101 + y)
                                            for y in years])
           for i in range(600) if i % 7]
    folder = write_tables(spark, {
        "municipios": (muns, "municipio_id long, municipio_nome string, microrregiao_id long, microrregiao_nome string, "
                             "mesorregiao_id long, mesorregiao_nome string, mesorregiao_uf_id long, "
                             "mesorregiao_uf_sigla string, mesorregiao_uf_nome string"),
        "populacao": (pop, "localidade_id string, localidade_nivel_nome string, localidade_nome string, "
                           + ", ".join(f"serie_{y} string" for y in years)),
    })
    by_state = {}
    for m in muns:
        by_state.setdefault(m[6], []).append(m[0])
    want_top = []
    for uf in sorted(by_state):
        grown = [((i * 37) % 101 + 2024 - ((i * 37) % 101 + 2014), i) for i in by_state[uf] if i % 7 and i % 5]
        for pos, (g, i) in enumerate(sorted(grown, key=lambda t: (-t[0], t[1]))[:10], start=1):
            want_top.append((uf, pos, i, g))
    got_top = [(r.id_estado, r.posicao, r.id_municipio, r.crescimento)
               for r in series.top_municipal_growth(spark, folder).collect()]
    assert got_top == want_top
    want_cov = [(uf, len(ids), sum(1 for i in ids if i % 7)) for uf, ids in sorted(by_state.items())]
    got_cov = [(r.id_estado, r.municipios, r.com_serie)
               for r in series.municipality_series_coverage(spark, folder).collect()]
    assert got_cov == want_cov
    assert got_cov[0] == (11, 200, sum(1 for i in range(0, 600, 3) if i % 7))
