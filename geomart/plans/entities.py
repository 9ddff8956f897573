"""The eight entities of the territorial API and their column contracts.

One :class:`Entity` per landing table drives extraction (JSON path -> flat column),
the quality gate (expected types), staging (contract columns) and the dimension
views (mart names), so those steps are data rather than one function per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import LongType, StringType, StructField, StructType

BIGINT = "bigint"
STRING = "string"

# Years published by the statistics service; 2022 and 2023 are not requested.
POPULATION_YEARS = (2014, 2015, 2016, 2017, 2018, 2019, 2020, 2021, 2024)

# Level names of the population series, as the service writes them.
LEVEL_COUNTRY = "País"
LEVEL_REGION = "Grande Região"
LEVEL_STATE = "Unidade da Federação"
LEVEL_MUNICIPALITY = "Município"

# Level ids of the country and region totals, dropped at extraction.
TOTAL_LEVEL_IDS = ("N1", "N2")

DEFAULT_BASE_URL = "https://dados.exemplo.test/api/v1/localidades"

# The statistics query for the yearly population of every level (country, regions,
# states, municipalities); the years are joined with an encoded "|".
DEFAULT_STATISTICS_URL = ("https://dados.exemplo.test/api/v3/agregados/4410/periodos/"
                          + "%7C".join(str(y) for y in POPULATION_YEARS)
                          + "/variaveis/7707?localidades=N1[all]|N2[all]|N3[all]|N6[all]")


@dataclass(frozen=True)
class Column:
    """A flat contract column: its name, type, JSON path in a record and mart name."""

    name: str
    dtype: str
    path: tuple[str, ...]
    mart: str | None = None


@dataclass(frozen=True)
class Entity:
    name: str
    columns: tuple[Column, ...]
    mart: str | None = None
    # URL suffix under the base; ``{id}`` is the parent key for fan-out entities.
    url: str | None = None
    parent: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([
            StructField(c.name, LongType() if c.dtype == BIGINT else StringType(), True) for c in self.columns
        ])

    @property
    def staging(self) -> str:
        return f"stg_{self.name}"

    @property
    def id_column(self) -> str:
        return self.columns[0].name


def _c(name, dtype, path, mart=None):
    return Column(name, dtype, tuple(path.split(".")), mart)


REGIOES = Entity("regioes", (
    _c("regiao_id", BIGINT, "id", "id_regiao"),
    _c("regiao_sigla", STRING, "sigla", "sigla_regiao"),
    _c("regiao_nome", STRING, "nome", "nome_regiao"),
), mart="dim_regiao", url="/regioes?orderBy=nome")

ESTADOS = Entity("estados", (
    _c("estado_id", BIGINT, "id", "id_estado"),
    _c("estado_sigla", STRING, "sigla", "sigla_estado"),
    _c("estado_nome", STRING, "nome", "nome_estado"),
    _c("regiao_id", BIGINT, "regiao.id", "id_regiao"),
), mart="dim_estado", url="/estados")

INTERMEDIARIAS = Entity("intermediarias", (
    _c("intermediaria_id", BIGINT, "id", "id_intermediaria"),
    _c("intermediaria_nome", STRING, "nome", "nome_intermediaria"),
    _c("uf_id", BIGINT, "UF.id", "id_uf"),
    _c("uf_sigla", STRING, "UF.sigla", "sigla_uf"),
), mart="dim_intermediaria", url="/estados/{id}/regioes-intermediarias", parent="estados")

IMEDIATAS = Entity("imediatas", (
    _c("imediata_id", BIGINT, "id", "id_imediata"),
    _c("imediata_nome", STRING, "nome", "nome_imediata"),
    _c("regiao_intermediaria_id", BIGINT, "regiao-intermediaria.id", "id_intermediaria"),
    _c("uf_sigla", STRING, "regiao-intermediaria.UF.sigla", "sigla_uf"),
    _c("uf_nome", STRING, "regiao-intermediaria.UF.nome", "nome_uf"),
), mart="dim_imediata", url="/estados/{id}/regioes-imediatas", parent="estados")

MUNICIPIOS = Entity("municipios", (
    _c("municipio_id", BIGINT, "id", "id_municipio"),
    _c("municipio_nome", STRING, "nome", "nome_municipio"),
    _c("microrregiao_id", BIGINT, "microrregiao.id", "id_microrregiao"),
    _c("microrregiao_nome", STRING, "microrregiao.nome", "nome_microrregiao"),
    _c("mesorregiao_id", BIGINT, "microrregiao.mesorregiao.id", "id_mesorregiao"),
    _c("mesorregiao_nome", STRING, "microrregiao.mesorregiao.nome", "nome_mesorregiao"),
    _c("mesorregiao_uf_id", BIGINT, "microrregiao.mesorregiao.UF.id", "id_uf"),
    _c("mesorregiao_uf_sigla", STRING, "microrregiao.mesorregiao.UF.sigla", "sigla_uf"),
    _c("mesorregiao_uf_nome", STRING, "microrregiao.mesorregiao.UF.nome", "nome_uf"),
), mart="dim_municipio", url="/estados/{id}/municipios", parent="estados")

DISTRITOS = Entity("distritos", (
    _c("distrito_id", BIGINT, "id", "id_distrito"),
    _c("distrito_nome", STRING, "nome", "nome_distrito"),
    _c("municipio_id", BIGINT, "municipio.id", "id_municipio"),
    _c("regiao_imediata_regiao_intermediaria_uf_nome", STRING,
       "municipio.regiao-imediata.regiao-intermediaria.UF.nome", "nome_uf"),
), mart="dim_distrito", url="/distritos")

SUBDISTRITOS = Entity("subdistritos", (
    _c("bairro_id", BIGINT, "id", "id_subdistrito"),
    _c("bairro_nome", STRING, "nome", "nome_subdistrito"),
    _c("distrito_id", BIGINT, "distrito.id", "id_distrito"),
    _c("municipio_nome", STRING, "distrito.municipio.nome", "nome_municipio"),
), mart="dim_subdistrito", url="/distritos/{id}/subdistritos", parent="distritos")

# Population series: paths are inside one element of resultados[].series[].
POPULACAO = Entity("populacao", (
    _c("localidade_id", STRING, "localidade.id"),
    _c("localidade_nivel_nome", STRING, "localidade.nivel.nome"),
    _c("localidade_nome", STRING, "localidade.nome"),
    *(Column(f"serie_{y}", STRING, ("serie", str(y))) for y in POPULATION_YEARS),
))

HIERARCHY = (REGIOES, ESTADOS, INTERMEDIARIAS, IMEDIATAS, MUNICIPIOS, DISTRITOS, SUBDISTRITOS)
ENTITIES = {e.name: e for e in (*HIERARCHY, POPULACAO)}


def entity(name: str) -> Entity:
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None


def population_columns(years=POPULATION_YEARS) -> list[str]:
    return ["localidade_id", "localidade_nivel_nome", "localidade_nome", *(f"serie_{y}" for y in years)]
