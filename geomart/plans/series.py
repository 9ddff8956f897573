"""Analyses of the population series: completeness, consistency, outliers, trends.

Municipality series rows carry a text cell per year; a cell is valid when, trimmed,
it is a non-empty run of digits. A municipality series row belongs to every state
that the municipality table assigns its id to, so links come from ``municipios``
as distinct ``(id text, state)`` pairs: that table grows with the data, so the join
is left to Spark's size-checked strategy instead of a forced broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.text import digits_value, is_digits, is_unavailable
from geomart.operators.reshape import unpivot_years
from geomart.plans.entities import LEVEL_MUNICIPALITY, LEVEL_REGION, LEVEL_STATE, POPULATION_YEARS
from geomart.plans.models import MARTS_SQL, Marts
from geomart.sources.tables import read_flat

YEARS_SQL = ", ".join(f"({y}, serie_{y})" for y in POPULATION_YEARS)


def municipal_cells(populacao: DataFrame, years=POPULATION_YEARS) -> DataFrame:
    """Valid municipality cells as ``(localidade_id, ano, valor bigint)``, repeats kept."""
    rows = populacao.where(F.col("localidade_nivel_nome") == LEVEL_MUNICIPALITY)
    long = unpivot_years(rows, ["localidade_id"], years, value="celula")
    return (long.withColumn("valor", digits_value(F.col("celula")))
            .where(F.col("valor").isNotNull()).drop("celula"))


def state_links(municipios: DataFrame) -> DataFrame:
    """Distinct ``(localidade_id, id_estado)``: a municipality id in plain decimal and its state."""
    return (municipios.where(F.col("municipio_id").isNotNull() & F.col("mesorregiao_uf_id").isNotNull())
            .select(F.col("municipio_id").cast("string").alias("localidade_id"),
                    F.col("mesorregiao_uf_id").alias("id_estado"))
            .distinct())


# Kinds of a population cell, as counted by the completeness report.
NULL_CELL, UNAVAILABLE_CELL, VALID_CELL, MALFORMED_CELL = 0, 1, 2, 3


def cell_kind(c):
    """The kind of one cell: null, not-available marker, valid count or malformed text."""
    return (F.when(c.isNull(), NULL_CELL).when(is_unavailable(c), UNAVAILABLE_CELL)
            .when(is_digits(c), VALID_CELL).otherwise(MALFORMED_CELL))


def population_missing_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Null, not-available, valid and malformed cells per level and year.

    Each wide row's cells are classified before the unpivot, so the text tests run
    in the scan's projection and only small integer kinds are expanded per year.
    """
    pop = read_flat(spark, tables, "populacao")
    kinds = pop.select("localidade_nivel_nome",
                       *[cell_kind(F.col(f"serie_{y}")).alias(f"serie_{y}") for y in POPULATION_YEARS])
    long = kinds.unpivot(["localidade_nivel_nome"], [f"serie_{y}" for y in POPULATION_YEARS], "coluna", "tipo")
    return (long.withColumn("ano", F.substring_index("coluna", "_", -1).cast("int"))
            .groupBy(F.col("localidade_nivel_nome").alias("nivel"), "ano")
            .agg(F.count(F.lit(1)).alias("celulas"),
                 F.count_if(F.col("tipo") == NULL_CELL).alias("nulas"),
                 F.count_if(F.col("tipo") == UNAVAILABLE_CELL).alias("indisponiveis"),
                 F.count_if(F.col("tipo") == VALID_CELL).alias("validas"),
                 F.count_if(F.col("tipo") == MALFORMED_CELL).alias("invalidas"))
            .orderBy("nivel", "ano"))


_TRIM_SQL = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
_VALID_SQL = "case when regexp_matches(" + _TRIM_SQL + ", '^[0-9]+$') then cast(" + _TRIM_SQL + " as bigint) end"

POPULATION_MISSING_CELLS_SQL = f"""
with c as (select p.localidade_nivel_nome as nivel, y.ano, y.celula
           from populacao p, lateral (values {YEARS_SQL}) y(ano, celula))
select nivel, ano, count(*) as celulas,
       count(*) filter (where celula is null) as nulas,
       count(*) filter (where {_TRIM_SQL.format(c='celula')} in ('...', '-')) as indisponiveis,
       count(*) filter (where {_VALID_SQL.format(c='celula')} is not null) as validas,
       count(*) filter (where celula is not null and {_TRIM_SQL.format(c='celula')} not in ('...', '-')
                        and {_VALID_SQL.format(c='celula')} is null) as invalidas
from c group by nivel, ano
"""

_MUNI_CELLS_SQL = f"""
muni_cells as (
  select p.localidade_id, y.ano, {_VALID_SQL.format(c='y.celula')} as valor
  from populacao p, lateral (values {YEARS_SQL}) y(ano, celula)
  where p.localidade_nivel_nome = '{LEVEL_MUNICIPALITY}' and {_VALID_SQL.format(c='y.celula')} is not null),
links as (
  select distinct cast(municipio_id as varchar) as localidade_id, mesorregiao_uf_id as id_estado
  from municipios where municipio_id is not null and mesorregiao_uf_id is not null)"""


def population_municipal_vs_state(spark: SparkSession, tables: str) -> DataFrame:
    """Per state and year: the state's own figure against the sum of its municipalities."""
    pop = read_flat(spark, tables, "populacao")
    state_rows = pop.where(F.col("localidade_nivel_nome") == LEVEL_STATE)
    state = (unpivot_years(state_rows, ["localidade_id"], POPULATION_YEARS, value="celula")
             .withColumn("valor", digits_value(F.col("celula")))
             .where(F.col("valor").isNotNull())
             .withColumn("id_estado", F.col("localidade_id").try_cast("bigint"))
             .where(F.col("id_estado").isNotNull())
             .groupBy("id_estado", "ano").agg(F.sum("valor").cast("bigint").alias("populacao_estado")))
    # Cells are summed per municipality id before the link join, so the join sees one
    # row per (id, year) however many repeated series rows an id has.
    per_id = (municipal_cells(pop).groupBy("localidade_id", "ano")
              .agg(F.sum("valor").alias("s"), F.count(F.lit(1)).alias("n")))
    links = state_links(read_flat(spark, tables, "municipios"))
    muni = (per_id.join(links, "localidade_id")
            .groupBy("id_estado", "ano")
            .agg(F.sum("s").cast("bigint").alias("soma_municipios"),
                 F.sum("n").cast("bigint").alias("linhas_municipios")))
    out = state.join(muni, ["id_estado", "ano"], "full")
    return (out.select("id_estado", "ano", "populacao_estado",
                       F.coalesce("soma_municipios", F.lit(0)).cast("bigint").alias("soma_municipios"),
                       F.coalesce("linhas_municipios", F.lit(0)).cast("bigint").alias("linhas_municipios"))
            .withColumn("cobertura", F.when(F.col("populacao_estado") != 0,
                                            F.col("soma_municipios") / F.col("populacao_estado")))
            .orderBy("id_estado", "ano"))


POPULATION_MUNICIPAL_VS_STATE_SQL = f"""
with {_MUNI_CELLS_SQL.strip()},
state as (
  select try_cast(p.localidade_id as bigint) as id_estado, y.ano, sum({_VALID_SQL.format(c='y.celula')}) as populacao_estado
  from populacao p, lateral (values {YEARS_SQL}) y(ano, celula)
  where p.localidade_nivel_nome = '{LEVEL_STATE}' and {_VALID_SQL.format(c='y.celula')} is not null
    and try_cast(p.localidade_id as bigint) is not null
  group by 1, 2),
muni as (
  select l.id_estado, c.ano, sum(c.valor) as soma, count(*) as n
  from muni_cells c join links l on c.localidade_id = l.localidade_id group by 1, 2)
select coalesce(s.id_estado, m.id_estado) as id_estado, coalesce(s.ano, m.ano) as ano,
       cast(s.populacao_estado as bigint) as populacao_estado,
       cast(coalesce(m.soma, 0) as bigint) as soma_municipios,
       cast(coalesce(m.n, 0) as bigint) as linhas_municipios,
       case when s.populacao_estado <> 0 then coalesce(m.soma, 0) / s.populacao_estado end as cobertura
from state s full join muni m on s.id_estado = m.id_estado and s.ano = m.ano
"""


def top_municipalities_by_population(spark: SparkSession, tables: str, ano: int = 2024, k: int = 10) -> DataFrame:
    """The k most populous municipalities of every state in one year.

    ``row_number() <= k`` lets Spark keep only each partition's top k per state
    before the shuffle (a window group limit), so a state with millions of
    municipalities never sorts them all in one task.
    """
    pop = read_flat(spark, tables, "populacao")
    value = digits_value(F.col(f"serie_{ano}"))
    per_id = (pop.where(F.col("localidade_nivel_nome") == LEVEL_MUNICIPALITY)
              .select("localidade_id", value.alias("populacao"))
              .where(F.col("populacao").isNotNull())
              .groupBy("localidade_id").agg(F.max("populacao").alias("populacao")))
    links = state_links(read_flat(spark, tables, "municipios"))
    ranked = (per_id.join(links, "localidade_id")
              .select("id_estado", F.col("localidade_id").cast("bigint").alias("id_municipio"), "populacao"))
    w = Window.partitionBy("id_estado").orderBy(F.col("populacao").desc(), F.col("id_municipio"))
    return (ranked.withColumn("posicao", F.row_number().over(w).cast("int"))
            .where(F.col("posicao") <= k)
            .select("id_estado", "posicao", "id_municipio", "populacao")
            .orderBy("id_estado", "posicao"))


TOP_MUNICIPALITIES_BY_POPULATION_SQL = f"""
with links as (
  select distinct cast(municipio_id as varchar) as localidade_id, mesorregiao_uf_id as id_estado
  from municipios where municipio_id is not null and mesorregiao_uf_id is not null),
v as (
  select localidade_id, max({_VALID_SQL.format(c='serie_2024')}) as populacao
  from populacao where localidade_nivel_nome = '{LEVEL_MUNICIPALITY}'
  group by localidade_id having max({_VALID_SQL.format(c='serie_2024')}) is not null),
r as (
  select l.id_estado, cast(v.localidade_id as bigint) as id_municipio, v.populacao,
         row_number() over (partition by l.id_estado order by v.populacao desc, cast(v.localidade_id as bigint)) as posicao
  from v join links l on v.localidade_id = l.localidade_id)
select id_estado, cast(posicao as int) as posicao, id_municipio, populacao from r where posicao <= 10
"""

# Adjacent published years: 2021 is followed by 2024.
YEAR_PAIRS = tuple(zip(POPULATION_YEARS[:-1], POPULATION_YEARS[1:]))


def population_jump_outliers(spark: SparkSession, tables: str, limiar: float = 0.5) -> DataFrame:
    """Municipality series steps between adjacent published years whose relative change exceeds ``limiar``.

    A row's pairs are built as an array and exploded in the same projection: one
    scan, no shuffle.
    """
    pop = read_flat(spark, tables, "populacao").where(F.col("localidade_nivel_nome") == LEVEL_MUNICIPALITY)
    pairs = F.array(*[
        F.struct(F.lit(a).alias("ano_inicial"), F.lit(b).alias("ano_final"),
                 digits_value(F.col(f"serie_{a}")).alias("valor_inicial"),
                 digits_value(F.col(f"serie_{b}")).alias("valor_final"))
        for a, b in YEAR_PAIRS])
    steps = pop.select("localidade_id", F.inline(pairs))
    steps = steps.where(F.col("valor_inicial").isNotNull() & F.col("valor_final").isNotNull()
                        & (F.col("valor_inicial") > 0))
    var = (F.col("valor_final") - F.col("valor_inicial")) / F.col("valor_inicial")
    return (steps.withColumn("variacao", var.cast("double"))
            .where(F.abs(F.col("variacao")) > limiar)
            .select("localidade_id", F.col("ano_inicial").cast("int"), F.col("ano_final").cast("int"),
                    "valor_inicial", "valor_final", "variacao"))


POPULATION_JUMP_OUTLIERS_SQL = """
with s as (
""" + "\n  union all\n".join(
    f"  select localidade_id, {a} as ano_inicial, {b} as ano_final, "
    f"{_VALID_SQL.format(c=f'serie_{a}')} as valor_inicial, {_VALID_SQL.format(c=f'serie_{b}')} as valor_final "
    f"from populacao where localidade_nivel_nome = '{LEVEL_MUNICIPALITY}'"
    for a, b in YEAR_PAIRS) + """)
select localidade_id, ano_inicial, ano_final, valor_inicial, valor_final,
       (valor_final - valor_inicial)::double / valor_inicial as variacao
from s
where valor_inicial is not null and valor_final is not null and valor_inicial > 0
  and abs((valor_final - valor_inicial)::double / valor_inicial) > 0.5
"""


def approx_median_municipal_population(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median municipality population per state and year.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    n / accuracy) that merges across partitions, so a state with any number of
    municipalities costs one small summary per partition.
    """
    pop = read_flat(spark, tables, "populacao")
    links = state_links(read_flat(spark, tables, "municipios"))
    cells = municipal_cells(pop).join(links, "localidade_id")
    return (cells.groupBy("id_estado", "ano")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("valor", 0.5, accuracy).cast("bigint").alias("mediana"))
            .orderBy("id_estado", "ano"))


def _state_year_values(fato: DataFrame) -> DataFrame:
    return fato.groupBy("id_estado", "ano").agg(F.sum("populacao").alias("v"))


def population_trend_forecast(spark: SparkSession, tables: str, anos=(2022, 2023, 2025)) -> DataFrame:
    """Least-squares straight line per state over its published years, evaluated at ``anos``.

    The fit needs only five sums per state, so it is one aggregation; years are
    centred on 2000 to keep the sums well conditioned.
    """
    pts = _state_year_values(Marts(spark, tables).fato_populacao)
    x = (F.col("ano") - 2000).cast("double")
    y = F.col("v").cast("double")
    fit = (pts.groupBy("id_estado")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
           .where(F.col("n") >= 2))
    b = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") ** 2)
    fit = fit.withColumn("b", b).withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
    years = F.explode(F.array(*[F.lit(int(a)) for a in anos]))
    return (fit.select("id_estado", "a", "b", "n", years.alias("ano"))
            .select("id_estado", F.col("ano").cast("int"),
                    (F.col("a") + F.col("b") * (F.col("ano") - 2000)).alias("previsto"),
                    F.col("n").cast("int").alias("anos_usados"))
            .orderBy("id_estado", "ano"))


POPULATION_TREND_FORECAST_SQL = MARTS_SQL + """,
p as (select id_estado, ano, sum(populacao) as v from fato_populacao group by 1, 2),
f as (select id_estado, count(*) as n, regr_slope(v, ano) as b, regr_intercept(v, ano) as a
      from p group by id_estado having count(*) >= 2)
select id_estado, y.ano, a + b * y.ano as previsto, cast(n as int) as anos_usados
from f, (values (2022), (2023), (2025)) y(ano)
"""


def population_year_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Each state's series plus 2022 and 2023 interpolated on the line from 2021 to 2024."""
    pts = _state_year_values(Marts(spark, tables).fato_populacao)
    ends = (pts.groupBy("id_estado")
            .agg(F.max(F.when(F.col("ano") == 2021, F.col("v"))).alias("v21"),
                 F.max(F.when(F.col("ano") == 2024, F.col("v"))).alias("v24"))
            .where(F.col("v21").isNotNull() & F.col("v24").isNotNull()))
    filled = (ends.select("id_estado", "v21", "v24", F.explode(F.array(F.lit(2022), F.lit(2023))).alias("ano"))
              .select("id_estado", F.col("ano").cast("int"),
                      (F.col("v21") + (F.col("v24") - F.col("v21")) * (F.col("ano") - 2021) / 3.0).alias("populacao"),
                      F.lit(True).alias("interpolado")))
    known = pts.select("id_estado", F.col("ano").cast("int"), F.col("v").cast("double").alias("populacao"),
                       F.lit(False).alias("interpolado"))
    return known.unionByName(filled).orderBy("id_estado", "ano")


POPULATION_YEAR_GAP_FILL_SQL = MARTS_SQL + """,
p as (select id_estado, ano, sum(populacao) as v from fato_populacao group by 1, 2),
e as (select id_estado, max(case when ano = 2021 then v end) as v21, max(case when ano = 2024 then v end) as v24
      from p group by 1)
select id_estado, ano, v::double as populacao, false as interpolado from p
union all
select e.id_estado, y.ano, v21 + (v24 - v21) * (y.ano - 2021) / 3.0, true
from e, (values (2022), (2023)) y(ano) where v21 is not null and v24 is not null
"""


def population_region_vs_states(spark: SparkSession, tables: str) -> DataFrame:
    """Per macro-region and year: the region's own figure against the sum of its states' figures.

    State series rows link to a region through the state table; cells count
    when valid (digits after trimming).
    """
    pop = read_flat(spark, tables, "populacao")

    def level_cells(level):
        rows = pop.where(F.col("localidade_nivel_nome") == level)
        return (unpivot_years(rows, ["localidade_id"], POPULATION_YEARS, value="celula")
                .withColumn("valor", digits_value(F.col("celula")))
                .withColumn("id", F.col("localidade_id").try_cast("bigint"))
                .where(F.col("valor").isNotNull() & F.col("id").isNotNull()))

    region = (level_cells(LEVEL_REGION).groupBy(F.col("id").alias("id_regiao"), "ano")
              .agg(F.sum("valor").cast("bigint").alias("populacao_regiao")))
    links = (read_flat(spark, tables, "estados").where(F.col("estado_id").isNotNull() & F.col("regiao_id").isNotNull())
             .select(F.col("estado_id").alias("id"), F.col("regiao_id").alias("id_regiao")).distinct())
    states = (level_cells(LEVEL_STATE).join(links, "id")
              .groupBy("id_regiao", "ano")
              .agg(F.sum("valor").cast("bigint").alias("soma_estados"),
                   F.count(F.lit(1)).cast("bigint").alias("linhas_estados")))
    out = region.join(states, ["id_regiao", "ano"], "full")
    return (out.select("id_regiao", "ano", "populacao_regiao",
                       F.coalesce("soma_estados", F.lit(0)).cast("bigint").alias("soma_estados"),
                       F.coalesce("linhas_estados", F.lit(0)).cast("bigint").alias("linhas_estados"))
            .withColumn("diferenca", F.col("soma_estados") - F.col("populacao_regiao"))
            .orderBy("id_regiao", "ano"))


POPULATION_REGION_VS_STATES_SQL = f"""
with cells as (
  select p.localidade_nivel_nome as nivel, try_cast(p.localidade_id as bigint) as id, y.ano,
         {_VALID_SQL.format(c='y.celula')} as valor
  from populacao p, lateral (values {YEARS_SQL}) y(ano, celula)
  where p.localidade_nivel_nome in ('{LEVEL_REGION}', '{LEVEL_STATE}')),
r as (select id as id_regiao, ano, sum(valor) as pop from cells
      where nivel = '{LEVEL_REGION}' and valor is not null and id is not null group by 1, 2),
l as (select distinct estado_id, regiao_id from estados where estado_id is not null and regiao_id is not null),
s as (select l.regiao_id as id_regiao, c.ano, sum(c.valor) as soma, count(*) as n
      from cells c join l on c.id = l.estado_id
      where c.nivel = '{LEVEL_STATE}' and c.valor is not null group by 1, 2)
select coalesce(r.id_regiao, s.id_regiao) as id_regiao, coalesce(r.ano, s.ano) as ano,
       cast(r.pop as bigint) as populacao_regiao, cast(coalesce(s.soma, 0) as bigint) as soma_estados,
       cast(coalesce(s.n, 0) as bigint) as linhas_estados,
       cast(coalesce(s.soma, 0) - r.pop as bigint) as diferenca
from r full join s on r.id_regiao = s.id_regiao and r.ano = s.ano
"""


def population_by_mesoregion(spark: SparkSession, tables: str) -> DataFrame:
    """Population per meso-region and year, summed from its municipalities' series.

    A municipality's figure for a year is its largest valid cell, so repeated
    series rows count once; a municipality id linked to several meso-regions
    counts in each. Cells are reduced per municipality and year before the link
    join, and the meso-region sums are partial aggregations, so a meso-region
    holding a large share of the municipalities is combined map-side.
    """
    per_id = (municipal_cells(read_flat(spark, tables, "populacao"))
              .groupBy("localidade_id", "ano").agg(F.max("valor").alias("valor")))
    mun = read_flat(spark, tables, "municipios").where(
        F.col("municipio_id").isNotNull() & F.col("mesorregiao_id").isNotNull())
    links = (mun.select(F.col("municipio_id").cast("string").alias("localidade_id"),
                        F.col("mesorregiao_id").alias("id_mesorregiao"),
                        F.col("mesorregiao_uf_id").alias("id_estado"))
             .distinct())
    names = mun.groupBy(F.col("mesorregiao_id").alias("id_mesorregiao")).agg(
        F.min("mesorregiao_nome").alias("nome_mesorregiao"))
    sums = (per_id.join(links, "localidade_id")
            .groupBy("id_estado", "id_mesorregiao", "ano")
            .agg(F.count(F.lit(1)).alias("municipios"), F.sum("valor").cast("bigint").alias("populacao")))
    return (sums.join(names, "id_mesorregiao", "left")
            .select("id_estado", "id_mesorregiao", "nome_mesorregiao", "ano",
                    F.col("municipios").cast("bigint"), "populacao")
            .orderBy("id_estado", "id_mesorregiao", "ano"))


POPULATION_BY_MESOREGION_SQL = f"""
with {_MUNI_CELLS_SQL.strip()},
per_id as (select localidade_id, ano, max(valor) as valor from muni_cells group by 1, 2),
meso as (
  select distinct cast(municipio_id as varchar) as localidade_id, mesorregiao_id as id_mesorregiao,
         mesorregiao_uf_id as id_estado
  from municipios where municipio_id is not null and mesorregiao_id is not null),
names as (select mesorregiao_id as id_mesorregiao, min(mesorregiao_nome) as nome_mesorregiao
          from municipios where municipio_id is not null and mesorregiao_id is not null group by 1)
select m.id_estado, m.id_mesorregiao, n.nome_mesorregiao, p.ano, count(*) as municipios,
       cast(sum(p.valor) as bigint) as populacao
from per_id p join meso m on p.localidade_id = m.localidade_id
left join names n on n.id_mesorregiao = m.id_mesorregiao
group by m.id_estado, m.id_mesorregiao, n.nome_mesorregiao, p.ano
"""


def municipality_series_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per state: its municipalities, how many have a series row, and how many a valid figure.

    A municipality is a distinct non-null ``municipio_id`` under a non-null state
    id; it has a series when a row of level 'Município' carries its id in plain
    decimal, and a figure when one of those rows has a valid cell in any
    published year. Series rows are reduced to one flag per id before the join,
    so repeated rows and a state holding a large share of the municipalities
    cost one partial aggregation.
    """
    pop = read_flat(spark, tables, "populacao").where(F.col("localidade_nivel_nome") == LEVEL_MUNICIPALITY)
    any_valid = reduce(lambda a, b: a | b,
                       [digits_value(F.col(f"serie_{y}")).isNotNull() for y in POPULATION_YEARS])
    series = (pop.select("localidade_id", F.coalesce(any_valid, F.lit(False)).alias("valida"))
              .groupBy("localidade_id").agg(F.max("valida").alias("tem_valor")))
    dim = state_links(read_flat(spark, tables, "municipios"))
    per_state = (dim.join(series, "localidade_id", "left")
                 .groupBy("id_estado")
                 .agg(F.count(F.lit(1)).alias("municipios"),
                      F.count("tem_valor").alias("com_serie"),
                      F.count_if(F.col("tem_valor")).alias("com_valor")))
    return (per_state.select("id_estado", F.col("municipios").cast("bigint"),
                             F.col("com_serie").cast("bigint"), F.col("com_valor").cast("bigint"),
                             (F.col("municipios") - F.col("com_serie")).cast("bigint").alias("sem_serie"),
                             (F.col("com_valor") / F.col("municipios")).alias("cobertura"))
            .orderBy("id_estado"))


MUNICIPALITY_SERIES_COVERAGE_SQL = f"""
with links as (
  select distinct cast(municipio_id as varchar) as localidade_id, mesorregiao_uf_id as id_estado
  from municipios where municipio_id is not null and mesorregiao_uf_id is not null),
series as (
  select localidade_id,
         bool_or({" or ".join(f"coalesce({_VALID_SQL.format(c=f'serie_{y}')} is not null, false)" for y in POPULATION_YEARS)}) as tem_valor
  from populacao where localidade_nivel_nome = '{LEVEL_MUNICIPALITY}' group by localidade_id)
select l.id_estado, count(*) as municipios, count(s.localidade_id) as com_serie,
       count(*) filter (where s.tem_valor) as com_valor, count(*) - count(s.localidade_id) as sem_serie,
       count(*) filter (where s.tem_valor) / count(*) as cobertura
from links l left join series s on l.localidade_id = s.localidade_id
group by l.id_estado
"""


def top_municipal_growth(spark: SparkSession, tables: str, inicio: int = 2014, fim: int = 2024,
                         k: int = 10) -> DataFrame:
    """The k municipalities of every state with the largest absolute growth between two years.

    A municipality's figure for a year is its largest valid cell; municipalities
    without a valid figure in both years are left out. Figures are reduced per id
    before the link join, and ``row_number() <= k`` lets Spark keep each
    partition's top k per state before the shuffle, so a state with very many
    municipalities is never sorted whole in one task.
    """
    for ano in (inicio, fim):
        if ano not in POPULATION_YEARS:
            raise ValueError(f"{ano} is not a published year")
    pop = read_flat(spark, tables, "populacao").where(F.col("localidade_nivel_nome") == LEVEL_MUNICIPALITY)
    per_id = (pop.select("localidade_id", digits_value(F.col(f"serie_{inicio}")).alias("a"),
                         digits_value(F.col(f"serie_{fim}")).alias("b"))
              .groupBy("localidade_id").agg(F.max("a").alias("pop_inicio"), F.max("b").alias("pop_fim"))
              .where(F.col("pop_inicio").isNotNull() & F.col("pop_fim").isNotNull()))
    links = state_links(read_flat(spark, tables, "municipios"))
    ranked = (per_id.join(links, "localidade_id")
              .select("id_estado", F.col("localidade_id").cast("bigint").alias("id_municipio"), "pop_inicio",
                      "pop_fim", (F.col("pop_fim") - F.col("pop_inicio")).alias("crescimento")))
    w = Window.partitionBy("id_estado").orderBy(F.col("crescimento").desc(), F.col("id_municipio"))
    pct = F.when(F.col("pop_inicio") != 0, F.col("crescimento") * 100.0 / F.col("pop_inicio"))
    return (ranked.withColumn("posicao", F.row_number().over(w).cast("int"))
            .where(F.col("posicao") <= k)
            .select("id_estado", "posicao", "id_municipio", "pop_inicio", "pop_fim", "crescimento",
                    pct.alias("crescimento_pct"))
            .orderBy("id_estado", "posicao"))


TOP_MUNICIPAL_GROWTH_SQL = f"""
with links as (
  select distinct cast(municipio_id as varchar) as localidade_id, mesorregiao_uf_id as id_estado
  from municipios where municipio_id is not null and mesorregiao_uf_id is not null),
v as (
  select localidade_id, max({_VALID_SQL.format(c='serie_2014')}) as pop_inicio,
         max({_VALID_SQL.format(c='serie_2024')}) as pop_fim
  from populacao where localidade_nivel_nome = '{LEVEL_MUNICIPALITY}' group by localidade_id),
r as (
  select l.id_estado, cast(v.localidade_id as bigint) as id_municipio, v.pop_inicio, v.pop_fim,
         v.pop_fim - v.pop_inicio as crescimento,
         row_number() over (partition by l.id_estado
                            order by v.pop_fim - v.pop_inicio desc, cast(v.localidade_id as bigint)) as posicao
  from v join links l on v.localidade_id = l.localidade_id
  where v.pop_inicio is not null and v.pop_fim is not null)
select id_estado, cast(posicao as int) as posicao, id_municipio, pop_inicio, pop_fim, crescimento,
       case when pop_inicio <> 0 then crescimento * 100.0 / pop_inicio end as crescimento_pct
from r where posicao <= 10
"""
