"""Population and territory reports over the snowflake.

Reports group by names, not ids, so namesakes merge, as the warehouse's users
expect. No join forces a strategy: Spark broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (the state and region
dimensions, in practice) and sort-merges otherwise, and adaptive execution
re-checks the choice from the real shuffle sizes. Large sides are aggregated
before they are joined wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.plans.models import MARTS_SQL, Marts


def _unicode(c: str):
    return F.collate(F.col(c), "UNICODE")


def _facts(fato: DataFrame) -> DataFrame:
    """The fact's key and measures; its own state name never competes with the dimension's."""
    return fato.select("id_estado", "ano", "populacao")


# --- over the state fact -----------------------------------------------------------------

def population_by_state_df(fato: DataFrame, estado: DataFrame, ano: int = 2024) -> DataFrame:
    joined = _facts(fato).where(F.col("ano") == ano).join(estado, "id_estado")
    return (joined.groupBy("nome_estado", "ano")
            .agg(F.sum("populacao").cast("bigint").alias("populacao_total"))
            .orderBy(F.col("populacao_total").desc(), F.col("nome_estado")))


def population_by_state(spark: SparkSession, tables: str, ano: int = 2024) -> DataFrame:
    """Population per state name in one year, largest first."""
    m = Marts(spark, tables)
    return population_by_state_df(m.fato_anos(ano), m.dim_estado, ano)



def _fact_region(fato: DataFrame, estado: DataFrame, regiao: DataFrame) -> DataFrame:
    return (_facts(fato).join(estado.select("id_estado", "nome_estado", "id_regiao"), "id_estado")
            .join(regiao.select("id_regiao", "nome_regiao"), "id_regiao"))


def population_by_region_year_df(fato: DataFrame, estado: DataFrame, regiao: DataFrame) -> DataFrame:
    return (_fact_region(fato, estado, regiao)
            .groupBy("nome_regiao", "ano")
            .agg(F.sum("populacao").cast("bigint").alias("populacao_total"))
            .orderBy(_unicode("nome_regiao"), F.col("ano")))


def population_by_region_year(spark: SparkSession, tables: str) -> DataFrame:
    """Population per macro-region and year, by region name and year."""
    m = Marts(spark, tables)
    return population_by_region_year_df(m.fato_populacao, m.dim_estado, m.dim_regiao)



def population_by_region_growth(spark: SparkSession, tables: str, inicio: int = 2014, fim: int = 2024) -> DataFrame:
    """Absolute growth of each macro-region's total between two years."""
    m = Marts(spark, tables)
    totals = (_fact_region(m.fato_anos(inicio, fim), m.dim_estado, m.dim_regiao)
              .groupBy("nome_regiao", "ano").agg(F.sum("populacao").cast("bigint").alias("populacao_total")))
    out = (totals.where(F.col("ano").isin(inicio, fim))
           .groupBy("nome_regiao")
           .agg(F.max(F.when(F.col("ano") == inicio, F.col("populacao_total"))).alias("pop_inicio"),
                F.max(F.when(F.col("ano") == fim, F.col("populacao_total"))).alias("pop_fim")))
    return (out.withColumn("crescimento", F.col("pop_fim") - F.col("pop_inicio"))
            .orderBy(F.col("crescimento").desc_nulls_first(), F.col("nome_regiao")))


POPULATION_BY_REGION_GROWTH_SQL = MARTS_SQL + """,
t as (
  select r.nome_regiao, f.ano, sum(f.populacao) as populacao_total
  from fato_populacao f
  join dim_estado e on f.id_estado = e.id_estado
  join dim_regiao r on e.id_regiao = r.id_regiao
  group by r.nome_regiao, f.ano)
select nome_regiao,
       cast(max(case when ano = 2014 then populacao_total end) as bigint) as pop_inicio,
       cast(max(case when ano = 2024 then populacao_total end) as bigint) as pop_fim,
       cast(max(case when ano = 2024 then populacao_total end) - max(case when ano = 2014 then populacao_total end) as bigint) as crescimento
from t where ano in (2014, 2024) group by nome_regiao
"""


def population_by_year_df(fato: DataFrame) -> DataFrame:
    return (fato.groupBy("ano").agg(F.sum("populacao").cast("bigint").alias("populacao_total"))
            .orderBy("ano"))


def population_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Total per year over every fact row, known state or not."""
    return population_by_year_df(Marts(spark, tables).fato_populacao)


POPULATION_BY_YEAR_SQL = MARTS_SQL + """
select ano, cast(sum(populacao) as bigint) as populacao_total from fato_populacao group by ano
"""


def _growth_pair(fato: DataFrame, estado: DataFrame, inicio: int, fim: int) -> DataFrame:
    joined = _facts(fato).where(F.col("ano").isin(inicio, fim)).join(estado, "id_estado")
    return (joined.groupBy("nome_estado")
            .agg(F.max(F.when(F.col("ano") == inicio, F.col("populacao"))).alias("_ini"),
                 F.max(F.when(F.col("ano") == fim, F.col("populacao"))).alias("_fim")))


def population_growth_df(fato: DataFrame, estado: DataFrame, inicio: int = 2014, fim: int = 2024) -> DataFrame:
    g = _growth_pair(fato, estado, inicio, fim)
    return (g.select("nome_estado", F.col("_ini").alias(f"pop_{inicio}"), F.col("_fim").alias(f"pop_{fim}"),
                     (F.col("_fim") - F.col("_ini")).cast("int").alias("crescimento"))
            .orderBy(F.col("crescimento").desc_nulls_first(), F.col("nome_estado")))


def population_growth(spark: SparkSession, tables: str, inicio: int = 2014, fim: int = 2024) -> DataFrame:
    """Absolute growth per state name between two years, largest first, nulls first."""
    m = Marts(spark, tables)
    return population_growth_df(m.fato_anos(inicio, fim), m.dim_estado, inicio, fim)


def population_growth_pct(spark: SparkSession, tables: str, inicio: int = 2014, fim: int = 2024) -> DataFrame:
    """Relative growth per state name between two years, in percent."""
    m = Marts(spark, tables)
    g = _growth_pair(m.fato_anos(inicio, fim), m.dim_estado, inicio, fim)
    pct = F.when(F.col("_ini") != 0, 100.0 * (F.col("_fim") - F.col("_ini")).cast("double") / F.col("_ini"))
    return (g.select("nome_estado", F.col("_ini").alias("pop_inicio"), F.col("_fim").alias("pop_fim"),
                     pct.alias("crescimento_pct"))
            .orderBy(F.col("crescimento_pct").desc_nulls_first(), F.col("nome_estado")))


POPULATION_GROWTH_PCT_SQL = MARTS_SQL + """,
g as (
  select e.nome_estado,
         max(case when f.ano = 2014 then f.populacao end) as pop_inicio,
         max(case when f.ano = 2024 then f.populacao end) as pop_fim
  from fato_populacao f join dim_estado e on f.id_estado = e.id_estado
  where f.ano in (2014, 2024) group by e.nome_estado)
select nome_estado, pop_inicio, pop_fim,
       case when pop_inicio <> 0 then 100.0 * (pop_fim - pop_inicio) / pop_inicio end as crescimento_pct
from g
"""


def population_share_of_region(spark: SparkSession, tables: str) -> DataFrame:
    """Each state's share of its macro-region's population per year."""
    m = Marts(spark, tables)
    per_state = (_fact_region(m.fato_populacao, m.dim_estado, m.dim_regiao)
                 .groupBy("nome_regiao", "nome_estado", "ano")
                 .agg(F.sum("populacao").cast("bigint").alias("populacao_estado")))
    # The window partitions by (region, year): at most a country's states per partition.
    total = F.sum("populacao_estado").over(Window.partitionBy("nome_regiao", "ano")).cast("bigint")
    return (per_state.withColumn("populacao_regiao", total)
            .withColumn("participacao", F.when(F.col("populacao_regiao") != 0,
                                               F.col("populacao_estado") / F.col("populacao_regiao")))
            .orderBy(_unicode("nome_regiao"), "ano", F.col("populacao_estado").desc()))


POPULATION_SHARE_OF_REGION_SQL = MARTS_SQL + """,
s as (
  select r.nome_regiao, e.nome_estado, f.ano, cast(sum(f.populacao) as bigint) as populacao_estado
  from fato_populacao f join dim_estado e on f.id_estado = e.id_estado
  join dim_regiao r on e.id_regiao = r.id_regiao
  group by r.nome_regiao, e.nome_estado, f.ano)
select nome_regiao, nome_estado, ano, populacao_estado,
       cast(sum(populacao_estado) over (partition by nome_regiao, ano) as bigint) as populacao_regiao,
       case when sum(populacao_estado) over (partition by nome_regiao, ano) <> 0
            then populacao_estado / sum(populacao_estado) over (partition by nome_regiao, ano) end as participacao
from s
"""


def state_rank_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """States ranked by population in every year, with the move since their previous year."""
    m = Marts(spark, tables)
    totals = (_facts(m.fato_populacao).join(m.dim_estado, "id_estado")
              .groupBy("nome_estado", "ano")
              .agg(F.sum("populacao").cast("bigint").alias("populacao_total")))
    pos = F.rank().over(Window.partitionBy("ano").orderBy(F.col("populacao_total").desc())).cast("int")
    ranked = totals.withColumn("posicao", pos)
    prev = F.lag("posicao").over(Window.partitionBy("nome_estado").orderBy("ano"))
    return (ranked.withColumn("variacao", (prev - F.col("posicao")).cast("int"))
            .orderBy("ano", "posicao", "nome_estado"))


STATE_RANK_BY_YEAR_SQL = MARTS_SQL + """,
t as (
  select e.nome_estado, f.ano, cast(sum(f.populacao) as bigint) as populacao_total
  from fato_populacao f join dim_estado e on f.id_estado = e.id_estado
  group by e.nome_estado, f.ano),
r as (select *, cast(rank() over (partition by ano order by populacao_total desc) as int) as posicao from t)
select nome_estado, ano, populacao_total, posicao,
       cast(lag(posicao) over (partition by nome_estado order by ano) - posicao as int) as variacao
from r
"""


# --- over the territorial dimensions ------------------------------------------------------

def municipalities_of_state(spark: SparkSession, tables: str, nome_estado: str = "Rio de Janeiro") -> DataFrame:
    """One named state's municipalities, sorted by name under Unicode collation."""
    m = Marts(spark, tables)
    estado = m.dim_estado.where(F.col("nome_estado") == nome_estado).select("id_estado")
    return (m.dim_municipio.join(estado, m.dim_municipio["id_uf"] == estado["id_estado"])
            .select("id_municipio", "nome_municipio")
            .orderBy(_unicode("nome_municipio"), F.col("id_municipio")))


def municipality_count_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Municipality rows per state, largest first.

    Municipalities are counted per state id first (a partial aggregation), so only
    one row per id crosses the join with the state dimension.
    """
    m = Marts(spark, tables)
    per_uf = m.dim_municipio.where(F.col("id_uf").isNotNull()).groupBy("id_uf").agg(F.count(F.lit(1)).alias("n"))
    return (per_uf.join(m.dim_estado, per_uf["id_uf"] == m.dim_estado["id_estado"])
            .groupBy("nome_estado", "sigla_estado")
            .agg(F.sum("n").cast("bigint").alias("total_municipios"))
            .orderBy(F.col("total_municipios").desc(), "nome_estado", "sigla_estado"))



def subdistrict_count_by_municipality(spark: SparkSession, tables: str,
                                      nome_estado: str = "Rio de Janeiro") -> DataFrame:
    """Subdistricts per municipality name of one state, climbing four snowflake tables.

    Subdistricts are first counted per district id: the partial aggregation absorbs
    a hot district before any shuffle, and the joins then carry one row per district
    instead of one per subdistrict. Summing those counts over the joined rows gives
    the same total as counting the joined rows, multiplicities included.
    """
    m = Marts(spark, tables)
    estado = m.dim_estado.where(F.col("nome_estado") == nome_estado).select("id_estado")
    municipio = (m.dim_municipio.join(estado, m.dim_municipio["id_uf"] == estado["id_estado"])
                 .select("id_municipio", "nome_municipio"))
    distrito = m.dim_distrito.join(municipio, "id_municipio").select("id_distrito", "nome_municipio")
    per_district = m.dim_subdistrito.groupBy("id_distrito").agg(F.count("id_subdistrito").alias("n"))
    return (per_district.join(distrito, "id_distrito")
            .groupBy("nome_municipio")
            .agg(F.sum("n").cast("bigint").alias("total_subdistritos"))
            .orderBy(F.col("total_subdistritos").desc(), "nome_municipio"))
