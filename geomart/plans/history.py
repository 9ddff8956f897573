"""What a refresh changed: revised population figures and the dated history of every place.

Each daily refresh replaces the landed tables. ``population_revisions`` compares the
figures before they are lost, ``territory_history`` keeps every name and parent that a
place ever had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.text import trim_ws, with_compared_name
from geomart.plans.entities import POPULATION_YEARS, entity
from geomart.plans.extract import EXTRACT_POPULACAO_SQL, extract_entity, record_columns
from geomart.plans.landing import LandingArea
from geomart.sources.tables import TableStore, read_flat, read_respostas
from geomart.streaming.common import run_folder

PLACE = ["localidade_nivel_nome", "localidade_id"]


def _figures(populacao: DataFrame) -> DataFrame:
    """Per place and year column, the largest cell of 1 to 18 digits; null without one."""
    def valid(year):
        cell = trim_ws(F.col(f"serie_{year}"))
        return F.when(cell.rlike("^[0-9]{1,18}$"), cell.try_cast("bigint"))

    return populacao.groupBy(*PLACE).agg(*[F.max(valid(y)).alias(f"f{y}") for y in POPULATION_YEARS])


def population_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Population figures published, withdrawn or revised since the landed refresh, per place and year.

    Both sides are reduced to one row per place before they meet, so repeated rows cost nothing.
    """
    before, now = (_figures(df).alias(side) for df, side in ((read_flat(spark, tables, "populacao"), "antes"),
                                                             (extract_entity(read_respostas(spark, tables), "populacao"), "agora")))
    years = F.array(*[F.struct(F.lit(y).alias("ano"), F.col(f"antes.f{y}").alias("valor_anterior"),
                               F.col(f"agora.f{y}").alias("valor_atual")) for y in POPULATION_YEARS])
    change = (F.when(F.col("valor_anterior").isNull(), "publicado").when(F.col("valor_atual").isNull(), "retirado")
              .otherwise("revisado"))
    return (before.join(now, PLACE)
            .select(F.col(PLACE[0]).alias("nivel"), F.col(PLACE[1]).alias("id_localidade"), F.inline(years))
            .where(~F.col("valor_anterior").eqNullSafe(F.col("valor_atual"))).withColumn("mudanca", change))


def _figures_sql(source: str) -> str:
    cell = r"regexp_replace(serie_{0}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
    return "\nunion all\n".join(
        f"select localidade_nivel_nome as nivel, localidade_id as id_localidade, {y} as ano, max(case when regexp_full_match("
        f"{cell.format(y)}, '[0-9]{{1,18}}') then try_cast({cell.format(y)} as bigint) end) as valor from {source} group by 1, 2"
        for y in POPULATION_YEARS)


POPULATION_REVISIONS_SQL = f"""with atual as ({EXTRACT_POPULACAO_SQL}),
antes as ({_figures_sql('populacao')}),
agora as ({_figures_sql('atual')})
select nivel, id_localidade, ano, antes.valor as valor_anterior, agora.valor as valor_atual,
       case when antes.valor is null then 'publicado' when agora.valor is null then 'retirado' else 'revisado' end as mudanca
from antes join agora using (nivel, id_localidade, ano) where antes.valor is distinct from agora.valor"""


# The parent column of each entity whose history is kept.
PARENTS = {"intermediarias": "uf_id", "imediatas": "regiao_intermediaria_id", "municipios": "mesorregiao_uf_id",
           "distritos": "municipio_id", "subdistritos": "distrito_id"}
VERSION = ["entidade", "id", "nome", "id_pai"]


def _versions(rows_of) -> DataFrame:
    """Distinct versions (entity, id, compared name, parent id) of the rows that ``rows_of`` gives per entity."""
    def one(name, parent):
        ent = entity(name)
        rows = rows_of(name).select(F.lit(name).alias("entidade"), F.col(ent.id_column).alias("id"),
                                    F.col(ent.columns[1].name).alias("dado"), F.col(parent).alias("id_pai"))
        return rows.where("id is not null").distinct()

    every = reduce(DataFrame.unionByName, [one(*item) for item in PARENTS.items()])
    return with_compared_name(every, "dado", "nome").select(VERSION).distinct()


def updated_history(known: DataFrame, current: DataFrame, complete: list[str], day) -> DataFrame:
    """``known`` versions with the ``current`` ones applied as of ``day``.

    A version without an end that is no longer current ends when its id is still listed
    (under another name or parent) or its entity's listing is ``complete``. Applying the
    same refresh again changes nothing; a version that returns after its end gets a new row.
    """
    date = F.lit(day).cast("date")
    past = known.where("ate is not null")
    both = (known.where("ate is null").select(*VERSION, "desde", F.lit(True).alias("antes"), F.lit(False).alias("agora"))
            .unionByName(current.select(*VERSION, F.lit(None).cast("date").alias("desde"), F.lit(False).alias("antes"),
                                        F.lit(True).alias("agora"))))
    merged = both.groupBy(*VERSION).agg(F.max("desde").alias("desde"), F.max("antes").alias("antes"), F.max("agora").alias("agora"))
    listed = current.select("entidade", "id").distinct().withColumn("listado", F.lit(True))
    ended = ~F.col("agora") & (F.col("listado").isNotNull() | F.col("entidade").isin(complete))
    return (merged.join(listed, ["entidade", "id"], "left")
            .select(*VERSION, F.when(F.col("antes"), F.col("desde")).otherwise(date).alias("desde"),
                    F.when(ended, date).alias("ate"))
            .unionByName(past))


def territory_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Dated versions of every place's name and parent, stored as ``territory_history`` under ``root``.

    The first run starts from the landed tables, whose versions have no start date; later
    runs with the same ``root`` continue the stored history. The date of a refresh is that
    of its earliest exchange. An entity with an unanswered page, or without any exchange,
    ends no place that is merely absent.
    """
    store = TableStore(spark, root or run_folder(spark, "historia"))
    log = read_respostas(spark, tables)
    day = log.agg(F.to_date(F.min("recebido_em")).alias("dia")).first()["dia"]
    log = log.where(F.col("entidade").isin(*PARENTS))
    records = spark.read.parquet(LandingArea(spark, store.root).stage_records(log))

    page = ["entidade", "url", "pagina"]
    pages = (log.select(*page, F.lit(False).alias("usada")).unionByName(records.where("_marca").select(*page, F.lit(True).alias("usada")))
             .groupBy(*page).agg(F.max("usada").alias("usada")).groupBy("entidade").agg(F.min("usada").alias("completa")))
    complete = [r["entidade"] for r in pages.where("completa").collect()]

    current = _versions(lambda name: records.where((F.col("entidade") == name) & F.col("_linha")).select(*record_columns(name)))
    if store.exists("territory_history"):
        known = store.read("territory_history")
    else:
        none = F.lit(None).cast("date")
        known = _versions(lambda name: read_flat(spark, tables, name)).select("*", none.alias("desde"), none.alias("ate"))
    store.write("territory_history", updated_history(known, current, complete, day))
    return store.read("territory_history")
