"""The territory as one numbered tree, and population totals at every level of it.

``territory_tree`` walks the tree from each region down, a place before all that lies
beneath it, and gives every place the range of numbers its descendants hold. Whatever
the levels between, "beneath" is then one range condition instead of a chain of joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.text import trim_ws
from geomart.operators.order import numbered
from geomart.operators.reshape import unpivot_years
from geomart.plans.entities import LEVEL_MUNICIPALITY, POPULATION_YEARS
from geomart.sources.tables import TableStore, read_flat
from geomart.streaming.common import run_folder

# Level, its table, and the columns that hold a place's id and its parent's.
LEVELS = (("regiao", "regioes", "regiao_id", None),
          ("estado", "estados", "estado_id", "regiao_id"),
          ("mesorregiao", "municipios", "mesorregiao_id", "mesorregiao_uf_id"),
          ("microrregiao", "municipios", "microrregiao_id", "mesorregiao_id"),
          ("municipio", "municipios", "municipio_id", "microrregiao_id"),
          ("distrito", "distritos", "distrito_id", "municipio_id"),
          ("subdistrito", "subdistritos", "bairro_id", "distrito_id"))
TREE = ["nivel", "id", "id_pai", "inicio", "fim"]


def places(read) -> list[DataFrame]:
    """The places of each level with their path from the root (``caminho``), top down; ``read`` gives a table by name.

    A place's parent is the least id of the level above that stands on one of its rows
    and is in the tree itself. Places without one are left out.
    """
    levels = []
    for _, name, own, parent in LEVELS:
        ids = read(name).where(F.col(own).isNotNull())
        if parent is None:
            levels.append(ids.select(F.col(own).alias("id"), F.lit(None).cast("bigint").alias("id_pai"), F.array(own).alias("caminho")).distinct())
            continue
        above = levels[-1].select(F.col("id").alias("id_pai"), "caminho")
        least = (ids.select(F.col(own).alias("id"), F.col(parent).alias("id_pai")).distinct().join(above, "id_pai")
                 .groupBy("id").agg(F.min(F.struct("id_pai", "caminho")).alias("pai")))
        levels.append(least.select("id", "pai.id_pai", F.concat("pai.caminho", F.array("id")).alias("caminho")))
    return levels


def numbered_tree(spark: SparkSession, read, root: str) -> DataFrame:
    """Every place of the tree: nivel, id, id_pai, inicio (its number) and fim (the last number beneath it).

    The walk visits places in the order of their paths. The number of places beneath one
    is counted from the bottom up, each level added to its parents, so a district with a
    third of all subdistricts is one row there.
    """
    store = TableStore(spark, f"{root}/niveis")
    levels = places(read)
    sized, beneath = [], None
    for k, (nivel, _, _, _) in reversed(list(enumerate(LEVELS))):
        level = levels[k].withColumn("nivel", F.lit(nivel))
        if beneath is None:
            level = level.withColumn("tamanho", F.lit(1).cast("bigint"))
        else:
            level = level.join(beneath, "id", "left").withColumn("tamanho", 1 + F.coalesce("abaixo", F.lit(0)))
        store.write(nivel, level.select("nivel", "id", "id_pai", "caminho", "tamanho"))
        sized.append(store.read(nivel))
        beneath = sized[-1].where("id_pai is not null").groupBy(F.col("id_pai").alias("id")).agg(F.sum("tamanho").alias("abaixo"))
    walk = numbered(reduce(DataFrame.unionByName, sized), ["caminho"], "inicio", f"{root}/caminhada")
    return walk.withColumn("fim", F.col("inicio") + F.col("tamanho") - 1).select(TREE)


def territory_tree(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Number the whole territory tree and store it as the table ``arvore`` under ``root``."""
    root = root or run_folder(spark, "arvore")
    store = TableStore(spark, root)
    store.write("arvore", numbered_tree(spark, lambda name: read_flat(spark, tables, name), root))
    return store.read("arvore")


def beneath(places_df: DataFrame, tree: DataFrame, above: DataFrame) -> DataFrame:
    """The rows of ``places_df`` (nivel, id, ...) that lie beneath any place of ``above`` (nivel, id), with that place.

    Adds ``acima_nivel`` and ``acima_id``. One range condition serves every pair of levels.
    """
    tops = above.join(tree, ["nivel", "id"]).select(F.col("nivel").alias("acima_nivel"), F.col("id").alias("acima_id"),
                                                    F.col("inicio").alias("_de"), F.col("fim").alias("_ate"))
    rows = places_df.join(tree.select("nivel", "id", "inicio"), ["nivel", "id"])
    return rows.join(tops, (F.col("inicio") > F.col("_de")) & (F.col("inicio") <= F.col("_ate"))).drop("inicio", "_de", "_ate")


# --- totals at every level ------------------------------------------------------------------------

def municipal_figures(populacao: DataFrame) -> DataFrame:
    """(municipio_id, ano, valor): the largest valid cell of each municipality and year (1 to 18 digits)."""
    rows = populacao.where(F.col("localidade_nivel_nome") == LEVEL_MUNICIPALITY)
    cells = unpivot_years(rows, ["localidade_id"], POPULATION_YEARS).withColumn("valor", trim_ws(F.col("valor")))
    ident = F.col("localidade_id").try_cast("bigint")
    plain = F.col("localidade_id") == ident.cast("string")  # no sign, blank or leading zero
    return (cells.where(F.col("valor").rlike("^[0-9]{1,18}$") & plain)
            .groupBy(ident.alias("municipio_id"), "ano").agg(F.max(F.col("valor").cast("bigint")).alias("valor")))


def memberships(municipios: DataFrame, estados: DataFrame) -> DataFrame:
    """(municipio_id, nivel, id): every place a municipality belongs to, once; the country has no id."""
    rows = (municipios.where("municipio_id is not null").select("municipio_id", "microrregiao_id", "mesorregiao_id", "mesorregiao_uf_id").distinct()
            .join(estados.select(F.col("estado_id").alias("mesorregiao_uf_id"), "regiao_id").distinct(), "mesorregiao_uf_id", "left"))
    own = [("microrregiao", "microrregiao_id"), ("mesorregiao", "mesorregiao_id"), ("estado", "mesorregiao_uf_id"), ("regiao", "regiao_id")]
    pairs = F.array(*[F.struct(F.lit(nivel).alias("nivel"), F.col(c).alias("id")) for nivel, c in own],
                    F.struct(F.lit("pais").alias("nivel"), F.lit(None).cast("bigint").alias("id")))
    return rows.select("municipio_id", F.inline(pairs)).where("id is not null or nivel = 'pais'").distinct()


def population_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Municipal population per place and year, from micro-region to country; a municipality counts once in each place."""
    figures = municipal_figures(read_flat(spark, tables, "populacao"))
    belongs = memberships(read_flat(spark, tables, "municipios"), read_flat(spark, tables, "estados"))
    return (figures.join(belongs, "municipio_id").groupBy("nivel", "id", "ano")
            .agg(F.count(F.lit(1)).alias("municipios"), F.sum("valor").alias("populacao")))


POPULATION_ROLLUP_SQL = """
with cells as (
  unpivot (select * from populacao where localidade_nivel_nome = 'Município')
  on columns('serie_.*') into name serie value celula),
figures as (
  select cast(localidade_id as bigint) as municipio_id, cast(right(serie, 4) as int) as ano,
         max(cast(regexp_replace(celula, '^[\\s\\x{0B}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{85}\\p{Z}]+$', '', 'g') as bigint)) as valor
  from cells
  where regexp_full_match(regexp_replace(celula, '^[\\s\\x{0B}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{85}\\p{Z}]+$', '', 'g'), '[0-9]{1,18}')
    and regexp_full_match(localidade_id, '0|[1-9][0-9]{0,17}')
  group by 1, 2),
belongs as (
  select municipio_id, 'microrregiao' as nivel, microrregiao_id as id from municipios where microrregiao_id is not null
  union select municipio_id, 'mesorregiao', mesorregiao_id from municipios where mesorregiao_id is not null
  union select municipio_id, 'estado', mesorregiao_uf_id from municipios where mesorregiao_uf_id is not null
  union select m.municipio_id, 'regiao', e.regiao_id from municipios m join estados e on e.estado_id = m.mesorregiao_uf_id
        where e.regiao_id is not null
  union select municipio_id, 'pais', null from municipios)
select nivel, id, ano, count(*) as municipios, cast(sum(valor) as bigint) as populacao
from figures join belongs using (municipio_id) group by nivel, id, ano
"""
