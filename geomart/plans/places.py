"""One clean row per place: repaired name, settled parent, and a flag where the rows truly disagree.

The landed tables repeat rows, and copies differ in blanks, accents, letter case or
broken characters, so joining them by id multiplies rows. Here each id keeps its best
name and its most frequent parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.text import compared_name
from geomart.operators.responses import spread
from geomart.plans.checks import text_defects
from geomart.sources.tables import TableStore, read_flat
from geomart.streaming.common import run_folder

# Table, and its columns for a place's id, name and parent.
PLACES = (("intermediarias", "intermediaria_id", "intermediaria_nome", "uf_id"),
          ("imediatas", "imediata_id", "imediata_nome", "regiao_intermediaria_id"),
          ("municipios", "municipio_id", "municipio_nome", "mesorregiao_uf_id"),
          ("distritos", "distrito_id", "distrito_nome", "municipio_id"),
          ("subdistritos", "bairro_id", "bairro_nome", "distrito_id"))

# Two code points that are the UTF-8 bytes of one character from U+0080 to U+00FF.
BROKEN = "[ÃÂ][\u0080-¿]"


def repaired(c: Column) -> Column:
    """Text with every broken pair put back as the character it was, in one pass from left to right."""
    known = {chr(code).encode().decode("latin-1"): chr(code) for code in range(0x80, 0x100)}
    pairs = F.create_map(*[F.lit(x) for item in known.items() for x in item])
    parts = F.regexp_extract_all(c, F.lit(f"(?s){BROKEN}|."), F.lit(0))
    whole = F.array_join(F.transform(parts, lambda p: F.coalesce(F.try_element_at(pairs, p), p)), "")
    return F.when(c.rlike(BROKEN), whole).otherwise(c)


def consolidated(rows: DataFrame) -> DataFrame:
    """One row per (entidade, id) from rows of entidade, id, nome and id_pai.

    Equal rows are counted first, so only different names are repaired and an id with
    very many rows stays small.
    """
    key = ["entidade", "id"]
    counted = rows.where("id is not null").groupBy(*key, "nome", "id_pai").agg(F.count(F.lit(1)).alias("n"))
    clean = counted.withColumn("nome", F.nullif(compared_name(repaired(F.col("nome"))), F.lit("")))
    defects = reduce(lambda a, b: a + b, [F.coalesce(cond, F.lit(False)).cast("int") for _, cond in text_defects(F.col("nome"))])
    names = (clean.groupBy(*key, "nome").agg(F.sum("n").alias("n")).withColumn("defeitos", defects)
             .groupBy(*key).agg(F.sum("n").alias("linhas"),
                                F.min(F.when(F.col("nome").isNotNull(), F.struct("defeitos", -F.col("n"), "nome"))).getField("nome").alias("nome"),
                                F.count_distinct(F.when(F.col("defeitos") == 0, F.lower("nome"))).alias("nomes")))
    parents = (counted.where("id_pai is not null").groupBy(*key, "id_pai").agg(F.sum("n").alias("n"))
               .groupBy(*key).agg(F.min(F.struct(-F.col("n"), "id_pai")).getField("id_pai").alias("id_pai"),
                                  F.count(F.lit(1)).alias("pais")))
    return names.join(parents, key, "left").select(
        *key, "nome", "id_pai", ((F.col("nomes") > 1) | (F.coalesce("pais", F.lit(0)) > 1)).alias("conflito"), "linhas")


def place_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The rows of the five landed tables as entidade, id, nome and id_pai, dealt over small tasks.

    A file block holds millions of short rows: counted block by block, one task would keep them all in memory.
    """
    rows = [read_flat(spark, tables, t).select(F.lit(t).alias("entidade"), F.col(i).alias("id"), F.col(n).alias("nome"), F.col(p).alias("id_pai"))
            for t, i, n, p in PLACES]
    return spread(reduce(DataFrame.unionByName, rows))


def consolidate_places(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Consolidate the places of five landed tables and store them as the table ``lugares`` under ``root``."""
    store = TableStore(spark, root or run_folder(spark, "lugares"))
    store.write("lugares", consolidated(place_rows(spark, tables)))
    return store.read("lugares")
