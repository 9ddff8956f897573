"""Warehouse models: staging tables, snowflake dimensions and the population facts.

Staging keeps each entity's contract columns unchanged (stored as a table); a
dimension only renames them (a view over its staging table); the state fact unpivots the wide yearly series into ``(ano, populacao)`` rows
with strict integer casts. None of them filters, trims, deduplicates or casts
anything else, so every defect of the input stays visible to the checks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.text import digits_value
from geomart.operators.reshape import unpivot_years
from geomart.plans.entities import (ENTITIES, HIERARCHY, LEVEL_MUNICIPALITY, LEVEL_STATE,
                                    POPULATION_YEARS, Entity, entity, population_columns)
from geomart.sources.tables import read_flat


def staging(df: DataFrame, ent: Entity | str) -> DataFrame:
    """Keep the entity's contract columns, in contract order; a missing one is an error."""
    ent = entity(ent) if isinstance(ent, str) else ent
    return df.select([F.col(c) for c in ent.column_names])


def staging_populacao(df: DataFrame, years=POPULATION_YEARS) -> DataFrame:
    return df.select([F.col(c) for c in population_columns(years)])


def dimension(stg: DataFrame, ent: Entity | str) -> DataFrame:
    """Rename a staging table's columns to the mart names."""
    ent = entity(ent) if isinstance(ent, str) else ent
    return stg.select([F.col(c.name).alias(c.mart) for c in ent.columns])


def fato_populacao(stg_populacao: DataFrame, level: str = LEVEL_STATE, years=POPULATION_YEARS) -> DataFrame:
    """State-by-year population fact.

    Rows of the given level are unpivoted into one row per non-null yearly cell. The
    id and the cells are cast to int strictly (ANSI): a non-integer value fails the
    job rather than being dropped.
    """
    rows = stg_populacao.where(F.col("localidade_nivel_nome") == F.lit(level))
    long = unpivot_years(rows, ["localidade_id", "localidade_nome", "localidade_nivel_nome"], years)
    return long.select(
        F.col("localidade_id").cast("int").alias("id_estado"),
        F.col("localidade_nome").alias("nome_estado"),
        F.col("localidade_nivel_nome").alias("nivel_estado"),
        F.col("ano"),
        F.col("valor").cast("int").alias("populacao"),
    )


def fato_populacao_municipio_from(populacao: DataFrame, years=POPULATION_YEARS) -> DataFrame:
    """Municipality-by-year facts from the valid cells only (digits after trimming)."""
    rows = populacao.where(F.col("localidade_nivel_nome") == F.lit(LEVEL_MUNICIPALITY))
    rows = rows.where(F.col("localidade_id").rlike("^[0-9]+$") & F.col("localidade_id").try_cast("bigint").isNotNull())
    long = unpivot_years(rows, ["localidade_id", "localidade_nome"], years)
    value = digits_value(F.col("valor"))
    return (long.where(value.isNotNull())
            .select(F.col("localidade_id").try_cast("bigint").alias("id_municipio"),
                    F.col("localidade_nome").alias("nome_municipio"),
                    F.col("ano"),
                    value.alias("populacao")))


class Marts:
    """Staging tables, dimensions and facts built lazily from the flat tables.

    ``tables`` is a folder of ``<name>.parquet`` tables, or a function from a table
    name to its DataFrame (for example a loaded raw table store).
    """

    def __init__(self, spark: SparkSession, tables):
        self.spark = spark
        self.tables = tables

    def flat(self, name: str) -> DataFrame:
        if callable(self.tables):
            return self.tables(name)
        return read_flat(self.spark, self.tables, name)

    def stg(self, name: str) -> DataFrame:
        if name == "populacao":
            return staging_populacao(self.flat(name))
        return staging(self.flat(name), name)

    def dim(self, name: str) -> DataFrame:
        return dimension(self.stg(name), name)

    @cached_property
    def dim_regiao(self):
        return self.dim("regioes")

    @cached_property
    def dim_estado(self):
        return self.dim("estados")

    @cached_property
    def dim_intermediaria(self):
        return self.dim("intermediarias")

    @cached_property
    def dim_imediata(self):
        return self.dim("imediatas")

    @cached_property
    def dim_municipio(self):
        return self.dim("municipios")

    @cached_property
    def dim_distrito(self):
        return self.dim("distritos")

    @cached_property
    def dim_subdistrito(self):
        return self.dim("subdistritos")

    @cached_property
    def fato_populacao(self):
        return fato_populacao(self.stg("populacao"))

    def fato_anos(self, *anos: int) -> DataFrame:
        """The state fact restricted to some years, unpivoting only those year columns.

        A year filter cannot reach the Parquet scan through the unpivot, so the
        years are chosen before it: the scan then reads only their columns.
        Years that are not published give no rows.
        """
        years = [y for y in POPULATION_YEARS if y in anos]
        if not years:
            return self.fato_populacao.limit(0)
        return fato_populacao(self.stg("populacao"), years=years)

    def model(self, name: str) -> DataFrame:
        """Any of the 16 models by name (``stg_*``, ``dim_*`` or ``fato_populacao``)."""
        if name.startswith("stg_"):
            return self.stg(name[4:])
        return getattr(self, name)


# Mart name -> entity, for the seven dimensions.
DIMENSIONS = {e.mart: e for e in HIERARCHY}




def _stored(spark: SparkSession, tables: str, model: str) -> DataFrame:
    from geomart.plans.warehouse import stored_model
    return stored_model(spark, tables, model)


def stg_regioes(spark: SparkSession, tables: str) -> DataFrame:
    """Staging model of regioes: its 3 contract columns, values unchanged."""
    return _stored(spark, tables, "stg_regioes")


def stg_estados(spark: SparkSession, tables: str) -> DataFrame:
    """Staging model of estados: its 4 contract columns, values unchanged."""
    return _stored(spark, tables, "stg_estados")


def stg_intermediarias(spark: SparkSession, tables: str) -> DataFrame:
    """Staging model of intermediarias: its 4 contract columns, values unchanged."""
    return _stored(spark, tables, "stg_intermediarias")


def stg_imediatas(spark: SparkSession, tables: str) -> DataFrame:
    """Staging model of imediatas: its 5 contract columns, values unchanged."""
    return _stored(spark, tables, "stg_imediatas")


def stg_municipios(spark: SparkSession, tables: str) -> DataFrame:
    """Staging model of municipios: its 9 contract columns, values unchanged."""
    return _stored(spark, tables, "stg_municipios")


def stg_distritos(spark: SparkSession, tables: str) -> DataFrame:
    """Staging model of distritos: its 4 contract columns, values unchanged."""
    return _stored(spark, tables, "stg_distritos")


def stg_subdistritos(spark: SparkSession, tables: str) -> DataFrame:
    """Staging model of subdistritos: its 4 contract columns, values unchanged."""
    return _stored(spark, tables, "stg_subdistritos")


def stg_populacao(spark: SparkSession, tables: str) -> DataFrame:
    """Staging model of populacao: its 12 contract columns, values unchanged."""
    return _stored(spark, tables, "stg_populacao")


def dim_regiao(spark: SparkSession, tables: str) -> DataFrame:
    """Macro-region dimension: staged regions with mart column names."""
    return _stored(spark, tables, "dim_regiao")


def dim_estado(spark: SparkSession, tables: str) -> DataFrame:
    """State dimension: staged states with mart column names."""
    return _stored(spark, tables, "dim_estado")


def dim_intermediaria(spark: SparkSession, tables: str) -> DataFrame:
    """Intermediate-region dimension: staged rows with mart column names."""
    return _stored(spark, tables, "dim_intermediaria")


def dim_imediata(spark: SparkSession, tables: str) -> DataFrame:
    """Immediate-region dimension: staged rows with mart column names."""
    return _stored(spark, tables, "dim_imediata")


def dim_municipio(spark: SparkSession, tables: str) -> DataFrame:
    """Municipality dimension: staged rows with mart column names."""
    return _stored(spark, tables, "dim_municipio")


def dim_distrito(spark: SparkSession, tables: str) -> DataFrame:
    """District dimension: staged rows with mart column names."""
    return _stored(spark, tables, "dim_distrito")


def dim_subdistrito(spark: SparkSession, tables: str) -> DataFrame:
    """Subdistrict dimension: staged rows with mart column names."""
    return _stored(spark, tables, "dim_subdistrito")


def fato_populacao_job(spark: SparkSession, tables: str) -> DataFrame:
    """State population fact, unpivoted with strict casts, as a view over its stored staging table."""
    return _stored(spark, tables, "fato_populacao")


def fato_populacao_municipio(spark: SparkSession, tables: str) -> DataFrame:
    """Municipality population fact over the valid cells of the series."""
    return fato_populacao_municipio_from(read_flat(spark, tables, "populacao"))


MODEL_NAMES = (
    *(f"stg_{e}" for e in ENTITIES),
    *(e.mart for e in HIERARCHY),
    "fato_populacao",
)


def _marts_sql(years=POPULATION_YEARS) -> str:
    """The marts as DuckDB-compatible CTEs over the flat tables, for reference SQL."""
    dims = []
    for e in HIERARCHY:
        cols = ", ".join(f"{c.name} as {c.mart}" for c in e.columns)
        dims.append(f"{e.mart} as (select {cols} from {e.name})")
    branches = "\n    union all\n".join(
        f"    select cast(localidade_id as int) as id_estado, localidade_nome as nome_estado, "
        f"localidade_nivel_nome as nivel_estado, {y} as ano, cast(serie_{y} as int) as populacao "
        f"from populacao where localidade_nivel_nome = '{LEVEL_STATE}' and serie_{y} is not null"
        for y in years)
    fato = f"fato_populacao as (\n{branches}\n)"
    return "with " + ",\n".join([*dims, fato])


# Reference SQL prefix defining the seven dimensions and the state fact as CTEs.
MARTS_SQL = _marts_sql()
