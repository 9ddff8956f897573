"""Marts without defects: rows that break a declared constraint are set aside with the reason.

A row is judged by the first reason that applies: ``nulo`` (a null in any column),
``copia`` (a further copy of an equal row), ``id_repetido`` (its id has other rows) and
``orfao`` (no published parent row, so a parent set aside takes its descendants along).
Copies and repeated ids only matter in the marts whose id must be unique.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.plans.checks import NOT_NULL_MODELS, RELATIONSHIP_TESTS, UNIQUE_TESTS, constraint_tests
from geomart.plans.models import Marts
from geomart.session import concurrently, durable
from geomart.sources.tables import TableStore
from geomart.streaming.common import run_folder


def judged_rows(rows: DataFrame, id_column: str | None = None, key: str | None = None, parent_ids: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``motivo`` (null: publish) and ``linhas``, the equal rows that a row stands for.

    ``id_column`` must be unique, if given; ``key`` must be among ``parent_ids``, one column
    of distinct values. Published rows always stand for themselves alone.
    """
    columns = rows.columns
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    reason = F.when(incomplete, "nulo")
    if id_column:
        rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("linhas"))
        versions = rows.where(~incomplete).groupBy(id_column).agg(F.count(F.lit(1)).alias("_versoes"))
        rows = rows.join(versions, id_column, "left")
        reason = reason.when(F.col("_versoes") > 1, "id_repetido")
    else:
        rows = rows.withColumn("linhas", F.lit(1).cast("bigint"))
    if key:
        rows = rows.join(parent_ids.toDF(key).withColumn("_pai", F.lit(True)), key, "left")
        reason = reason.when(F.col("_pai").isNull(), "orfao")
    rows = rows.select(*columns, reason.alias("motivo"), "linhas")
    if not id_column:
        return rows
    first = F.struct("motivo", F.when(F.col("motivo").eqNullSafe("nulo"), F.col("linhas")).otherwise(F.lit(1)).alias("linhas"))
    copies = F.struct(F.lit("copia").alias("motivo"), (F.col("linhas") - first["linhas"]).alias("linhas"))
    return rows.select(*columns, F.inline(F.array(first, copies))).where("linhas > 0")


def quarantine_marts(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Publish the rows of the eight marts that pass all declared constraints; report the others.

    Under ``root``, each mart is stored by its name and its other rows, whole, as
    ``quarentena_<mart>`` with ``motivo`` and ``linhas``. The declared constraints are
    tested on what is to be published first; a failing one stops the job before anything
    is replaced. Returns the rows set aside per mart, id and reason.
    """
    marts, store, judged = Marts(spark, tables), TableStore(spark, root or run_folder(spark, "quarentena")), {}
    unique, parents = dict(UNIQUE_TESTS), {child: rest for child, *rest in RELATIONSHIP_TESTS}

    def published(name: str) -> DataFrame:
        return judged[name].where("motivo is null").drop("motivo", "linhas")

    def judge(name: str) -> None:
        key, parent, parent_key = parents.get(name, (None, None, None))
        ids = published(parent).select(parent_key).distinct() if parent else None
        judged[name] = durable(judged_rows(marts.model(name), unique.get(name), key, ids))

    waiting = list(NOT_NULL_MODELS)
    while waiting:
        ready = [n for n in waiting if n not in parents or parents[n][1] in judged]
        concurrently(judge, ready)
        waiting = [n for n in waiting if n not in ready]

    broken = constraint_tests(published).where("not aprovado").collect()
    if broken:
        raise RuntimeError("constraints broken after quarantine: " + ", ".join(f"{r['modelo']}.{r['coluna']} {r['teste']}" for r in broken))

    def store_both(name: str) -> DataFrame:
        store.write(name, published(name))
        store.write(f"quarentena_{name}", judged[name].where("motivo is not null"))
        aside = store.read(f"quarentena_{name}")
        return (aside.groupBy(F.col(aside.columns[0]).cast("bigint").alias("id"), "motivo").agg(F.sum("linhas").alias("linhas"))
                .select(F.lit(name).alias("modelo"), "id", "motivo", "linhas"))

    return reduce(DataFrame.unionByName, concurrently(store_both, NOT_NULL_MODELS))
