"""Near-duplicate municipality names: clusters of names one character edit apart.

Pairs are never enumerated. Two distinct names of equal length differ by one
substitution at position i exactly when deleting position i from both leaves the
same text, so each (length, position, remainder) group is a clique of edits and is
linked as a star to its least name. A name one character shorter than another is
one of that name's single deletions, so deletions of each name are joined with
the names themselves: one candidate per deletion, all of them true edits. The
components of those links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.text import with_compared_name
from geomart.operators.graph import connected_components
from geomart.session import durable
from geomart.sources.tables import read_flat

_DELETIONS = ("transform(sequence(1, char_length(nome)), i -> "
              "named_struct('pos', i, 'resto', concat(substring(nome, 1, i - 1), substring(nome, i + 1))))")


def edit_links(names: DataFrame) -> DataFrame:
    """Edges ``(id_estado, a, b)`` between names one insertion, deletion or substitution apart."""
    dels = (names.where(F.char_length("nome") > 0)
            .select("id_estado", "nome", F.char_length("nome").alias("n"), F.inline(F.expr(_DELETIONS))))
    # Substitutions: star each (state, length, position, remainder) group around its least name. A group
    # has at most one name per character, so it is small.
    group = Window.partitionBy("id_estado", "n", "pos", "resto")
    subs = (dels.withColumn("a", F.min("nome").over(group)).where(F.col("nome") != F.col("a"))
            .select("id_estado", "a", F.col("nome").alias("b")))
    # Insertions/deletions: a deletion of b that is itself a name.
    shorter = names.select("id_estado", F.col("nome").alias("resto"))
    indels = (dels.join(shorter, ["id_estado", "resto"])
              .select("id_estado", F.col("resto").alias("a"), F.col("nome").alias("b")))
    return subs.unionByName(indels).distinct()


def name_clusters(municipios: DataFrame) -> DataFrame:
    """Per state and compared name: its cluster's least name and the cluster's size."""
    rows = (municipios.where(F.col("municipio_nome").isNotNull() & F.col("mesorregiao_uf_id").isNotNull())
            .select(F.col("mesorregiao_uf_id").alias("id_estado"), "municipio_nome"))
    names = with_compared_name(rows, "municipio_nome", "nome", lower=True).select("id_estado", "nome").distinct()
    names = durable(names)
    comps = connected_components(names.withColumnRenamed("nome", "v"),
                                 edit_links(names), keys=["id_estado"])
    sizes = comps.groupBy("id_estado", "componente").agg(F.count(F.lit(1)).alias("tamanho"))
    return (comps.join(sizes, ["id_estado", "componente"])
            .select("id_estado", F.col("v").alias("nome"), F.col("componente").alias("grupo"),
                    F.col("tamanho").cast("bigint"))
            .orderBy("id_estado", "grupo", "nome"))


def name_variant_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of municipality names within each state that differ by single character edits."""
    return name_clusters(read_flat(spark, tables, "municipios"))
