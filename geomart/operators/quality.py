"""Quality gate checks on a landing candidate: emptiness, all-null rows, repeated rows,
required columns and their types.

All table-level counts come from one grouping by every column: it gives the row
count, the repeated rows and the largest multiplicity at once, with nulls equal
to nulls. Only the handful of summary rows is ever brought to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from geomart.operators.reshape import quote


def duplicate_stats(df: DataFrame, filled: Sequence[str] = ()) -> DataFrame:
    """One row: ``linhas``, ``distintas``, ``excedentes``, ``max_repeticoes`` and ``nulas``.

    ``nulas`` counts rows null in every column. Grouping by all columns treats null
    as equal to null and compares text exactly. For each column named in
    ``filled``, ``_preenchidas_<i>`` counts its non-null values from the same groups.
    """
    cols = [F.col(quote(c)) for c in df.columns]
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & c.isNull()
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_vazia", all_null)
    extra = [F.coalesce(F.sum(F.when(F.col(quote(c)).isNotNull(), F.col("_n"))), F.lit(0)).alias(f"_preenchidas_{i}")
             for i, c in enumerate(filled)]
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("linhas"),
        F.count(F.lit(1)).cast("bigint").alias("distintas"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("excedentes"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("max_repeticoes"),
        F.coalesce(F.sum(F.when(F.col("_vazia"), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulas"),
        *extra,
    )


def gate_report(df: DataFrame, entidade: str, contract: Sequence[tuple[str, DataType]]) -> DataFrame:
    """The gate's checks for one candidate table, one row each, all reported.

    ``vazio`` fails an empty table; ``linhas_nulas`` and ``duplicadas`` warn; per
    contract column, ``coluna`` fails if no column has that exact name and ``tipo``
    fails if its type differs or it holds no non-null value.
    """
    spark = df.sparkSession
    present = {f.name: f.dataType for f in df.schema.fields}
    counted = [c for c, _ in contract if c in present]
    s = duplicate_stats(df, counted).first()
    nonnull = {c: s[f"_preenchidas_{i}"] for i, c in enumerate(counted)}
    rows = [
        (entidade, "vazio", None, "erro", 1 if s["linhas"] == 0 else 0),
        (entidade, "linhas_nulas", None, "aviso", int(s["nulas"])),
        (entidade, "duplicadas", None, "aviso", int(s["excedentes"])),
    ]
    for name, dtype in contract:
        missing = name not in present
        rows.append((entidade, "coluna", name, "erro", 1 if missing else 0))
        bad_type = missing or present[name] != dtype or nonnull.get(name, 0) == 0
        rows.append((entidade, "tipo", name, "erro", 1 if bad_type else 0))
    out = spark.createDataFrame(rows, "entidade string, verificacao string, coluna string, severidade string, "
                                      "falhas bigint")
    return out.withColumn("aprovado", (F.col("falhas") == 0) | (F.col("severidade") == "aviso"))
