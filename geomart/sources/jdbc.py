"""Relational database export: write tables over JDBC and read them back.

Spark's JDBC writer replaces a table by dropping (or truncating) and refilling it,
which is not atomic. ``replace_table`` therefore fills and reads a side table first: a
failure there leaves the target as it was. A failure during the refill itself can lose
the target's earlier rows; the new ones are then complete in the side table, which is
kept for that. Any JDBC database whose driver is on the classpath works; the connection
is passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, name: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, name, properties=properties or {})


def replace_table(df: DataFrame, url: str, name: str, properties: dict | None = None,
                  side_suffix: str = "__novo") -> int:
    """Replace ``name`` with the rows of ``df``; returns the row count read back."""
    props = properties or {}
    side = f"{name}{side_suffix}"
    df.write.jdbc(url, side, mode="overwrite", properties=props)
    staged = read_table(df.sparkSession, url, side, props)
    expected = staged.count()
    staged.write.jdbc(url, name, mode="overwrite", properties=props)
    written = read_table(df.sparkSession, url, name, props).count()
    if written != expected:
        raise RuntimeError(f"table {name}: {written} rows written, {expected} expected")
    return written


def export_tables(spark: SparkSession, frames: dict[str, DataFrame], url: str,
                  properties: dict | None = None) -> DataFrame:
    """Write each named DataFrame to the database, replacing same-named tables; one count per table."""
    rows = [(name, replace_table(df, url, name, properties)) for name, df in frames.items()]
    return spark.createDataFrame(rows, "tabela string, linhas bigint")
