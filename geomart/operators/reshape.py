"""Reshaping operators: flatten nested structs, explode arrays, unpivot yearly columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    """Backtick-quote a column name that may hold dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def flatten_struct(df: DataFrame, column: str, sep: str = ".", prefix: str | None = None) -> DataFrame:
    """Replace a struct column by one column per leaf field, at any depth.

    Leaf names join the path with ``sep`` (``a.b.c`` by default); the other columns
    stay in place. It is a single projection, so no join or row index is needed to
    put the flattened fields back beside their row.
    """
    field = df.schema[column]
    leaves: list[tuple[list[str], object]] = []

    def walk(path, dtype):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(path + [f.name], f.dataType)
        else:
            leaves.append((path, dtype))

    walk([], field.dataType)
    head = prefix if prefix is not None else column
    cols = []
    for c in df.columns:
        if c != column:
            cols.append(F.col(quote(c)))
            continue
        for path, _ in leaves:
            expr = F.col(quote(column))
            for p in path:
                expr = expr.getField(p)
            cols.append(expr.alias(sep.join([head, *path]) if head else sep.join(path)))
    return df.select(cols)


def explode_nested(df: DataFrame, column: str, *fields: str, alias: str = "item") -> DataFrame:
    """One row per element of an array nested through struct fields, e.g. ``resultados.series``.

    Each level is exploded with ``explode`` so null or empty arrays give no rows.
    """
    out = df.withColumn(alias, F.explode(F.col(quote(column))))
    for f in fields:
        out = out.withColumn(alias, F.explode(F.col(alias).getField(f)))
    return out


def unpivot_years(df: DataFrame, ids: Sequence[str], years: Iterable[int], prefix: str = "serie_",
                  value: str = "valor") -> DataFrame:
    """Turn ``<prefix><year>`` columns into ``(ano, <value>)`` rows, dropping null cells.

    ``DataFrame.unpivot`` is one scan and an Expand (a UNION ALL per year would scan
    the input once per year); it keeps nulls, so they are filtered afterwards.
    """
    years = list(years)
    long = df.unpivot(list(ids), [f"{prefix}{y}" for y in years], "coluna", value)
    return (long.where(F.col(value).isNotNull())
            .withColumn("ano", F.substring_index("coluna", "_", -1).cast("int"))
            .select(*ids, "ano", value))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates and filling missing columns with nulls."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
