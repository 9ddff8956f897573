"""Numbering rows in a global order without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(df: DataFrame, order: Sequence[str | Column], alias: str, path: str) -> DataFrame:
    """``df`` with each row's place in the given order, from 1 without gaps; stored under ``path`` on the way.

    Rows are dealt over tasks by ranges of the order and sorted there. A row's place is
    its place within its task plus the rows of all tasks before; only these counts, one
    per task, reach the Spark driver. The order must not leave ties between different rows.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()  # the task's number, then the row's place within the task
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_tarefa", F.shiftright(place, 33)).withColumn("_linha", place.bitwiseAND(F.lit((1 << 33) - 1))).write.parquet(path))
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("_tarefa").agg(F.count(F.lit(1)).alias("n")).orderBy("_tarefa").collect()
    before = accumulate((r["n"] for r in sizes), initial=0)
    starts = spark.createDataFrame([(r["_tarefa"], b) for r, b in zip(sizes, before)], "_tarefa bigint, _antes bigint")
    return stored.join(starts, "_tarefa").withColumn(alias, F.col("_antes") + F.col("_linha") + 1).drop("_tarefa", "_linha", "_antes")
