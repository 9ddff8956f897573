"""Helpers shared by the text operators: tables, folds and durable intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.session import shared_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A row's fold from its key alone: the CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def work_folder(spark: SparkSession) -> str:
    """A new folder in the cluster's shared checkpoint folder.

    Only a session on this one machine may leave ``spark.checkpoint.dir`` unset; it
    then gets a temporary folder.
    """
    unset = not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())
    if unset and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{shared_dir(spark)}/llm-{uuid.uuid4().hex}"


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: list[str] = []


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back: its plan never runs again, whatever executors are lost.

    So Spark may remove the plan's shuffle files at once, instead of when the driver next collects its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    _written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession, folder: str, keep: tuple[str, ...]) -> None:
    """Remove the tables that :func:`stored` wrote into ``folder`` in this run and nothing reads any more: all but ``keep``."""
    kept = {f"{folder}/{name}" for name in keep}
    for path in [p for p in _written if p.rpartition("/")[0] == folder and p not in kept]:
        at = spark._jvm.org.apache.hadoop.fs.Path(path)
        at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)
        _written.remove(path)
