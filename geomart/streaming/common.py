"""Shared pieces of the streaming jobs: the exchange-log source and run folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geomart.session import shared_dir
from geomart.sources.tables import RESPOSTAS_SCHEMA


def respostas_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The exchange log as a stream of new files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(RESPOSTAS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(tables: str, name: str) -> str:
    """A glob that matches exactly ``<tables>/<name>.parquet``.

    The streaming file source watches folders or globs, not single files; the
    one-letter character class makes a glob that still names only that file.
    """
    return f"{tables.rstrip('/')}/{name}.parque[t]"


def run_folder(spark: SparkSession, label: str) -> str:
    return f"{shared_dir(spark)}/geomart/{label}-{uuid.uuid4().hex}"
