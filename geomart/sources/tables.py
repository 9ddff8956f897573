"""Reading the flat tables and publishing tables atomically.

Flat tables live as ``<root>/<name>.parquet``. :class:`TableStore` keeps versioned
tables under a shared folder: every write lands in a fresh version folder and only
becomes current once a commit record for it is written, so a failed or interrupted
write never hides or damages the version readers see.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from geomart.plans.entities import ENTITIES

RESPOSTAS_SCHEMA = StructType([
    StructField("resposta_id", LongType()),
    StructField("entidade", StringType()),
    StructField("url", StringType()),
    StructField("chave_pai", LongType()),
    StructField("pagina", IntegerType()),
    StructField("recebido_em", TimestampType()),
    StructField("status", IntegerType()),
    StructField("corpo", StringType()),
    StructField("erro", StringType()),
])

TABLE_SCHEMAS = {**{name: e.schema for name, e in ENTITIES.items()}, "respostas": RESPOSTAS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_flat(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one flat table (``<root>/<name>.parquet``) with its columns as stored."""
    return spark.read.parquet(table_path(root, name))


def read_respostas(spark: SparkSession, root: str) -> DataFrame:
    """The HTTP exchange log, with its declared column types."""
    # An object that repeats a key is valid JSON: its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = read_flat(spark, root, "respostas")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RESPOSTAS_SCHEMA.fields])


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under ``root`` with an append-only commit log.

    ``write`` stores a DataFrame in ``<root>/<name>/v=<version>`` and then writes one
    commit record to its own folder ``<root>/_commits/tabela=<name>/versao=<version>``
    (distinct folders, so concurrent writers never share a job's temporary files);
    ``read`` returns the newest committed version. Until a table has a committed version, ``read`` falls back to the flat
    table of the same name under ``fallback`` (for example the previous refresh).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", fallback: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.fallback = fallback

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def write(self, name: str, df: DataFrame) -> str:
        version = _new_version()
        path = f"{self.root}/{name}/v={version}"
        writer = df.write.mode("errorifexists").format(self.fmt)
        if self.fmt == "json":
            writer = writer.option("ignoreNullFields", False)
        writer.save(path)
        self._commit(name, version, path)
        return path

    def _commit(self, name: str, version: str, path: str, key: str | None = None, buckets: int | None = None) -> None:
        record = self.spark.createDataFrame([(path, self.fmt, key, buckets)], "caminho string, formato string, chave string, baldes int")
        record.coalesce(1).write.mode("errorifexists").json(f"{self._commits}/tabela={name}/versao={version}")

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version; None if nothing was ever committed."""
        newest = self._newest(name)
        return newest and newest["caminho"]

    def _newest(self, name: str) -> Row | None:
        """The newest commit record of a table; None if nothing was ever committed.

        Only a missing commit folder means that. An unreadable or damaged record is an
        error: falling back would silently serve an older refresh.
        """
        try:
            log = (self.spark.read.option("basePath", self._commits).option("mode", "FAILFAST")
                   .schema("caminho string, formato string, chave string, baldes int, versao string")
                   .json(f"{self._commits}/tabela={name}"))
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        newest = log.orderBy(F.desc("versao")).first()
        if newest is None or newest["caminho"] is None:
            raise ValueError(f"the newest commit record of table {name!r} under {self.root} is damaged")
        return newest

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            if self.fallback is None:
                raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
            return read_flat(self.spark, self.fallback, name)
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
