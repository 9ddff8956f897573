"""Streaming landing of subdistricts: keep the flat table current as responses arrive.

Each micro-batch keeps, per page, its latest usable exchange within the batch and
appends that exchange's flat rows plus one marker row, tagged with the exchange's
receipt time and id, to a log partitioned by batch id. Writing a batch replaces only its own partition
(dynamic partition overwrite), so a batch replayed after a failure rewrites the
same rows instead of adding copies. The current table resolves the log: per page,
only the rows of its latest exchange across all batches survive, so a newer usable
copy replaces a page and an older or failed one changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.operators.responses import latest_version_rows, marked_elements, used_exchanges
from geomart.plans.entities import entity
from geomart.plans.extract import entity_records, record_columns
from geomart.sources.tables import TableStore
from geomart.streaming.common import respostas_stream, run_folder, table_glob

VERSION = ("recebido_em", "resposta_id")
PAGE_KEYS = ("url", "pagina", "recebido_em", "resposta_id")


def page_rows(exchanges: DataFrame, name: str) -> DataFrame:
    """Flat rows of each page's latest usable exchange in ``exchanges``, with url, pagina and version.

    Every used exchange also leaves one marker row (``_marca``), so an exchange
    whose array is empty still records that its page now has no rows.
    """
    ent = entity(name)
    used = used_exchanges(exchanges, name)
    return (entity_records(marked_elements(used, PAGE_KEYS), PAGE_KEYS, "_marca").where("_marca or _linha")
            .select(*PAGE_KEYS, *record_columns(ent), "_marca"))


def current_rows(log: DataFrame, columns: list[str]) -> DataFrame:
    """Resolve the page log: the rows of each page's latest exchange only (markers dropped)."""
    return latest_version_rows(log, VERSION).where(~F.col("_marca")).select("url", "pagina", *columns)


def _latest_versions(log: DataFrame) -> DataFrame:
    """Rows and markers of each page's latest exchange, versions kept (the compacted form)."""
    return latest_version_rows(log, VERSION)


class StreamingLanding:
    """Lands one entity's pages from a stream of exchanges into a log under ``root``.

    ``compact`` folds the batches seen so far into a base table (each page's latest
    exchange only); reads then resolve the base plus the newer batches, so the
    work of a read does not grow with the history of the stream.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, name: str = "subdistritos",
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.name = name
        self.max_files = max_files_per_trigger
        self.base = TableStore(spark, f"{self.root}/base")

    @property
    def log_path(self) -> str:
        return f"{self.root}/paginas"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = page_rows(batch, self.name).withColumn("lote", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("lote").parquet(self.log_path))

    def start(self, available_now: bool = True):
        stream = respostas_stream(self.spark, self.source, self.max_files)
        writer = (stream.writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
                  .foreachBatch(self._write_batch))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":  # no batch yet
                return None
            raise

    def _pending(self) -> DataFrame | None:
        """The compacted base plus the log batches written after it."""
        log = self._log()
        if not self.base.exists("paginas"):
            return log
        base = self.base.read("paginas")
        upto = base.agg(F.max("lote")).scalar()
        if upto is None:  # an empty base covers no batch yet
            upto = -1
        newer = log.where(F.col("lote") > upto) if log is not None else None
        return base if newer is None else base.unionByName(newer)

    def compact(self) -> None:
        """Publish each page's latest exchange so far as the new base (a new table version)."""
        pending = self._pending()
        if pending is not None:
            self.base.write("paginas", _latest_versions(pending))

    def table(self) -> DataFrame:
        columns = entity(self.name).column_names
        pending = self._pending()
        if pending is None:
            schema = "url string, pagina int, " + ", ".join(f"{c.name} {c.dtype}" for c in entity(self.name).columns)
            return self.spark.createDataFrame([], schema)
        return current_rows(pending, columns)


def stream_land_subdistritos(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land the subdistricts from the whole exchange log as a stream; return the current table.

    Run again with the same ``root``, it goes on from where a stopped run got to.
    """
    landing = StreamingLanding(spark, table_glob(tables, "respostas"), root or run_folder(spark, "fluxo-subdistritos"))
    landing.start().awaitTermination()
    return landing.table()
