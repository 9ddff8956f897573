"""Fetching every planned request, once or in rounds, from the service or from a recorded log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.plans.entities import DEFAULT_STATISTICS_URL
from geomart.plans.requests import plan_requests
from geomart.plans.retry import fetch_with_retries, with_known_pages
from geomart.sources.http import Transport, fetch
from geomart.sources.recorded import RecordedLog
from geomart.sources.tables import TableStore, read_flat, read_respostas
from geomart.streaming.common import run_folder


def planned_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The planned requests with every page that their listings had in the log of ``tables``."""
    planned = plan_requests(read_flat(spark, tables, "estados"), read_flat(spark, tables, "distritos"))
    planned = planned.unionByName(spark.createDataFrame([("populacao", None, DEFAULT_STATISTICS_URL)],
                                                        "entidade string, chave_pai bigint, url string"))
    return with_known_pages(planned, read_respostas(spark, tables))


def fetch_responses(spark: SparkSession, tables: str, service: Transport | None = None, root: str | None = None) -> DataFrame:
    """Fetch every page of every planned request once and store the exchanges.

    Without a ``service``, the log of ``tables`` answers.
    """
    store = TableStore(spark, root or run_folder(spark, "trocas"))
    store.write("respostas", fetch(planned_pages(spark, tables), service or RecordedLog(read_respostas(spark, tables))))
    return store.read("respostas")


def fanout_retry_rounds(spark: SparkSession, tables: str, service: Transport | None = None, root: str | None = None,
                        max_rounds: int = 3) -> DataFrame:
    """Fetch all planned pages, those without a usable answer again in further rounds; a summary per entity."""
    root = root or run_folder(spark, "rodadas")
    store = TableStore(spark, root)
    store.write("pedidos", planned_pages(spark, tables))
    planned = store.read("pedidos")
    log, missing = fetch_with_retries(spark, planned, root,
                                      service or RecordedLog(read_respostas(spark, tables)), max_rounds)
    counts = [df.groupBy("entidade").agg(F.count(F.lit(1)).alias(name))
              for df, name in ((planned, "pedidos"), (log, "trocas"), (missing, "sem_resposta"))]
    left = F.coalesce("sem_resposta", F.lit(0))
    return (counts[0].join(counts[1], "entidade", "left").join(counts[2], "entidade", "left")
            .select("entidade", "pedidos", F.coalesce("trocas", F.lit(0)).alias("trocas"), (F.col("pedidos") - left).alias("com_resposta"),
                    left.alias("sem_resposta")))
