"""Streaming jobs: files arrive in steps, the query restarts from its checkpoint, and the
final result equals the batch computation over all rows."""

import os
import tempfile

from pyspark.sql import functions as F

from geomart.plans.extract import extract_entity
from geomart.sources.tables import read_respostas
from geomart.streaming.health import ResponseHealthMonitor, health_aggregate
from geomart.streaming.landing import StreamingLanding
from tests.oracle import rows_of


def _split_log(spark, tables, parts=3):
    """Split the exchange log into ``parts`` files by a hash of the id, in a fresh folder."""
    resp = read_respostas(spark, tables)
    chunks = [resp.where(F.abs(F.hash("resposta_id")) % parts == i) for i in range(parts)]
    return resp, chunks


def _arrive(chunks, folder, i):
    chunks[i].coalesce(1).write.parquet(os.path.join(folder, f"parte={i}"))


def test_health_monitor_restarts_without_double_counting(spark, sf0001):
    resp, chunks = _split_log(spark, sf0001)
    source = tempfile.mkdtemp(prefix="fonte-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="saude-", dir="/tmp")
    _arrive(chunks, source, 0)
    ResponseHealthMonitor(spark, source + "/*", root).start().awaitTermination()
    _arrive(chunks, source, 1)
    _arrive(chunks, source, 2)
    monitor = ResponseHealthMonitor(spark, source + "/*", root)  # restart from the same checkpoint
    monitor.start().awaitTermination()
    assert rows_of(monitor.result()) == rows_of(health_aggregate(resp))


def test_streaming_landing_keeps_latest_usable_copy_per_page(spark, sf0001):
    resp, chunks = _split_log(spark, sf0001)
    source = tempfile.mkdtemp(prefix="fonte-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="pousar-", dir="/tmp")
    # Arrive newest-first: late copies must not overwrite newer pages.
    _arrive(chunks, source, 2)
    StreamingLanding(spark, source + "/*", root).start().awaitTermination()
    _arrive(chunks, source, 0)
    _arrive(chunks, source, 1)
    landing = StreamingLanding(spark, source + "/*", root)
    landing.start().awaitTermination()
    got = rows_of(landing.table().drop("url", "pagina"))
    assert got == rows_of(extract_entity(resp, "subdistritos"))
