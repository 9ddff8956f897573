"""Orphans of a stream of exchanges against the extracted tables, whatever the order of arrival."""

from pyspark.sql import functions as F

from geomart.plans.extract import extract_entity
from geomart.sources.tables import RESPOSTAS_SCHEMA, read_respostas
from geomart.streaming.orphans import EDGES, OrphanWatch, alarm_changes, key_changes, page_keys, stream_orphan_keys


def by_batch(log):
    out = set()
    for child, column, parent in EDGES:
        known = {r[0] for r in extract_entity(log, parent).collect()}
        for r in extract_entity(log, child).where(F.col(column).isNotNull()).groupBy(column).count().collect():
            if r[0] not in known:
                out.add((child, column, r[0], r[1]))
    return out


def test_orphans_of_the_whole_log(spark, sf0001, scratch):
    got = {tuple(r) for r in stream_orphan_keys(spark, sf0001, scratch).collect()}
    assert got == by_batch(read_respostas(spark, sf0001)) and got


def test_an_alarm_goes_when_the_parent_arrives_late_after_a_restart(spark, scratch):
    """Exchanges made up for the test, one file each; every step is a new run over the same folder."""
    place = '{"id": %d, "nome": "n", "municipio": {"id": %d}}'
    town = '{"id": %d, "nome": "n", "microrregiao": {"mesorregiao": {"UF": {"id": 1}}}}'
    steps = [("distritos", 1, 1, "[" + ",".join(place % p for p in ((1, 7), (2, 7), (3, 8))) + "]", {(7, 2), (8, 1)}),
             ("municipios", 1, 1, "[" + town % 7 + "]", {(8, 1)}),
             ("municipios", 2, 1, "[" + town % 7 + "]", {(8, 1)}),
             ("distritos", 1, 0, "[]", {(8, 1)}),  # older than the page's first exchange
             ("municipios", 1, 2, "[]", {(8, 1)}),  # the other page still holds 7
             ("municipios", 2, 2, "cut off", {(8, 1)}),
             ("municipios", 2, 3, "[]", {(7, 2), (8, 1)}),
             ("distritos", 1, 3, "[" + place % (1, 7) + "]", {(7, 1)})]
    for k, (name, page, when, body, want) in enumerate(steps):
        (spark.createDataFrame([(k, name, name, None, page, None, 200, body, None)], RESPOSTAS_SCHEMA)
         .withColumn("recebido_em", F.lit(f"2026-01-0{when + 1}").cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{scratch}/log"))
        watch = OrphanWatch(spark, f"{scratch}/log", f"{scratch}/watch")
        watch.start().awaitTermination()
        assert {(r.valor, r.linhas) for r in watch.orphans(spark).where("tabela = 'distritos'").collect()} == want, k
    assert watch.changes(spark).where("tabela = 'distritos'").count() == 6  # each change once


def test_batches_of_one_file_each_add_up_to_the_whole_log(spark, sf0001, scratch):
    """Every exchange comes twice, in different batches, and no plan runs Python for single keys."""
    log = read_respostas(spark, sf0001)
    for half in (log.where("resposta_id % 2 = 0"), log, log.where("resposta_id % 2 = 1")):
        half.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    watch = OrphanWatch(spark, f"{scratch}/log", f"{scratch}/watch", max_files_per_trigger=1)
    watch.start().awaitTermination()
    assert {tuple(r) for r in watch.orphans(spark).collect()} == by_batch(log)
    assert spark.read.parquet(f"{scratch}/watch/paginas").select("lote").distinct().count() == 3
    plan = alarm_changes(key_changes(page_keys(log).withColumn("lote", F.lit(0)), 0).withColumn("lote", F.lit(0)), 0)
    assert "Python" not in (text := plan._jdf.queryExecution().toString()) and "Pandas" not in text
