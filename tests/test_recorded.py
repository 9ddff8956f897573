"""Fetching from a recorded log instead of the service."""

from geomart.plans.refetch import fanout_retry_rounds, fetch_responses
from geomart.sources.tables import read_respostas


def test_the_first_attempt_gets_the_first_recorded_exchange(spark, sf0001):
    fetched = {(r.url, r.pagina): (r.status, r.corpo) for r in fetch_responses(spark, sf0001).collect()}
    first = {}
    for r in read_respostas(spark, sf0001).orderBy("recebido_em", "resposta_id").collect():
        first.setdefault((r.url, r.pagina), (r.status, r.corpo))
    assert fetched and all(got == first.get(page, (404, None)) for page, got in fetched.items())


def test_rounds_recover_what_the_log_recovered(spark, sf0001):
    summary = {r.entidade: r for r in fanout_retry_rounds(spark, sf0001).collect()}
    assert len(summary) == 8 and summary["estados"].sem_resposta == 0 and summary["regioes"].sem_resposta == 0
    for r in summary.values():
        assert r.com_resposta + r.sem_resposta == r.pedidos and r.trocas >= r.pedidos
    assert sum(r.trocas for r in summary.values()) > sum(r.pedidos for r in summary.values())
