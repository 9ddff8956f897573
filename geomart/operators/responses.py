"""Operators over the HTTP exchange log: usable exchanges, the page each refresh uses,
and the elements of the used bodies.

An exchange is usable when its status is 200 and its body parses as a JSON array.
For every requested page ``(url, pagina)`` a refresh uses the latest usable
exchange (by receipt time, then the larger id). Pages are the unit of work: a page
is bounded in size however skewed the parent keys are, so grouping by page never
concentrates a hot parent in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.json import element_text, is_object, parse_with_mark, refuse_oversized, whole_array
from geomart.session import durable

PAGE = ("url", "pagina")
ENTITY_PAGE = ("entidade", "url", "pagina")


def small_tasks(df: DataFrame) -> int:
    """A number of tasks that each hold an eighth of a file block of ``df``, a plain scan; the cores at least."""
    return max(df.sparkSession.sparkContext.defaultParallelism, 8 * df.rdd.getNumPartitions())


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows evenly over tasks that each hold a small part of a file block.

    Files are compressed, and the large bodies of a listing lie side by side: read block
    by block, one task could hold a gigabyte of text. Rows are dealt by their number,
    which needs no sort of the rows and has no hot key.
    """
    if df.isStreaming:
        return df
    return df.withColumn("_n", F.monotonically_increasing_id()).repartition(small_tasks(df), "_n").drop("_n")


def latest_version_rows(log: DataFrame, version: tuple[str, ...] = ("recebido_em", "resposta_id")) -> DataFrame:
    """The rows of ``log`` that belong to each page's latest version (greatest ``version`` tuple).

    The latest version per page is an aggregation, combined map-side, so a page
    with very many rows or copies costs one row per task before the shuffle; the
    rows are then kept by a semi-join on page and version, whose hot keys
    adaptive execution splits across tasks. No page is ever buffered whole.
    """
    latest = (log.groupBy(*PAGE).agg(F.max(F.struct(*version)).alias("_v"))
              .select(*PAGE, *[F.col("_v")[c].alias(c) for c in version]))
    return log.join(latest, [*PAGE, *version], "left_semi")


def with_body(respostas: DataFrame) -> DataFrame:
    """Add ``_itens`` (the parsed array or null) and ``_utilizavel`` (usable flag)."""
    page = F.concat_ws(" page ", "url", "pagina")
    # Each step has its own projection: Spark then parses a body once, however often the result is used.
    return (spread(respostas).withColumn("_lido", parse_with_mark(F.col("corpo")))
            .withColumn("_itens", whole_array(F.col("_lido"))).drop("_lido")
            .withColumn("_itens", F.when(F.col("status") == 200, refuse_oversized(F.col("_itens"), F.col("corpo"), page)))
            .withColumn("_utilizavel", (F.col("status") == 200) & F.col("_itens").isNotNull())
            .withColumn("_utilizavel", F.coalesce(F.col("_utilizavel"), F.lit(False))))


def usable_pages(respostas: DataFrame, page: tuple[str, ...] = PAGE) -> DataFrame:
    """The pages that have a usable exchange, each once.

    The flag is filtered after it was aggregated. A filter on it alone would move below
    the projections of :func:`with_body` and parse every body several times.
    """
    return with_body(respostas).groupBy(*page).agg(F.max("_utilizavel").alias("_ok")).where("_ok").select(*page)


def used_exchanges(respostas: DataFrame, entidade: str | None = None, page: tuple[str, ...] = PAGE, held: Column | None = None) -> DataFrame:
    """One row per page with a usable exchange: that page's latest usable exchange.

    ``page`` names a page; pass ``ENTITY_PAGE`` where each entity chooses among its own
    exchanges only. ``held``, an array made from ``_itens``, takes its place before the
    exchanges are compared, so that only what a job needs of a body is moved. The filters on status and entity reach the Parquet scan, so no
    failed exchange and no other entity's body is read. Usable exchanges sort first within a page and the first row wins;
    filtering on usability after the window keeps the body parsed once (a filter
    below the projection would parse it a second time). ``row_number() == 1``
    lets Spark keep only each partition's winner before the shuffle (a window
    group limit), so extra copies of a page are dropped map-side.
    """
    if entidade is not None:
        respostas = respostas.where(F.col("entidade") == entidade)
    parsed = with_body(respostas.where(F.col("status") == 200))
    if held is not None:
        parsed = parsed.withColumn("_itens", held)
    w = Window.partitionBy(*page).orderBy(F.col("_utilizavel").desc(), F.col("recebido_em").desc(),
                                          F.col("resposta_id").desc())
    return (parsed.withColumn("_ordem", F.row_number().over(w))
            .where((F.col("_ordem") == 1) & F.col("_utilizavel"))
            .drop("_ordem", "_utilizavel"))


def body_elements(used: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per top-level element of each used body, with its 0-based position."""
    return (used.select("resposta_id", "entidade", "url", "pagina", "chave_pai", *extra,
                        F.posexplode("_itens").alias("posicao", "elemento")))


def marked_elements(used: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Every element of each used body, and behind them one marker (``_marca``) without an element, from one pass."""
    both = F.concat("_itens", F.array(F.lit(None).cast("variant")))
    return (used.select("entidade", *keep, F.size("_itens").alias("_n"), F.posexplode(both).alias("posicao", "elemento"))
            .select("entidade", *keep, "elemento", (F.col("posicao") == F.col("_n")).alias("_marca")))


def latest_responses(respostas: DataFrame) -> DataFrame:
    """Per page with a usable exchange: the chosen exchange, its element count and attempts.

    One aggregation per page: ``count(*)`` counts every exchange, while ``max_by``
    ignores the ordering key of unusable ones, so failures never win.
    """
    parsed = with_body(respostas)
    order = F.when(F.col("_utilizavel"), F.struct("recebido_em", "resposta_id"))
    chosen = F.struct("entidade", "chave_pai", "resposta_id", F.size("_itens").alias("registros"))
    agg = (parsed.groupBy(*PAGE)
           .agg(F.count(F.lit(1)).cast("int").alias("tentativas"),
                F.max_by(chosen, order).alias("escolhida")))
    return (agg.where(F.col("escolhida").isNotNull())
            .select("url", "pagina", "escolhida.entidade", "escolhida.chave_pai", "escolhida.resposta_id",
                    F.col("escolhida.registros").cast("int").alias("registros"), "tentativas"))


def response_errors(respostas: DataFrame) -> DataFrame:
    """Unusable exchanges, why, and whether the same page was recovered by another exchange.

    Recovery is one flag per page from a partial aggregation (a page retried a
    huge number of times still reduces map-side) joined back to the failures,
    rather than a window that would gather all of a page's exchanges in one task.
    The narrow per-exchange outcome is checkpointed so bodies are parsed once.
    """
    parsed = durable(with_body(respostas).drop("corpo", "_itens"))
    recovered = (parsed.groupBy(*PAGE)
                 .agg(F.max(F.col("_utilizavel").cast("int")).alias("_ok")))
    motivo = (F.when(F.col("status").isNull(), "sem_resposta")
              .when(F.col("status") != 200, "http")
              .otherwise("corpo_invalido"))
    return (parsed.where(~F.col("_utilizavel")).join(recovered, list(PAGE))
            .select("resposta_id", "entidade", "url", "pagina", "recebido_em", "status", "erro",
                    motivo.alias("motivo"), (F.col("_ok") == 1).alias("recuperada")))


def parse_response_records(respostas: DataFrame) -> DataFrame:
    """Every element of every used body as JSON text, with its position and kind."""
    used = used_exchanges(respostas)
    return (body_elements(used)
            .select("resposta_id", "entidade", "url", "pagina",
                    F.col("posicao").cast("int").alias("posicao"),
                    is_object(F.col("elemento")).alias("objeto"),
                    element_text(F.col("elemento")).alias("registro")))


def pages_without_usable(respostas: DataFrame) -> DataFrame:
    """Requested pages that have exchanges but none usable, per entity."""
    parsed = with_body(respostas).drop("corpo", "_itens")
    return (parsed.groupBy("entidade", *PAGE)
            .agg(F.count(F.lit(1)).alias("tentativas"), F.max(F.col("_utilizavel").cast("int")).alias("ok"))
            .where(F.col("ok") == 0).drop("ok"))
