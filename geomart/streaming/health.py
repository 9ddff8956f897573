"""Streaming monitor of the exchange log: per entity and hour of receipt, exchanges,
usable responses, failures and records.

The aggregation has no watermark on purpose: late exchanges (days late) are still
counted in their own hour. Its state is one row per (entity, hour), which grows
with the covered time span, not with the data volume. Progress and state live in
the checkpoint, so a restarted query resumes without counting a file twice; each
micro-batch publishes the whole (small) result as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.operators.responses import with_body
from geomart.sources.tables import TableStore
from geomart.streaming.common import respostas_stream, run_folder, table_glob


def health_aggregate(exchanges: DataFrame) -> DataFrame:
    """Per (entidade, hora): trocas, utilizaveis, falhas and registros (works on a stream or a batch)."""
    parsed = with_body(exchanges)
    usable = F.col("_utilizavel").cast("long")
    return (parsed.groupBy("entidade", F.date_trunc("hour", F.col("recebido_em")).alias("hora"))
            .agg(F.count(F.lit(1)).alias("trocas"),
                 F.sum(usable).alias("utilizaveis"),
                 F.sum(F.when(F.col("_utilizavel"), F.size("_itens"))).alias("registros"))
            .select("entidade", "hora", "trocas", F.col("utilizaveis").cast("bigint"),
                    (F.col("trocas") - F.col("utilizaveis")).cast("bigint").alias("falhas"),
                    F.coalesce(F.col("registros"), F.lit(0)).cast("bigint").alias("registros")))


class ResponseHealthMonitor:
    """Runs the monitor from ``source`` into a versioned result table under ``root``."""

    def __init__(self, spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/resultado")
        self.max_files = max_files_per_trigger

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write("saude_respostas", batch)

    def start(self, available_now: bool = True):
        agg = health_aggregate(respostas_stream(self.spark, self.source, self.max_files))
        writer = (agg.writeStream.outputMode("complete")
                  .option("checkpointLocation", f"{self.root}/checkpoint")
                  .foreachBatch(self._publish))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        return self.store.read("saude_respostas")


def stream_response_health(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Run the monitor over the whole exchange log and return its final result.

    Run again with the same ``root``, it goes on from where a stopped run got to.
    """
    monitor = ResponseHealthMonitor(spark, table_glob(tables, "respostas"), root or run_folder(spark, "saude"))
    monitor.start().awaitTermination()
    return monitor.result()


STREAM_RESPONSE_HEALTH_SQL = """
with t as (select *, coalesce(status = 200 and case when json_valid(corpo) then json_type(corpo) = 'ARRAY' else false end,
                              false) as ok from respostas)
select entidade, date_trunc('hour', recebido_em) as hora, count(*) as trocas,
       count(*) filter (where ok) as utilizaveis, count(*) filter (where not ok) as falhas,
       coalesce(sum(case when ok then json_array_length(corpo) end), 0)::bigint as registros
from t group by 1, 2
"""
