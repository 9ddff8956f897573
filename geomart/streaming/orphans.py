"""Children whose parent is unknown, watched while responses arrive in any order.

Two logs under the watch's folder, one part per batch, hold what the stream has brought:

* ``paginas``: the keys in each page's latest usable exchange of the batch. If that
  exchange is the page's newest so far, the keys of the one before are taken back.
* ``chaves``: by how much the batch changed the number of parent rows and of child rows
  that hold a key. When a key with children has no parent row, an alarm is raised; when
  the parent arrives, however late, or the children go, it is withdrawn.

Only pages and keys that a batch touches are counted again, and every count is an
aggregation, so no parent is too hot. A batch replayed after a failure sees the parts
before its own and replaces its own, so no alarm is lost or repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.json import get_bigint
from geomart.operators.responses import ENTITY_PAGE, with_body
from geomart.plans.entities import entity
from geomart.streaming.common import respostas_stream, run_folder, table_glob

# Child table, the column that refers to its parent, and the parent table.
EDGES = (("estados", "regiao_id", "regioes"), ("intermediarias", "uf_id", "estados"),
         ("imediatas", "regiao_intermediaria_id", "intermediarias"), ("municipios", "mesorregiao_uf_id", "estados"),
         ("distritos", "municipio_id", "municipios"), ("subdistritos", "distrito_id", "distritos"))
PARENTS = {child: parent for child, _, parent in EDGES}
COLUMNS = {child: column for child, column, _ in EDGES}

PAGES = "entidade string, url string, pagina int, recebido_em timestamp, resposta_id bigint, ids array<bigint>, pais array<bigint>"
KEYS = "pai string, valor bigint, tabela string, n bigint"
ALARMS = "tabela string, valor bigint, linhas bigint"


def _at(path: tuple[str, ...]) -> Column:
    """The integer at a path of every record of a page."""
    return F.transform("_itens", lambda x: get_bigint(x, path))


def page_keys(respostas: DataFrame) -> DataFrame:
    """Per page its latest usable exchange, the ids of its records that others may refer to and the parent ids they hold."""
    def read(names, column_of) -> Column:
        found = F
        for name in names:
            path = next(c.path for c in entity(name).columns if c.name == column_of(name))
            found = found.when(F.col("entidade") == name, _at(path))
        return F.filter(found, lambda k: k.isNotNull())

    log = with_body(respostas.where((F.col("status") == 200) & F.col("entidade").isin(*{*PARENTS, *PARENTS.values()})))
    keys = log.select(*ENTITY_PAGE, "recebido_em", "resposta_id", "_utilizavel",
                      read(sorted(set(PARENTS.values())), lambda name: entity(name).id_column).alias("ids"),
                      read(PARENTS, COLUMNS.get).alias("pais"))
    # Filtering behind the window keeps each body parsed once.
    latest = Window.partitionBy(*ENTITY_PAGE).orderBy(F.desc("_utilizavel"), F.desc("recebido_em"), F.desc("resposta_id"))
    return keys.withColumn("_ordem", F.row_number().over(latest)).where("_ordem = 1 and _utilizavel").drop("_ordem", "_utilizavel")


def touched(log: DataFrame, batch_id: int, keys: tuple[str, ...]) -> DataFrame:
    """The rows of a batch, and the rows of earlier batches with the same ``keys``."""
    new, old = log.where(F.col("lote") == batch_id), log.where(F.col("lote") < batch_id)
    named = new.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    return new.unionByName(old.join(named, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_semi"))


def key_changes(pages: DataFrame, batch_id: int) -> DataFrame:
    """By how much a batch changed the rows per key: a parent's own under no table, a child's under its table."""
    page = Window.partitionBy(*ENTITY_PAGE)
    version = F.struct("recebido_em", "resposta_id", -F.col("lote"))  # of equal exchanges the first one stays
    now, before = F.max("_v").over(page), F.max(F.when(F.col("lote") < batch_id, F.col("_v"))).over(page)
    sign = F.col("_v").eqNullSafe(F.col("_agora")).cast("bigint") - F.col("_v").eqNullSafe(F.col("_antes")).cast("bigint")
    moved = (touched(pages, batch_id, ENTITY_PAGE).withColumn("_v", version).withColumn("_agora", now).withColumn("_antes", before)
             .withColumn("n", sign).where("n != 0"))
    parent = reduce(lambda c, e: c.when(F.col("entidade") == e[0], e[2]), EDGES, F)
    own = moved.select(F.col("entidade").alias("pai"), F.explode("ids").alias("valor"), F.lit("").alias("tabela"), "n")
    held = moved.select(parent.alias("pai"), F.explode("pais").alias("valor"), F.col("entidade").alias("tabela"), "n")
    return own.unionByName(held).groupBy("pai", "valor", "tabela").agg(F.sum("n").alias("n")).where("n != 0")


def alarm_changes(keys: DataFrame, batch_id: int) -> DataFrame:
    """The alarms that a batch raised, changed or withdrew (no rows left)."""
    counts = (touched(keys, batch_id, ("pai", "valor")).groupBy("pai", "valor", "tabela")
              .agg(F.sum("n").alias("agora"), F.sum(F.when(F.col("lote") < batch_id, F.col("n")).otherwise(0)).alias("antes")))
    key = Window.partitionBy("pai", "valor")

    def alarm(n: str) -> Column:
        known = F.max(F.when(F.col("tabela") == "", F.col(n))).over(key)
        return F.when(known > 0, 0).otherwise(F.col(n))

    return (counts.select("tabela", "valor", alarm("agora").alias("linhas"), alarm("antes").alias("_antes"))
            .where("tabela != '' and linhas != _antes").drop("_antes"))


class OrphanWatch:
    """Follows the exchange log under ``source``; alarms and progress are kept under ``root``."""

    def __init__(self, spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source, self.root, self.max_files = source, root.rstrip("/"), max_files_per_trigger

    def _replace(self, name: str, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("lote", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("lote").parquet(f"{self.root}/{name}"))

    def _log(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(f"{schema}, lote bigint").parquet(f"{self.root}/{name}")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":  # no batch yet
                return spark.createDataFrame([], f"{schema}, lote bigint")
            raise

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # An object that repeats a key is valid JSON: its last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self._replace("paginas", page_keys(batch), batch_id)
        self._replace("chaves", key_changes(self._log(spark, "paginas", PAGES), batch_id), batch_id)
        self._replace("alarmes", alarm_changes(self._log(spark, "chaves", KEYS), batch_id), batch_id)

    def start(self, available_now: bool = True):
        stream = respostas_stream(self.spark, self.source, self.max_files)
        writer = stream.writeStream.option("checkpointLocation", f"{self.root}/checkpoint").foreachBatch(self._write_batch)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every alarm raised, changed or withdrawn (``linhas`` 0), with its batch."""
        return self._log(spark, "alarmes", ALARMS)

    def orphans(self, spark: SparkSession) -> DataFrame:
        """The alarms that stand: tabela, coluna, valor and the child rows that hold it."""
        column = reduce(lambda c, e: c.when(F.col("tabela") == e[0], e[1]), EDGES, F)
        return (self.changes(spark).groupBy("tabela", "valor").agg(F.max_by("linhas", "lote").alias("linhas")).where("linhas > 0")
                .select("tabela", column.alias("coluna"), "valor", "linhas"))


def stream_orphan_keys(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Watch the whole exchange log as a stream; returns the orphans that remain.

    Run again with the same ``root``, it goes on from where a stopped run got to.
    """
    watch = OrphanWatch(spark, table_glob(tables, "respostas"), root or run_folder(spark, "orfaos"))
    watch.start().awaitTermination()
    return watch.orphans(spark)
