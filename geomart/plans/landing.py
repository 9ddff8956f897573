"""Landing, loading and modelling jobs: the daily refresh from responses to the warehouse.

* ``refresh_landing`` extracts every entity from its used responses, gates it and
  replaces its landing file only when the gate passes.
* ``load_raw_tables`` replaces each raw table with its landing file's rows.
* ``build_warehouse`` stores the staging tables and defines the marts as views.
* ``upsert_landing`` merges the current extraction into the landed tables by id.
* ``landing_changes`` lists new, removed and renamed ids since the landed refresh.

Every replacement goes through :class:`~geomart.sources.tables.TableStore`: the new
version is written aside and becomes current only after it committed, so a failed
entity or write leaves the previous table in place and readable.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.json import field, get_bigint, get_text, json_type
from geomart.functions.text import with_compared_name
from geomart.operators.quality import duplicate_stats, gate_report
from geomart.operators.responses import ENTITY_PAGE, body_elements, small_tasks, used_exchanges
from geomart.plans.entities import BIGINT, ENTITIES, HIERARCHY, POPULACAO, Entity, entity
from geomart.plans.extract import entity_records, record_columns, records
from geomart.plans.models import dimension, fato_populacao, staging, staging_populacao
from geomart.session import concurrently, shared_dir
from geomart.sources.tables import TableStore, read_flat, read_respostas

ENTITY_ORDER = ("regioes", "estados", "intermediarias", "imediatas", "municipios", "distritos", "subdistritos",
                "populacao")

def expected_type(ent: Entity, dtype: str) -> str:
    """The JSON type the gate expects: integer for ids outside the population series, else string."""
    return "integer" if dtype == BIGINT and ent.name != POPULACAO.name else "string"

def staged_extraction(respostas: DataFrame, ent: Entity) -> DataFrame:
    """One entity's flat rows plus ``_tipos`` (JSON type per contract field) and ``_linha``."""
    recs = records(body_elements(used_exchanges(respostas, ent.name)), ent, with_totals=True)
    return staged_columns(recs, ent)

def staged_columns(recs: DataFrame, ent: Entity, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat columns, field types and the row flag from records (``elemento``, ``_linha``).

    Flattening and type detection come from one pass over the parsed records, so
    the gate and the landing file read the same rows.
    """
    return recs.select(*record_columns(ent), field_types(ent).alias("_tipos"), "_linha", *keep)

def field_types(ent: Entity):
    """The JSON type at each contract field of a record ``elemento``, as an array."""
    return F.array(*[json_type(field(F.col("elemento"), c.path)) for c in ent.columns])

def flat_rows(staged: DataFrame) -> DataFrame:
    """The landing rows of a staged extraction (population totals excluded)."""
    return staged.where(F.col("_linha")).drop("_tipos", "_linha", "chave_pai")

def field_type_counts(staged: DataFrame, ent: Entity) -> DataFrame:
    """``(campo, tipo, n)``: how many records hold each JSON type at each contract field."""
    names = F.array(*[F.lit(c.name) for c in ent.columns])
    pairs = staged.select(F.arrays_zip(names.alias("campo"), F.col("_tipos").alias("tipo")).alias("p"))
    return (pairs.select(F.inline("p")).where(F.col("tipo").isNotNull())
            .groupBy("campo", "tipo").agg(F.count(F.lit(1)).alias("n")))

def _field_list(spark: SparkSession, ents) -> DataFrame:
    return spark.createDataFrame([(e.name, c.name, i, expected_type(e, c.dtype))
                                  for e in ents for i, c in enumerate(e.columns)],
                                 "entidade string, campo string, ordem int, esperado string")

def _dominant(counts: DataFrame, fields: DataFrame, keys: list[str]) -> DataFrame:
    """Dominant type per field from ``(keys..., tipo, n)`` counts; fields without values included."""
    order = F.struct((-F.col("n")).alias("neg"), F.col("tipo"))
    per_field = counts.groupBy(*keys).agg(
        F.min_by("tipo", order).alias("dominante"),
        F.min_by("n", order).alias("contagem"),
        F.sum("n").alias("total"))
    out = fields.join(per_field, keys, "left")
    return out.select("entidade", "campo", "esperado", "dominante",
                      F.coalesce(F.col("contagem"), F.lit(0)).cast("bigint").alias("contagem"),
                      F.coalesce(F.col("total") - F.col("contagem"), F.lit(0)).cast("bigint").alias("outros"),
                      F.coalesce(F.col("dominante") == F.col("esperado"), F.lit(False)).alias("aprovado"),
                      "ordem")

def dominant_types(counts: DataFrame, ent: Entity) -> DataFrame:
    """Per contract field of one entity: expected and dominant type (ties alphabetical), counts, verdict."""
    return _dominant(counts.withColumn("entidade", F.lit(ent.name)),
                     _field_list(counts.sparkSession, [ent]), ["entidade", "campo"])

def record_field_types(recs: DataFrame, ents) -> DataFrame:
    """``(entidade, campo, tipo)`` for every contract field of every record of ``recs``.

    The field list depends on the record's entity, chosen by a CASE over the
    entity, so one pass over the records serves every entity.
    """
    pairs = None
    for e in ents:
        arr = F.array(*[F.struct(F.lit(c.name).alias("campo"),
                                 json_type(field(F.col("elemento"), c.path)).alias("tipo")) for c in e.columns])
        cond = F.col("entidade") == e.name
        pairs = F.when(cond, arr) if pairs is None else pairs.when(cond, arr)
    return recs.select("entidade", F.inline(pairs))

def dq_dominant_type(spark: SparkSession, tables: str) -> DataFrame:
    """Most common JSON type of every contract field of every entity's used responses.

    Records are the object elements of the used bodies; for the population series,
    every series element, totals included. One scan, one parse and two small
    aggregations cover all eight entities.
    """
    ents = [ENTITIES[n] for n in ENTITY_ORDER]
    recs = entity_records(body_elements(used_exchanges(read_respostas(spark, tables))))
    counts = (record_field_types(recs, ents).where(F.col("tipo").isNotNull())
              .groupBy("entidade", "campo", "tipo").agg(F.count(F.lit(1)).alias("n")))
    # The field list comes from the entity contracts in code: its size is fixed.
    fields = F.broadcast(_field_list(spark, ents))
    return _dominant(counts, fields, ["entidade", "campo"]).orderBy("entidade", "ordem").drop("ordem")

def gate(staged: DataFrame, ent: Entity) -> dict:
    """The landing gate's verdict for one entity, from a staged extraction.

    Fails: no rows; a contract field no record fills; a field whose dominant JSON
    type is unexpected. Warns: rows null in every column; repeated rows.
    """
    stats, types = concurrently(lambda f: f(), [
        lambda: duplicate_stats(flat_rows(staged)).first(),
        lambda: dominant_types(field_type_counts(staged, ent), ent).collect()])
    falhas = 1 if stats["linhas"] == 0 else 0
    for t in types:
        if t["contagem"] == 0:
            falhas += 1  # presence: no record has a value at this path
        if not t["aprovado"]:
            falhas += 1
    avisos = int(stats["nulas"] > 0) + int(stats["excedentes"] > 0)
    return {"entidade": ent.name, "linhas": int(stats["linhas"]), "falhas": falhas, "avisos": avisos,
            "aprovado": falhas == 0}

RECORDS_SCHEMA = ("chave_pai bigint, url string, pagina int, _marca boolean, elemento variant, _linha boolean, "
                  "entidade string")
REFRESH_SCHEMA = "entidade string, linhas bigint, falhas int, avisos int, aprovado boolean"

LOG = logging.getLogger(__name__)

def count_computed(df: DataFrame) -> int:
    """The number of rows, with every value computed: a plain count would skip casts that fail."""
    return df.select(F.xxhash64(*df.columns).alias("h")).agg(F.count(F.lit(1)).alias("n"), F.max("h")).first()["n"]

class GateFailed(Exception):
    """A landing candidate failed its quality gate; the previous landing file is kept."""

class LandingArea:
    """The landing files of a refresh, versioned under ``root``.

    ``previous`` is the folder of the last refresh's flat tables; it is what readers
    see for an entity until this area publishes a version of it.
    """

    def __init__(self, spark: SparkSession, root: str, previous: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = TableStore(spark, f"{self.root}/landing", fmt="json", fallback=previous)
        self.reports = TableStore(spark, f"{self.root}/relatorios")
        self.work = f"{self.root}/_trabalho"
        self.staged: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        ent = entity(name)
        df = self.files.read(name, schema=ent.schema)
        return df.select(*[F.col(c).cast(ent.schema[c].dataType) for c in ent.column_names])

    def stage_records(self, respostas: DataFrame, page: tuple[str, ...] = ENTITY_PAGE) -> str:
        """Parse every used body once and store the records of all entities, by entity.

        One scan of the exchange log and one shuffle by page serve all eight
        entities; the stored VARIANT records also cut the lineage back to the bodies.
        Each used page also leaves one marker record (``_marca``, with the page's url
        and number), emitted by the same generator as its elements, so the pages that
        have a usable exchange are known later without parsing the bodies again.
        """
        path = f"{self.work}/registros/{uuid.uuid4().hex}"
        used = used_exchanges(respostas, page=page)
        with_marker = F.concat(F.col("_itens"), F.array(F.lit(None).cast("variant")))
        marca = F.col("posicao") == F.col("_n")
        elements = (used.select("entidade", "chave_pai", "url", "pagina", F.size("_itens").alias("_n"),
                                F.posexplode(with_marker).alias("posicao", "elemento"))
                    .select("entidade", "elemento", marca.alias("_marca"), "chave_pai",
                            *[F.when(marca, F.col(c)).alias(c) for c in ("url", "pagina")]))
        entity_records(elements, keep=("chave_pai", "url", "pagina"), marker="_marca").write.partitionBy("entidade").parquet(path)
        return path

    def records(self, records_path: str) -> DataFrame:
        """The records and page markers that :meth:`stage_records` stored, of any number of entities or none."""
        return self.spark.read.schema(RECORDS_SCHEMA).parquet(records_path)

    def stage_rows(self, records_path: str, ent: Entity) -> DataFrame:
        """Write one entity's landing rows alone, for a job without a gate: no field types are worked out."""
        recs = self.records(records_path).where((F.col("entidade") == ent.name) & F.col("_linha"))
        path = f"{self.work}/{ent.name}/{uuid.uuid4().hex}"
        recs.select(*record_columns(ent)).write.parquet(path)
        return self.spark.read.parquet(path)

    def stage(self, records_path: str, ent: Entity, parents: DataFrame | None = None) -> DataFrame:
        """Write one entity's flat rows, field types and parent keys from the stored records; they stay in ``staged`` too.

        With ``parents`` (``chave_pai``), only rows listed under one of those keys.
        """
        recs = self.records(records_path).where((F.col("entidade") == ent.name) & ~F.col("_marca"))
        path = f"{self.work}/{ent.name}/{uuid.uuid4().hex}"
        rows = staged_columns(recs, ent, ("chave_pai",))
        if parents is not None:
            rows = rows.join(parents, "chave_pai", "left_semi").select(rows.columns)
        rows.write.parquet(path)
        self.staged[ent.name] = self.spark.read.parquet(path)
        return self.staged[ent.name]

    def refresh(self, respostas: DataFrame, entities=ENTITY_ORDER) -> DataFrame:
        """Extract, gate and land each entity; one failing entity stops no other.

        Entities are independent, so their jobs are submitted side by side.
        """
        for name in entities:
            entity(name)  # an unknown entity is an error, before anything is written
        records_path = self.stage_records(respostas)

        def one(name):
            ent = entity(name)
            try:
                staged = self.stage(records_path, ent)
                verdict = gate(staged, ent)
                if verdict["aprovado"]:
                    self.files.write(name, flat_rows(staged))
                return verdict
            except Exception:
                # A job that dies is a failed gate: the previous landing file stays.
                LOG.exception("landing %s failed", name)
                return {"entidade": name, "linhas": None, "falhas": 1, "avisos": 0, "aprovado": False}

        results = concurrently(lambda n: one(n) if n else self._report_failures(respostas, records_path),
                               [None, *entities])
        return self.spark.createDataFrame(results[1:], REFRESH_SCHEMA)

    def land(self, name: str, df: DataFrame) -> str:
        """Land an already flat candidate only if its gate report passes; else raise.

        The candidate is checked against the entity's contract (required columns,
        their types, emptiness; all-null and repeated rows only warn). On failure
        nothing is written and :class:`GateFailed` carries the failed checks.
        """
        ent = entity(name)
        contract = [(f.name, f.dataType) for f in ent.schema.fields]
        failed = [r for r in gate_report(df, name, contract).collect() if not r["aprovado"]]
        if failed:
            raise GateFailed(f"{name}: " + ", ".join(f"{r['verificacao']}({r['coluna'] or ''})" for r in failed))
        return self.files.write(name, df.select(*ent.column_names))

    def _report_failures(self, respostas: DataFrame, records_path: str) -> None:
        """Keep the pages without a usable exchange beside the landing files.

        Exchanges are counted per page from the log's small columns (no body is
        read); the pages with a usable exchange are the markers stored with the
        records. A page is its url and number; its entity is the one its
        exchanges name.
        """
        attempts = respostas.groupBy("entidade", "url", "pagina").agg(F.count(F.lit(1)).alias("tentativas"))
        usable = self.records(records_path).where(F.col("_marca")).select("url", "pagina")
        self.reports.write("paginas_sem_resposta", attempts.join(usable, ["url", "pagina"], "left_anti"))

def _run_root(spark: SparkSession, label: str) -> str:
    return f"{shared_dir(spark)}/geomart/{label}-{uuid.uuid4().hex}"

def refresh_landing(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Daily extract-gate-land over the exchange log; the previous landing is ``tables``."""
    area = LandingArea(spark, root or _run_root(spark, "landing"), previous=tables)
    return area.refresh(read_respostas(spark, tables))

# --- raw tables and warehouse ------------------------------------------------------------------

class Warehouse:
    """Raw tables, staging tables and mart views, versioned under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = TableStore(spark, f"{self.root}/raw")
        self.models = TableStore(spark, f"{self.root}/staging")

    def load(self, read_landing, entities=ENTITY_ORDER) -> DataFrame:
        """Replace each raw table with its landing rows; returns the row count read back."""
        def one(name):
            ent = entity(name)
            df = read_landing(name).select(*[F.col(c).cast(ent.schema[c].dataType) for c in ent.column_names])
            self.raw.write(name, df)
            return (name, self.raw.read(name).count())

        return self.spark.createDataFrame(concurrently(one, entities), "tabela string, linhas bigint")

    def build(self) -> DataFrame:
        """Store staging tables, then define dimensions and the fact as views over them.

        A model that fails is reported with a null count; the models reading it are
        skipped and keep their previous definitions; the others still build.
        """
        built = {}

        def stage(name):
            model = f"stg_{name}"
            try:
                raw = self.raw.read(name)
                stg = staging_populacao(raw) if name == "populacao" else staging(raw, name)
                self.models.write(model, stg)
                stored = self.models.read(model)
                built[name] = stored
                return (model, stored.count())
            except Exception:
                LOG.exception("model %s failed", model)
                return (model, None)

        rows = concurrently(stage, ENTITY_ORDER)
        for name, df in built.items():
            df.createOrReplaceTempView(f"stg_{name}")
        views = [(ent.mart, lambda e=ent: dimension(built[e.name], e), ent.name in built) for ent in HIERARCHY]
        views.append(("fato_populacao", lambda: fato_populacao(built["populacao"]), "populacao" in built))
        rows += concurrently(lambda v: self._view(*v), views)
        return self.spark.createDataFrame(rows, "modelo string, linhas bigint")

    def _view(self, name, define, parent_ok):
        if not parent_ok:
            return (name, None)
        try:
            df = define()
            n = count_computed(df)  # a strict cast that fails keeps the old view
            df.createOrReplaceTempView(name)
            return (name, n)
        except Exception:
            LOG.exception("model %s failed", name)
            return (name, None)

def load_raw_tables(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Replace the eight raw tables with the landing files found in ``tables``."""
    wh = Warehouse(spark, root or _run_root(spark, "warehouse"))
    return wh.load(lambda name: read_flat(spark, tables, name))

def build_warehouse(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load the raw tables from ``tables`` and build the 16 models over them."""
    wh = Warehouse(spark, root or _run_root(spark, "warehouse"))
    wh.load(lambda name: read_flat(spark, tables, name))
    return wh.build()

# --- merging and comparing with the landed refresh ----------------------------------------------

def _id_columns(ent: Entity) -> list[str]:
    return ["localidade_id", "localidade_nivel_nome"] if ent.name == POPULACAO.name else [ent.id_column]

def merge_by_id(current: DataFrame, landed: DataFrame, ent: Entity) -> tuple[DataFrame, DataFrame]:
    """Current rows plus landed rows whose id has no current row; and the merge counts.

    Ids are compared with plain equality, so a null id never matches and its
    landed rows are kept.
    """
    ids = _id_columns(ent)
    cur_ids = current.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ids])).select(*ids).distinct()
    land_ids = landed.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ids])).select(*ids).distinct()
    kept = landed.join(cur_ids, ids, "left_anti")
    merged = current.select(*ent.column_names).unionByName(kept.select(*ent.column_names))
    counts = (cur_ids.join(land_ids.withColumn("_l", F.lit(1)), ids, "left")
              .agg(F.count_if(F.col("_l").isNull()).alias("inseridas"),
                   F.count_if(F.col("_l").isNotNull()).alias("atualizadas")))
    return merged, counts

def upsert_landing(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Merge each entity's current extraction into its landed table by id, replacing it atomically."""
    respostas = read_respostas(spark, tables)
    area = LandingArea(spark, root or _run_root(spark, "upsert"), previous=tables)
    records_path = area.stage_records(respostas)
    def one(name):
        ent = entity(name)
        current = area.stage_rows(records_path, ent)
        landed = area.read(name)
        merged, counts = merge_by_id(current, landed, ent)
        area.files.write(name, merged)
        c = counts.first()
        n = area.read(name).count()
        kept = n - current.count()
        return (name, n, int(c["inseridas"]), int(c["atualizadas"]), kept)

    rows = concurrently(one, ENTITY_ORDER)
    return spark.createDataFrame(rows, "entidade string, linhas bigint, inseridas bigint, atualizadas bigint, "
                                       "mantidas bigint")

CHANGE_ENTITIES = ("intermediarias", "imediatas", "municipios", "distritos", "subdistritos")

def name_changes(current: DataFrame, landed: DataFrame) -> DataFrame:
    """New, removed and renamed ids between two versions, per entity.

    Both inputs have ``entidade``, ``id`` and ``nome``. Names compare trimmed and
    in NFC (case kept; null is a value). Instead of collecting each id's names,
    distinct ``(entity, id, name)`` triples are tagged by side and grouped twice,
    so no group ever holds more than one id's distinct names.
    """
    keys = ["entidade", "id"]

    def side(df, flag):
        rows = df.where(F.col("id").isNotNull()).distinct()
        return (with_compared_name(rows, "nome", "nome").distinct().withColumn(flag, F.lit(1)))

    # One shuffle by id serves both groupings, in tasks whose size does not grow with the tables.
    pairs = (side(current, "_a").unionByName(side(landed, "_b"), allowMissingColumns=True).repartition(small_tasks(landed), *keys)
             .groupBy(*keys, "nome").agg(F.max("_a").alias("a"), F.max("_b").alias("b")))
    per_id = pairs.groupBy(*keys).agg(
        F.max("a").alias("a"), F.max("b").alias("b"),
        F.max(F.when(F.col("a").isNull() | F.col("b").isNull(), 1)).alias("diferente"),
        F.min(F.when(F.col("a") == 1, F.col("nome"))).alias("nome_atual"),
        F.min(F.when(F.col("b") == 1, F.col("nome"))).alias("nome_anterior"))
    mudanca = (F.when(F.col("b").isNull(), "novo").when(F.col("a").isNull(), "removido")
               .when(F.col("diferente") == 1, "renomeado"))
    return (per_id.withColumn("mudanca", mudanca).where(F.col("mudanca").isNotNull())
            .select("entidade", "id", "mudanca", "nome_atual", "nome_anterior"))

def current_ids_and_names(respostas: DataFrame, names=CHANGE_ENTITIES) -> DataFrame:
    """``(entidade, id, nome)`` of every record of the given entities, from one parse of the log.

    The id and name paths depend on the record's entity and are chosen by a CASE
    over it, so the log is scanned and its bodies parsed once for all entities.
    """
    def pairs(ent: Entity):
        return F.transform("_itens", lambda x: F.struct(get_bigint(x, ent.columns[0].path).alias("id"), get_text(x, ent.columns[1].path).alias("nome")))

    held = reduce(lambda c, n: c.when(F.col("entidade") == n, pairs(entity(n))), names, F)
    used = used_exchanges(respostas.where(F.col("entidade").isin(*names)), page=ENTITY_PAGE, held=held)
    return used.select("entidade", F.inline("_itens"))

def landed_ids_and_names(spark: SparkSession, tables: str, names=CHANGE_ENTITIES) -> DataFrame:
    frames = [read_flat(spark, tables, n).select(F.lit(n).alias("entidade"),
                                                 F.col(entity(n).columns[0].name).alias("id"),
                                                 F.col(entity(n).columns[1].name).alias("nome"))
              for n in names]
    return reduce(DataFrame.unionByName, frames)

def landing_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Ids that are new, gone or renamed in the current responses against the landed tables."""
    current = current_ids_and_names(read_respostas(spark, tables))
    return name_changes(current, landed_ids_and_names(spark, tables)).orderBy("entidade", "id")

def _landing_changes_sql() -> str:
    from geomart.plans.extract import extract_sql
    trim = "nfc_normalize(regexp_replace({c}, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g'))"
    parts = []
    for name in CHANGE_ENTITIES:
        ent = entity(name)
        idc, namec = ent.columns[0].name, ent.columns[1].name
        nome = trim.format(c=namec)
        parts.append(f"""select '{name}' as entidade, id,
       case when max(a) is null then 'removido' when max(b) is null then 'novo'
            when max(case when a is null or b is null then 1 end) = 1 then 'renomeado' end as mudanca,
       min(case when a = 1 then nome end) as nome_atual, min(case when b = 1 then nome end) as nome_anterior
from (
  select id, nome, max(a) as a, max(b) as b from (
    select distinct {idc} as id, {nome} as nome, 1 as a, null::int as b
    from ({extract_sql(ent)}) where {idc} is not null
    union all
    select distinct {idc}, {nome}, null, 1 from {name} where {idc} is not null)
  group by id, nome)
group by id""")
    return "select * from (\n" + "\nunion all\n".join(parts) + "\n) where mudanca is not null"

# Reference SQL of the change report (DuckDB orders text by code points too).
LANDING_CHANGES_SQL = _landing_changes_sql()

def _upsert_landing_sql() -> str:
    from geomart.plans.extract import extract_sql
    parts = []
    for name in ENTITY_ORDER:
        ent = entity(name)
        ids = _id_columns(ent)
        idl = ", ".join(ids)
        notnull = " and ".join(f"{c} is not null" for c in ids)
        match = " and ".join(f"l.{c} = c.{c}" for c in ids)
        parts.append(f"""select '{name}' as entidade,
  (select count(*) from cur_{name}) + (select count(*) from {name} l where not exists
     (select 1 from cur_{name} c where {match})) as linhas,
  (select count(*) from (select distinct {idl} from cur_{name} c where {notnull.replace(' is', ' is')}
     and not exists (select 1 from {name} l where {match}))) as inseridas,
  (select count(*) from (select distinct {idl} from cur_{name} c where {notnull}
     and exists (select 1 from {name} l where {match}))) as atualizadas,
  (select count(*) from {name} l where not exists (select 1 from cur_{name} c where {match})) as mantidas""")
    ctes = ",\n".join(f"cur_{n} as ({extract_sql(entity(n))})" for n in ENTITY_ORDER)
    return f"with {ctes}\n" + "\nunion all\n".join(parts)

# Reference SQL of the merge counts.
UPSERT_LANDING_SQL = _upsert_landing_sql()

# Reference SQL of the load and build row counts.
LOAD_RAW_TABLES_SQL = "\nunion all\n".join(f"select '{n}' as tabela, count(*) as linhas from {n}" for n in ENTITY_ORDER)
