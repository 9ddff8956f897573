"""A refresh of all eight tables as one version: listings that failed keep their landed rows.

A listing is what the service answers for one entity and one parent key: a state's
municipalities, a district's subdistricts, or a whole table for entities without a
parent. A listing is whole when every page asked for was answered and its entity passes
the quality gate. The new version takes the rows of whole listings from the responses and
all others from the version before, as long as their parent still exists. Readers see
the eight old tables or the eight new ones, never a mix; a failed run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geomart.plans.entities import entity
from geomart.plans.landing import ENTITY_ORDER, LandingArea, flat_rows, gate
from geomart.session import concurrently
from geomart.sources.snapshots import SnapshotStore
from geomart.sources.tables import read_flat, read_respostas
from geomart.streaming.common import run_folder

# The column that names a landed row's listing; immediate regions hold only their state's abbreviation.
LISTING_KEY = {"intermediarias": "uf_id", "municipios": "mesorregiao_uf_id", "subdistritos": "distrito_id"}
SUMMARY = "entidade string, linhas bigint, mantidas bigint"


def listings(log: DataFrame, answered: DataFrame) -> DataFrame:
    """(entidade, chave_pai, inteira): every listing asked for, and whether all its pages were answered."""
    page = ["entidade", "url", "pagina"]
    asked = log.select("entidade", "chave_pai", "url", "pagina").distinct()
    found = answered.select(*page, F.lit(True).alias("respondida")).distinct()
    return (asked.join(found, page, "left").groupBy("entidade", "chave_pai")
            .agg(F.bool_and(F.coalesce("respondida", F.lit(False))).alias("inteira")))


def _same_listing(a: DataFrame, b: DataFrame) -> Column:
    return a["chave_pai"].eqNullSafe(b["listada"])


def with_listing(landed: DataFrame, name: str, estados: DataFrame) -> DataFrame:
    """Landed rows with the parent key of their listing; null for tables that are one listing."""
    if name == "imediatas":
        keys = estados.where("estado_sigla is not null").groupBy(F.col("estado_sigla").alias("uf_sigla")).agg(F.min("estado_id").alias("chave_pai"))
        return landed.join(keys, "uf_sigla", "left").select(*landed.columns, "chave_pai")
    return landed.withColumn("chave_pai", F.col(LISTING_KEY[name]) if name in LISTING_KEY else F.lit(None).cast("bigint"))


class SnapshotRefresh:
    """Publishes versions of the eight tables under ``root``; ``landed`` is read until there is one."""

    def __init__(self, spark: SparkSession, landed: str, root: str):
        self.spark, self.landed = spark, landed
        self.store = SnapshotStore(spark, f"{root}/retratos")
        self.area = LandingArea(spark, f"{root}/aterrissagem")

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as readers see it."""
        folder = self.store.tables(version).get(name)
        return self.spark.read.parquet(folder) if folder else read_flat(self.spark, self.landed, name).select(entity(name).column_names)

    def run(self, respostas: DataFrame) -> DataFrame:
        """Publish the next version; one row per entity with its rows and the landed ones among them."""
        since = self.store.latest()
        before = {name: self.read(name, since) for name in ENTITY_ORDER}
        records = self.area.stage_records(respostas)
        staged = dict(zip(ENTITY_ORDER, concurrently(lambda n: self.area.stage(records, entity(n)), ENTITY_ORDER)))
        verdicts = concurrently(lambda n: gate(staged[n], entity(n)), ENTITY_ORDER)
        passed = [v["entidade"] for v in verdicts if v["aprovado"]]
        asked = listings(respostas, self.area.records(records).where("_marca"))
        folders = {"listagens": self.store.write_aside(
            "listagens", asked.withColumn("inteira", F.col("inteira") & F.col("entidade").isin(passed)))}
        known = self.spark.read.parquet(folders["listagens"])
        rows = {}

        def renew(name: str, parents: DataFrame | None = None) -> None:
            whole = known.where((F.col("entidade") == name) & F.col("inteira")).select(F.col("chave_pai").alias("listada"))
            new = staged[name].join(whole, _same_listing(staged[name], whole), "left_semi")
            old = with_listing(before[name], name, before["estados"])
            kept = old.join(whole, _same_listing(old, whole), "left_anti")
            if parents is not None:
                kept = kept.join(parents, "chave_pai", "left_semi")
            columns = entity(name).column_names
            both = (flat_rows(new).select(*columns, F.lit(0).alias("_mantida"))
                    .unionByName(kept.select(*columns, F.lit(1).alias("_mantida"))))
            seen = Observation()
            counted = both.observe(seen, F.count(F.lit(1)).alias("linhas"), F.coalesce(F.sum("_mantida"), F.lit(0)).alias("mantidas"))
            folders[name] = self.store.write_aside(name, counted.select(columns))
            rows[name] = (name, seen.get["linhas"], seen.get["mantidas"])

        concurrently(renew, ["regioes", "estados", "distritos", "populacao"])
        ids = {p: self.spark.read.parquet(folders[p]).select(F.col(entity(p).id_column).alias("chave_pai")).distinct()
               for p in ("estados", "distritos")}
        concurrently(lambda n: renew(n, ids[entity(n).parent]), [n for n in ENTITY_ORDER if entity(n).parent])
        self.store.publish(folders, since)
        return self.spark.createDataFrame([rows[n] for n in ENTITY_ORDER], SUMMARY)


def snapshot_refresh(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Publish the next version of all eight tables from the exchange log and the landed tables in ``tables``."""
    return SnapshotRefresh(spark, tables, root or run_folder(spark, "retrato")).run(read_respostas(spark, tables))
