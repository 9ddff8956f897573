"""Population reports kept current from the rows a refresh changed.

The reports are sums and maxima over a join of the state fact, the states and the
regions. What they need of that join is stored as counted figures: how many joined
rows give a state, region or year one figure. A refresh is compared with the rows of
the last one; every row that came counts +1, every row that went -1. Joining only these
changes with the other tables gives the counted figures that move, and adding them to
the stored ones gives what a full computation would. Counts let a maximum fall again
when its row goes.

The base rows, the counted figures and the four reports are published as one version, so
a failed run leaves them all as they were, and the same refresh applied again finds no
changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.plans.extract import extract_entity
from geomart.plans.models import Marts
from geomart.sources.snapshots import SnapshotStore, write_all
from geomart.sources.tables import read_respostas
from geomart.streaming.common import run_folder

BASE = {"fato_populacao": ["id_estado", "ano", "populacao"], "dim_estado": ["id_estado", "nome_estado", "id_regiao"],
        "dim_regiao": ["id_regiao", "nome_regiao"]}
FIGURE = ["grupo", "nome", "ano", "populacao"]


def base_rows(marts: Marts) -> dict[str, DataFrame]:
    """The reports' input tables with a count per distinct row, ``n``."""
    return {t: getattr(marts, t).groupBy(*columns).agg(F.count(F.lit(1)).alias("n")) for t, columns in BASE.items()}


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counted rows that differ: positive counts came, negative ones went."""
    keys = [c for c in before.columns if c != "n"]
    signed = after.unionByName(before.withColumn("n", -F.col("n")))
    return signed.groupBy(*keys).agg(F.sum("n").alias("n")).where("n != 0")


def _joined(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Counted rows joined: the counts multiply."""
    return a.withColumnRenamed("n", "_n").join(b, key).withColumn("n", F.col("n") * F.col("_n")).drop("_n")


def figures(fato: DataFrame, estado: DataFrame, regiao: DataFrame, years: bool = True) -> DataFrame:
    """Counted figures per state name, region name and year; per year only if ``years``."""
    of_state = _joined(fato, estado, "id_estado")
    parts = [of_state.select(F.lit("estado").alias("grupo"), F.col("nome_estado").alias("nome"), "ano", "populacao", "n"),
             _joined(of_state, regiao, "id_regiao").select(F.lit("regiao").alias("grupo"), F.col("nome_regiao").alias("nome"),
                                                           "ano", "populacao", "n")]
    if years:
        parts.append(fato.select(F.lit("ano").alias("grupo"), F.lit(None).cast("string").alias("nome"), "ano", "populacao", "n"))
    return reduce(DataFrame.unionByName, parts).groupBy(*FIGURE).agg(F.sum("n").alias("n")).where("n != 0")


def moved_figures(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The counted figures a refresh moves, from the changed rows alone.

    Changed facts meet the new states and regions; the old facts meet changed states, and
    the old facts and states changed regions. Together that is new minus old.
    """
    moved = {t: changes(before[t], after[t]) for t in BASE}
    old_facts = before["fato_populacao"]
    parts = [figures(moved["fato_populacao"], after["dim_estado"], after["dim_regiao"]),
             figures(old_facts, moved["dim_estado"], after["dim_regiao"], years=False),
             figures(old_facts, before["dim_estado"], moved["dim_regiao"], years=False).where("grupo = 'regiao'")]
    return reduce(DataFrame.unionByName, parts)


def added(stored: DataFrame, moved: DataFrame) -> DataFrame:
    return stored.unionByName(moved).groupBy(*FIGURE).agg(F.sum("n").alias("n")).where("n != 0")


def stored_reports(counted: DataFrame, ano: int = 2024, inicio: int = 2014, fim: int = 2024) -> dict[str, DataFrame]:
    """The four reports from the counted figures, with their own columns."""
    def total(grupo: str, *keys: Column) -> DataFrame:
        return counted.where(F.col("grupo") == grupo).groupBy(*keys).agg(F.sum(F.col("populacao") * F.col("n")).alias("populacao_total"))

    def largest(year: int) -> Column:
        return F.max(F.when(F.col("ano") == year, F.col("populacao")))

    nome, year = F.col("nome"), F.col("ano")
    growth = (counted.where((F.col("grupo") == "estado") & year.isin(inicio, fim)).groupBy(nome.alias("nome_estado"))
              .agg(largest(inicio).alias(f"pop_{inicio}"), largest(fim).alias(f"pop_{fim}"))
              .withColumn("crescimento", F.col(f"pop_{fim}") - F.col(f"pop_{inicio}")))
    return {"population_by_state": total("estado", nome.alias("nome_estado"), year).where(year == ano),
            "population_by_region_year": total("regiao", nome.alias("nome_regiao"), year),
            "population_growth": growth, "population_by_year": total("ano", year)}


def report_lines(reports: dict[str, DataFrame], figure: str) -> DataFrame:
    """All lines of the reports in one table: relatorio, nome, ano, and the line's figure under the name ``figure``."""
    def lines(name: str, df: DataFrame) -> DataFrame:
        label = next((c for c in df.columns if c.startswith("nome_")), None)
        return df.select(F.lit(name).alias("relatorio"), (F.col(label) if label else F.lit(None).cast("string")).alias("nome"),
                         (F.col("ano") if "ano" in df.columns else F.lit(None).cast("int")).alias("ano"),
                         F.col(df.columns[-1]).cast("bigint").alias(figure))
    return reduce(DataFrame.unionByName, [lines(n, df) for n, df in reports.items()])


class MaintainedReports:
    """The four reports under ``root``, with what it takes to keep them current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, SnapshotStore(spark, root)

    def reports(self, version: int | None = None) -> dict[str, DataFrame]:
        folders = self.store.tables(version)
        return {n: self.spark.read.parquet(folders[n]) for n in ("population_by_state", "population_by_region_year",
                                                                 "population_growth", "population_by_year")}

    def _publish(self, base: dict[str, DataFrame], counted: DataFrame, since: int) -> int:
        folders = write_all(self.store, base.items()) | {"figuras": self.store.write_aside("figuras", counted)}
        stored = self.spark.read.parquet(folders["figuras"])
        return self.store.publish(folders | write_all(self.store, stored_reports(stored).items()), since)

    def start(self, marts: Marts) -> int:
        """Compute the reports in full, once."""
        base = base_rows(marts)
        return self._publish(base, figures(*base.values()), 0)

    def apply(self, marts: Marts) -> int:
        """Apply what differs from the last version; returns the new version's number, or the last one's if nothing does."""
        since = self.store.latest()
        before = {t: self.store.read(t, since) for t in BASE}
        folders = write_all(self.store, base_rows(marts).items())  # strict casts fail here, before anything is published
        after = {t: self.spark.read.parquet(p) for t, p in folders.items()}
        if not any(changes(before[t], after[t]).limit(1).count() for t in BASE):
            return since
        return self._publish(after, added(self.store.read("figuras", since), moved_figures(before, after)), since)


def maintain_reports(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Apply the current responses to the stored reports; every report line with its figure before and after.

    The landed tables in ``tables`` start the reports if ``root`` holds none yet.
    """
    kept = MaintainedReports(spark, root or run_folder(spark, "relatorios-mantidos"))
    since = kept.store.latest() or kept.start(Marts(spark, tables))
    log = read_respostas(spark, tables)
    now = kept.apply(Marts(spark, lambda name: extract_entity(log, name)))
    lines = (report_lines(kept.reports(since), "anterior")
             .unionByName(report_lines(kept.reports(now), "atual"), allowMissingColumns=True))
    return lines.groupBy("relatorio", "nome", "ano").agg(F.max("anterior").alias("anterior"), F.max("atual").alias("atual"))
