"""One entity's extraction as a job of its own: gate its rows, land them, report pages without an answer.

Each job returns the entity's flat rows, whether they passed or not. Only rows that
pass the quality gate replace the landing file under ``root``; otherwise the earlier one
stays. The pages that were asked for but have no usable exchange are kept beside the
landing files, in the table ``paginas_sem_resposta``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.plans.landing import LandingArea, flat_rows
from geomart.sources.tables import read_respostas
from geomart.streaming.common import run_folder


def extract_and_land(spark: SparkSession, tables: str, name: str, root: str | None = None) -> DataFrame:
    """Extract one entity from the exchange log of ``tables``, whose flat tables are the earlier landing."""
    area = LandingArea(spark, root or run_folder(spark, f"extracao-{name}"), previous=tables)
    area.refresh(read_respostas(spark, tables).where(F.col("entidade") == name), [name])
    if name not in area.staged:
        raise RuntimeError(f"extracting {name} failed; its earlier landing file stays")
    return flat_rows(area.staged[name])


def extract_regioes(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Macro-regions."""
    return extract_and_land(spark, tables, "regioes", root)


def extract_estados(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """States, keeping only the nested region's id."""
    return extract_and_land(spark, tables, "estados", root)


def extract_intermediarias(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Intermediate regions, with their state's id and abbreviation."""
    return extract_and_land(spark, tables, "intermediarias", root)


def extract_imediatas(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Immediate regions, with their parent region's id and the state's abbreviation and name."""
    return extract_and_land(spark, tables, "imediatas", root)


def extract_municipios(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Municipalities with micro-region, meso-region and state; the immediate branch is dropped."""
    return extract_and_land(spark, tables, "municipios", root)


def extract_distritos(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Districts, with their municipality's id and the state name reached through the immediate region."""
    return extract_and_land(spark, tables, "distritos", root)


def extract_subdistritos(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Subdistricts (as bairro), with their district's id and municipality's name."""
    return extract_and_land(spark, tables, "subdistritos", root)


def extract_populacao(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Population series, one wide text row per place, without country and region totals."""
    return extract_and_land(spark, tables, "populacao", root)
