"""The link from municipalities to immediate regions, which the flat tables don't carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.json import get_bigint
from geomart.operators.responses import body_elements, used_exchanges
from geomart.plans.extract import extracted_elements_sql
from geomart.sources.tables import TableStore, read_respostas
from geomart.streaming.common import run_folder

# Bridge columns and their paths in a municipality's record.
PATHS = {
    "id_municipio": ("id",),
    "id_imediata": ("regiao-imediata", "id"),
    "id_intermediaria": ("regiao-imediata", "regiao-intermediaria", "id"),
    "id_uf": ("regiao-imediata", "regiao-intermediaria", "UF", "id"),
    "id_mesorregiao": ("microrregiao", "mesorregiao", "id"),
    "id_uf_mesorregiao": ("microrregiao", "mesorregiao", "UF", "id"),
}


def bridge_municipio_imediata(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Municipalities with their immediate region's and meso-region's branches, stored under ``root``.

    One row per distinct combination: a municipality listed under two regions has two rows,
    one without a region keeps its row. ``mesma_uf`` tells whether both branches end in the same state.
    """
    elements = body_elements(used_exchanges(read_respostas(spark, tables), "municipios"))
    links = (elements.select(*[get_bigint(F.col("elemento"), path).alias(name) for name, path in PATHS.items()])
             .where("id_municipio is not null").distinct()
             .withColumn("mesma_uf", F.col("id_uf") == F.col("id_uf_mesorregiao")))
    store = TableStore(spark, root or run_folder(spark, "ponte"))
    store.write("bridge_municipio_imediata", links)
    return store.read("bridge_municipio_imediata")


def _bigint_sql(path: tuple[str, ...]) -> str:
    at = "$" + "".join(f'."{key}"' for key in path)
    return f"case when json_type(el, '{at}') in ('BIGINT', 'UBIGINT') then cast(json_extract(el, '{at}') as bigint) end"


BRIDGE_MUNICIPIO_IMEDIATA_SQL = f"""with {extracted_elements_sql('municipios')}
select *, id_uf = id_uf_mesorregiao as mesma_uf
from (select distinct {', '.join(f'{_bigint_sql(path)} as {name}' for name, path in PATHS.items())} from elements)
where id_municipio is not null"""
