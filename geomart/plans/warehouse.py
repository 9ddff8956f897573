"""Single models as the warehouse stores them.

A staging model is written to the versioned table store and registered as a
table name; a mart is a view over its stored staging table. ``stored_model``
builds just the model asked for (and the staging table it reads), so one model
can be refreshed or inspected without rebuilding the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geomart.plans.entities import HIERARCHY, entity
from geomart.plans.models import dimension, fato_populacao, staging, staging_populacao
from geomart.session import shared_dir
from geomart.sources.tables import TableStore, read_flat

_MART_ENTITY = {**{e.mart: e.name for e in HIERARCHY}, "fato_populacao": "populacao"}


def stored_model(spark: SparkSession, tables: str, model: str, root: str | None = None) -> DataFrame:
    """Store the staging table under ``model`` (or behind it) and return the model by its name."""
    name = model[4:] if model.startswith("stg_") else _MART_ENTITY[model]
    store = TableStore(spark, root or f"{shared_dir(spark)}/geomart/modelos-{uuid.uuid4().hex}")
    raw = read_flat(spark, tables, name)
    stg = staging_populacao(raw) if name == "populacao" else staging(raw, name)
    store.write(f"stg_{name}", stg)
    store.read(f"stg_{name}").createOrReplaceTempView(f"stg_{name}")
    if model.startswith("stg_"):
        return spark.table(model)
    stored = spark.table(f"stg_{name}")
    view = fato_populacao(stored) if model == "fato_populacao" else dimension(stored, entity(name))
    view.createOrReplaceTempView(model)
    return spark.table(model)
