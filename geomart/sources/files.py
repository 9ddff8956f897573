"""JSON files: landing records files and nested API dumps.

Landing files are JSON Lines folders written with every field present (nulls
included), so a reader with the declared schema sees exactly the flat rows. API
dumps are JSON arrays, possibly indented over many lines; they are read with
``multiLine`` (without it, each text line would become a row of nulls) and their
nested objects are flattened into the landing column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from geomart.operators.reshape import flatten_struct, quote
from geomart.plans.entities import BIGINT, Entity, entity


def write_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as a JSON Lines folder, keeping null fields and non-ASCII text as is."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines folder with its declared schema."""
    return spark.read.schema(schema).json(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each hold one JSON array of records (indented or not)."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def payload_schema(ent: Entity | str) -> StructType:
    """The nested record schema an entity's contract paths imply (keys are case-sensitive)."""
    ent = entity(ent) if isinstance(ent, str) else ent
    tree: dict = {}
    for c in ent.columns:
        node = tree
        for k in c.path[:-1]:
            node = node.setdefault(k, {})
        node[c.path[-1]] = LongType() if c.dtype == BIGINT else StringType()

    def build(node):
        return StructType([StructField(k, build(v) if isinstance(v, dict) else v) for k, v in node.items()])
    return build(tree)


def read_nested_dump(spark: SparkSession, path: str, ent: Entity | str) -> DataFrame:
    """An entity's API dump (JSON arrays of nested records) in its flat landing shape."""
    ent = entity(ent) if isinstance(ent, str) else ent
    nested = read_json_array(spark, path, payload_schema(ent))
    flat = nested
    for f in payload_schema(ent).fields:
        if isinstance(f.dataType, StructType):
            flat = flatten_struct(flat, f.name, sep=".")
    names = {".".join(c.path): c.name for c in ent.columns}
    return flat.select([F.col(quote(".".join(c.path))).alias(names[".".join(c.path)]) for c in ent.columns])
