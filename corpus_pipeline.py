"""From raw documents to training batches: each stage writes what it keeps, and the next one reads that.

Every stage takes ``(spark, docs, tables)``: the documents kept so far and the folder of
the other tables (labels, benchmark). All but the last return the columns of
``documents``. Null and empty texts, repeated rows and empty tables pass through all
stages; what each operator does with them is stated in its module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.common import stored, table, work_folder
from geomart.llm.decontamination import benchmark_matches
from geomart.llm.near_duplicates import near_duplicates
from geomart.llm.packing import packed_batches
from geomart.llm.quality import quality_scores
from geomart.llm.repeated_passages import without_repeats

LEAST_QUALITY = 0.3
KEY = "row_of_documents"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number of each row's own as ``KEY``.

    Ids may be null, and rows that share one may hold different texts: decisions are made and applied by row.
    """
    return stored(docs.withColumn(KEY, F.monotonically_increasing_id()), f"{work_folder(docs.sparkSession)}/numbered")


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows = numbered(docs)
    labels = table(spark, tables, "labels").select("doc_id", "quality").join(rows.select("doc_id", KEY), "doc_id")
    scores = quality_scores(rows, labels, held_out=F.lit(False), id_col=KEY)
    return rows.join(scores.where(F.col("score") < LEAST_QUALITY).select(KEY), KEY, "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates (five-word shingles, 80 % alike).

    Documents without words belong to no group and stay.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows, shingle_words=5, percent=80, id_col=KEY).select(KEY, "component_id")
    first = (groups.join(rows.select(KEY, "doc_id"), KEY).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)).alias("first")))
    return rows.join(first.select(f"first.{KEY}"), KEY, "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of more than 50 words that stand in several places from the texts; the documents themselves stay."""
    return without_repeats(docs, length=51, in_words=True).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    rows = numbered(docs)
    found = benchmark_matches(rows, table(spark, tables, "benchmark"), id_col=KEY)
    return rows.join(found.select(KEY), KEY, "left_anti").select(docs.columns)


def training_batches(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into batches of similar length."""
    return packed_batches(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("packing", training_batches),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take ``documents`` through all stages; returns the packed batches."""
    root, docs = work_folder(spark), table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"{root}/{name}")
    return docs
