"""Training batches of texts of similar length, with the least padding.

A text longer than the context is cut into consecutive spans of the context's
length, so no token is left out. Spans are padded to the upper bound of their length
bucket. The bounds minimise the total padding of all spans: dynamic programming over
the histogram of lengths, which never has more rows than the context has tokens.
Inside a bucket spans are dealt to lanes of bounded size and then to batches whose
padded size keeps to a token budget, so a bucket with most of the spans is packed by
many tasks. Only the last batch of a lane can be part empty.

By default a token is a word, and every text ends with one more; pass a length column
for another tokenizer. Null and empty texts are spans of one token, an empty table has
no batches. Rows with repeated ids are packed separately; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.common import stored, table, work_folder

CONTEXT = 2_048
BUCKETS = 16
BATCH_TOKENS = 65_536
LANE_ROWS = 20_000


def bucket_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding; ``counts[n]`` is the number of lengths n."""
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    number = np.concatenate([[0], np.cumsum(counts[lengths], dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(counts[lengths] * lengths, dtype=np.float64)])
    # Padding when the lengths from i up to j (exclusive) share the bucket bounded by the longest of them.
    padding = lengths[None, :] * (number[1:][None, :] - number[:-1][:, None]) - (tokens[1:][None, :] - tokens[:-1][:, None])
    padding[np.tril_indices(len(lengths), -1)] = np.inf
    least, cuts = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate([[0], least[:-1]])[:, None] + padding
        cuts.append(total.argmin(axis=0))
        least = total.min(axis=0)
    bounds, end = [], len(lengths) - 1
    for cut in reversed(cuts):
        bounds.append(int(lengths[end]))
        end = int(cut[end]) - 1
        if end < 0:
            break
    else:
        bounds.append(int(lengths[end]))
    return sorted(bounds)


def packed_batches(docs: DataFrame, length: Column | None = None, context: int = CONTEXT, buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per span: id, start and n_tokens, with its padded_length, batch_id and place in the batch."""
    size = F.coalesce(length if length is not None else F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")) + 1, F.lit(1))
    spans = (docs.select(F.col(id_col).alias("id"), F.greatest(size.cast("long"), F.lit(1)).alias("size"))
             .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(context).cast("long"))))
             .select("id", "start", F.least(F.col("size") - F.col("start"), F.lit(context)).alias("n_tokens")))
    spans = stored(spans, f"{work_folder(docs.sparkSession)}/spans")
    counts = np.zeros(context + 1, np.int64)
    for row in spans.groupBy("n_tokens").count().collect():
        counts[row["n_tokens"]] = row["count"]
    bounds = bucket_bounds(counts, buckets) or [context]
    inside = np.diff(np.cumsum(counts)[bounds], prepend=0)
    lanes = [max(1, -(-int(n) // LANE_ROWS)) for n in inside]

    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("n_tokens"))) + 1
    mark = F.xxhash64("id", "start")
    lane = Window.partitionBy("bucket", "lane").orderBy("mark", "id", "start")
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    return (spans.withColumn("bucket", bucket).withColumn("mark", mark)
            .withColumn("padded_length", F.element_at(F.array(*map(F.lit, bounds)), F.col("bucket")))
            .withColumn("lane", F.pmod("mark", F.element_at(F.array(*map(F.lit, lanes)), F.col("bucket"))))
            .withColumn("number", F.row_number().over(lane) - 1)
            .select(F.col("id").alias(id_col), "start", "n_tokens", "padded_length",
                    F.format_string("%d-%d-%d", "padded_length", "lane", F.floor(F.col("number") / room)).alias("batch_id"),
                    (F.col("number") % room).cast("int").alias("place")))


def document_batches(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as spans of length-bucketed batches."""
    return packed_batches(table(spark, tables, "documents"))
