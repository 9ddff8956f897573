"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: each vertex that has an edge starts
with the least of itself and its neighbours; every round it takes the least label
among its neighbours' labels and then the label of its own label, which halves
the remaining distance along chains, so long chains converge in a logarithmic
number of rounds. A vertex's final label is the least vertex of its component.
Vertices without edges are their own component and never enter the rounds.
Labels are checkpointed to the shared checkpoint folder after every round of a
few steps, so the lineage stays one round deep and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.session import durable


def connected_components(vertices: DataFrame, edges: DataFrame, keys: Sequence[str] = (),
                         steps_per_round: int = 3) -> DataFrame:
    """Label each vertex with the least vertex of its component.

    ``vertices`` has ``keys`` + ``v``; ``edges`` has ``keys`` + ``a``, ``b``. Keys
    partition the graph (edges never cross them). Each checkpointed round runs
    ``steps_per_round`` propagate-and-jump steps in one job. Returns ``keys`` +
    ``v``, ``componente``.
    """
    keys = list(keys)
    und = (edges.select(*keys, F.col("a").alias("src"), F.col("b").alias("dst"))
           .unionByName(edges.select(*keys, F.col("b").alias("src"), F.col("a").alias("dst")))
           .where(F.col("src") != F.col("dst"))
           .distinct())
    # Each vertex also links to itself, so taking the least label over a vertex's
    # links already includes its own label: a step reads the labels once to
    # propagate and once more to jump, and the plan of a round stays small.
    closed = durable(und.unionByName(und.select(*keys, "src", F.col("src").alias("dst")).distinct()))
    labels = durable(closed.groupBy(*keys, F.col("src").alias("v")).agg(F.min("dst").alias("c")))
    def step(current):
        stepped = (closed.join(current.select(*keys, F.col("v").alias("dst"), "c"), [*keys, "dst"])
                   .groupBy(*keys, F.col("src").alias("v")).agg(F.min("c").alias("c")))
        return (stepped.join(stepped.select(*keys, F.col("v").alias("c"), F.col("c").alias("cc")), [*keys, "c"],
                             "left")
                .select(*keys, "v", F.least("c", F.coalesce("cc", "c")).alias("c")))

    while True:
        jumped = labels
        for _ in range(steps_per_round):
            jumped = step(jumped)
        new = durable(jumped.join(labels.withColumnRenamed("c", "antes"), [*keys, "v"])
                      .withColumn("_mudou", F.col("c") != F.col("antes")).drop("antes"))
        labels = new.drop("_mudou")
        if new.where(F.col("_mudou")).limit(1).count() == 0:
            break
    singles = vertices.select(*keys, "v").distinct().join(labels.select(*keys, "v"), [*keys, "v"], "left_anti")
    return (labels.unionByName(singles.withColumn("c", F.col("v")))
            .withColumnRenamed("c", "componente"))
