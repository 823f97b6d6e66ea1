"""Connected components of an undirected graph held as an edge table.

Every vertex starts with its own id as label. Each round does two things:

1. *propagate*: a vertex takes the smallest label among itself and its neighbors;
2. *jump*: a vertex takes the label of its label (labels are vertices of the same
   component, so this stays inside the component and shortens long chains quickly).

Labels only decrease, and the loop stops when a round changes none; then every vertex
holds the smallest id of its component. One round is one join for propagation, one
self-join for the jump and one grouped minimum; the label table is checkpointed every
round, so the plan (and any recomputation after a lost executor) stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component): component = the smallest vertex id in its connected component."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = (both.select(F.col("a").alias("vertex")).distinct()
              .withColumn("component", F.col("vertex")).checkpoint())
    while True:
        offered = (both.join(labels.withColumnRenamed("vertex", "a"), "a")
                   .select(F.col("b").alias("vertex"), "component", F.lit(None).cast("bigint").alias("old")))
        own = labels.select("vertex", "component", F.col("component").alias("old"))
        propagated = (own.unionByName(offered).groupBy("vertex")
                      .agg(F.min("component").alias("component"), F.max("old").alias("old")))
        hop = propagated.select(F.col("vertex").alias("hv"), F.col("component").alias("hc"))
        jumped = (propagated.join(hop, F.col("component") == F.col("hv"), "left")
                  .select("vertex", F.least("component", F.coalesce("hc", "component")).alias("component"), "old")
                  .checkpoint())
        labels = jumped.select("vertex", "component")
        if jumped.where(F.col("component") < F.col("old")).isEmpty():
            return labels


def component_sizes(labels: DataFrame) -> DataFrame:
    """(vertex, component, size)."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("vertex", "component", "size")
