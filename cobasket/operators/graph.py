"""Connected components of a product link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.session import write_and_reread


def connected_components(edges: DataFrame, src: str = "item1", dst: str = "item2") -> DataFrame:
    """Label every linked vertex with the smallest vertex id of its component.

    Min-label propagation: each round a vertex takes the smallest label
    among itself and its neighbours, then jumps to its label's label, which
    halves path lengths.  Labels only fall, so the rounds come to an end.
    Rounds are distributed joins and aggregates; the driver only learns
    whether labels changed.  Every round is written to the shared folder, so
    lineage stays short, a lost executor recomputes one round, and Spark knows
    how large the tables are when it picks its joins.

    Returns ``product_id, cluster_id``.
    """
    both = edges.select(F.col(src).alias("v"), F.col(dst).alias("neighbour")).unionByName(
        edges.select(F.col(dst).alias("v"), F.col(src).alias("neighbour"))
    )
    both = write_and_reread(both, "component-links")
    first = both.groupBy("v").agg(F.least("v", F.min("neighbour")).alias("label"))
    labels = write_and_reread(first, "component-labels")
    while True:
        near = both.join(labels.toDF("neighbour", "near"), "neighbour").groupBy("v").agg(F.min("near").alias("near"))
        stepped = labels.withColumnRenamed("label", "old").join(near, "v").withColumn("label", F.least("old", "near"))
        # Pointer jump: adopt the label of the vertex named by the label.
        jumped = stepped.join(labels.toDF("label", "next"), "label").select("v", "old", F.least("label", "next").alias("label"))
        written = write_and_reread(jumped, "component-labels")
        labels = written.select("v", "label")
        if written.where("label != old").isEmpty():
            return labels.toDF("product_id", "cluster_id")
