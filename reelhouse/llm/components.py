"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round, every node takes the smallest label among its neighbours and
    then its label's own label, which doubles the reach of a round, until no
    label changes.  Every round is written to the shared folder.  Only
    aggregates that combine map-side meet at a node, however many edges it has.
    """
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(edges.where(F.col("a") != F.col("b")).select(F.inline(ends)).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = stored(labels.select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        stepped = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("step"))
        roots = stepped.select(F.col("node").alias("step"), F.col("step").alias("root"))
        moved = stored(stepped.join(roots, "step").select("node", "label", F.least("step", "root").alias("next")), "labels")
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where(F.col("next") < F.col("label")).isEmpty():
            return labels.withColumnRenamed("label", "component")
