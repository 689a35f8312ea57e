"""Connected components of a large graph, by spreading the smallest label over edge tables."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift.llm.documents import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node in `edges` (a, b); component is its smallest node.

    Every step takes the smallest label among a node's neighbours and then follows that
    label to its own label, so the number of steps grows with the logarithm of a chain's
    length.  Labels are written to the shared folder after each step; only a count of
    changed nodes comes to the driver.
    """
    both = stored(spark, edges.where("a <> b").select("a", "b")
                  .union(edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                  "edges")
    labels = stored(spark, both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("_old"),
                                                 F.least("component", "_near").alias("_new"))
        jump = labels.select(F.col("node").alias("_new"), F.col("component").alias("_far"))
        step = stored(spark, lower.join(jump, "_new").select(
            "node", F.least("_new", "_far").alias("component"),
            (F.least("_new", "_far") < F.col("_old")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
