"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; direction and repeats do not
    matter.  Each round a node takes the smallest label among its neighbours
    and then the label of its label, which halves long chains.  Rounds are
    written tables, and the hot node of a star is met only by joins that Spark
    can split and by partially aggregated minima.  Returns ``node``, ``label``.
    """
    both = saved(links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a"))
                 .distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node"))
                   .agg(F.min("b").alias("b"))
                   .select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        hooked = saved(labels.join(near, "node")
                       .select("node", F.col("label").alias("old"),
                               F.least("label", "near").alias("label")), "hooked")
        roots = hooked.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = saved(hooked.join(roots, "label").select("node", "old", F.col("root").alias("label")),
                       "labels")
        if labels.where("label != old").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
