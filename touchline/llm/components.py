"""Connected components of a link table, by iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every node with ``component``, the smallest node it is connected to.

    Each round a node takes the smallest label among its neighbours, then the
    label of that label, so distances halve and long chains need few rounds.
    Labels only fall, and the rounds end when none does.  No node's links are
    gathered in one place: minima are formed before each shuffle.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    edges = stored(edges.toDF("node", "other"), "links")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        jumped = lower.join(of_label, "label", "left").select("node", "before", F.least("label", "further").alias("component"))
        jumped = stored(jumped, "labels")
        labels = jumped.select("node", "component")
        if jumped.where("component != before").isEmpty():
            return labels
