"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node of `edges(a, b)`; the component is its smallest node.

    Each pass gives a node the least label among its neighbours and then the
    label of that label, so chains shorten by half. Labels live in written
    tables; nothing but the count of changed labels reaches the driver. Hubs
    are reduced before the shuffle by the partial `min`. Loops and repeated
    edges change nothing; an empty table gives an empty result.
    """
    links = materialize(
        edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        .select("e.a", "e.b").distinct(), "links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = materialize(labels, "labels")
    while True:
        heard = (links.join(labels, links["b"] == labels["node"])
                 .groupBy("a").agg(F.min("label").alias("heard")))
        nearer = labels.join(heard, labels["node"] == heard["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        target = labels.select(F.col("node").alias("via"), F.col("label").alias("jump"))
        moved = materialize(
            nearer.join(target, nearer["label"] == target["via"]).select(
                "node", "old", F.least("label", "jump").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.filter("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
