"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): the smallest node it is
    connected with.

    Each pass gives every node the first neighbour of its first neighbour as label
    and replaces the links by those between different labels, until none is left.
    First is meant by a hash of the ids, so that even a long chain shrinks by a
    share in each pass. A node with very many links is a minimum over partial
    minima, never a group.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    labels = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a")).toDF("node", "other")
        ranked = lambda end: F.struct(F.xxhash64(end).alias("rank"), F.col(end).alias("id"))
        nearest = materialize(ends.groupBy("node").agg(F.min(ranked("other")).alias("first"))
                              .select("node", F.least(ranked("node"), "first")["id"].alias("label")))
        onward = nearest.toDF("_node", "_next")
        step = materialize(nearest.join(onward, F.col("label") == F.col("_node"))
                           .select("node", F.col("_next").alias("label")))
        moved = step.toDF("_node", "_to")
        if labels is None:
            labels = step
        else:
            labels = materialize(labels.join(moved, F.col("label") == F.col("_node"), "left")
                                 .select("node", F.coalesce("_to", "label").alias("label")))
        for end in ("a", "b"):
            links = links.join(moved, F.col(end) == F.col("_node")).withColumn(end, F.col("_to")).select("a", "b")
        links = materialize(links.where("a <> b").distinct())
    if labels is None:
        return links.toDF("node", "label")
    smallest = labels.groupBy("label").agg(F.min("node").alias("_smallest"))
    return labels.join(smallest, "label").select("node", F.col("_smallest").alias("label"))
