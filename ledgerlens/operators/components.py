"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.intermediate import stored


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``) by component.

    Returns ``node`` and ``label``, equal for nodes that links connect. Every
    pass merges each node into the neighbour that comes first in a random order
    and goes on with the links between merged nodes; their number falls by a
    constant factor a pass, whatever the shape of the graph.
    """
    def order(node: Column) -> Column:
        return F.struct(F.xxhash64(node), node)

    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    both = F.explode(F.array("a", "b")).alias("node")
    labels = stored(links.select(both).distinct().withColumn("label", F.col("node")), "labels")
    while links.head(1):
        ways = links.union(links.select("b", "a"))
        nearest = stored(
            ways.groupBy("a").agg(F.min_by("b", order(F.col("b"))).alias("b"))
            .where(order(F.col("b")) < order(F.col("a"))), "merges")
        onward = nearest.select(F.col("a").alias("b"), F.col("b").alias("further"))
        merged = stored(nearest.join(onward, "b", "left").select(
            F.col("a").alias("label"), F.coalesce("further", "b").alias("into")), "merges")

        def follow(table: DataFrame, column: str, merged: DataFrame = merged) -> DataFrame:
            return (table.join(merged.withColumnRenamed("label", column), column, "left")
                    .withColumn(column, F.coalesce("into", column)).drop("into"))

        labels = stored(follow(labels, "label"), "labels")
        links = stored(follow(follow(links, "a"), "b").where("a != b")
                       .select("a", "b").distinct(), "links")
    return labels
