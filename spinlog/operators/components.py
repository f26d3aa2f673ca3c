"""Connected components of a graph given as pairs of ids, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``component``. Each round points every node's larger neighbours, then its smaller
    ones, at the smallest node among them, so rounds grow with the logarithm of the longest path. Edges are
    never gathered per node: a node with many neighbours costs one aggregated row and a join that Spark can
    split. Pairs with a null or with two equal ids link nothing; a node that has only such pairs is absent.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "component_links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        links = materialize(links, "component_links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        links = materialize(links, "component_links")
        new = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if new == state:
            break
        state = new
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
