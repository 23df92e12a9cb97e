"""Connected components of a graph that is too large for one machine.

Edges are turned into stars by two steps in turn: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows. Long chains
shrink by half or more each time, and a node with very many neighbours is only
ever a minimum and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The nodes of all edges with the smallest node that each can reach.

    `edges` has two long columns, in either direction; edges with a null are
    left out. Returns node and component; a node without edges is not in it.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    known = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    mark = None
    while True:
        both = known.union(known.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        # larger neighbours to the smallest known node
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        # smaller neighbours, and the node itself, to the smallest
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
        known = small.distinct().checkpoint()
        now = known.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return known.select(F.col("u").alias("node"), F.col("v").alias("component")).union(known.select("v", "v").distinct())
