"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    """Per vertex u the smallest vertex among u and its neighbours v."""
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of the links (a, b); component is its smallest vertex.

    Each pass hangs every vertex's larger neighbours, then its smaller ones,
    under the smallest vertex it can see, until all links point at a
    component's smallest vertex.  The number of passes grows with the
    logarithm of the longest chain of links.  Only links are shuffled, and
    each pass is written to the shared folder, so a lost executor costs one
    pass at most.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
                links.select("v", F.col("v").alias("component")).distinct())
        before = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(_neighbour_minimum(both), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        smaller = larger.join(_neighbour_minimum(larger), "u")
        links = stored(smaller.select("u", F.col("low").alias("v"))
                             .union(smaller.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")))
                             .distinct())
