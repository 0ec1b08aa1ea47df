"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.tables import materialize


def _attach_minimum(links: DataFrame) -> DataFrame:
    """Links (u, v) with `low`, the smallest of u and all its neighbours."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(low, "u").withColumn("low", F.least("u", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: (node, component).

    `links` has the columns a and b (long); order, repeats and self-links do not
    matter, links with a null end are ignored.  Each pass first hangs larger
    neighbours on the smallest neighbour, then does the same among smaller ones;
    the number of passes grows with the logarithm of the longest chain.
    """
    edges = materialize(
        links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach_minimum(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _attach_minimum(large)
        edges = materialize(
            small.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(small.select("u", F.col("low").alias("v"))).filter("u != v").distinct(),
            "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
