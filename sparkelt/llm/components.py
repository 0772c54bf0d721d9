"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import grown, stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node that it is connected to.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows.  Chains shorten by halves, and no step gathers a node's neighbours in one task.  Each round
    is written out, so a lost executor never costs more than one round.
    """
    links = stored(edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(grown(smallest), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(grown(smallest), "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        links = stored(smaller.where("a <> b").union(smallest).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
