"""Connected components of an undirected graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _to_least(pairs: DataFrame) -> DataFrame:
    """(src, dst) with the least of each src's neighbours and itself as ``least``."""
    least = pairs.groupBy("src").agg(F.min("dst").alias("low"))
    return pairs.join(least, "src").withColumn("least", F.least("src", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (src, dst) the least node it is connected to.

    Returns ``node, component``.  Each pass links every node's larger
    neighbours, then its smaller ones, to the least neighbour, until every
    component is a star around its least node; the number of passes grows with
    the logarithm of a component's size.  Rows with a null end are ignored.
    """
    edges = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"),
                                             F.least("src", "dst").alias("dst")).distinct()
    edges = stored(edges, "edges")
    state = None
    while True:
        larger = _to_least(_both_ways(edges)).where("dst > src").select(F.col("dst").alias("src"),
                                                                       F.col("least").alias("dst"))
        larger = larger.distinct()
        smaller = _to_least(larger)
        linked = (smaller.where("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                  .union(smaller.select("src", F.col("least").alias("dst"))))
        edges = stored(linked.distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
