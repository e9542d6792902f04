"""Connected groups of tickers linked by strong correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its connected group: (node, component).

    Star contraction: in turn, every node's greater and smaller neighbours are linked to
    the least node it sees, until each group is a star around its least node. Long
    chains shrink by a factor each round. Edges are checkpointed, so the plan does not grow.
    """
    checkpoint_root(nodes.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before = None
    while before != (before := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()):
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        links = _to_least(both, F.col("dst") > F.col("src"))
        links = _to_least(links, F.lit(True)).checkpoint()
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _to_least(links: DataFrame, moved: Column) -> DataFrame:
    """Link each node, and those of its neighbours that are ``moved``, to the least of them all."""
    least = links.groupBy("src").agg(F.min("dst").alias("least")).withColumn("least", F.least("src", "least"))
    neighbours = links.where(moved).join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return neighbours.unionByName(least.select("src", F.col("least").alias("dst"))).where(F.col("src") != F.col("dst")).distinct()


def correlation_clusters(symbols: DataFrame, pairs: DataFrame, min_n: int = 30, min_correlation: float = 0.35) -> DataFrame:
    """(symbol, cluster, size): groups of tickers joined through strong pairwise correlations."""
    strong = pairs.where((F.col("n") >= min_n) & (F.col("correlation") >= min_correlation)) \
                  .select(F.col("symbol").alias("src"), F.col("other").alias("dst"))
    labels = connected_components(symbols.select(F.col("symbol").alias("node")), strong)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("symbol"), F.col("component").alias("cluster"),
                                                  F.col("size").cast("bigint").alias("size"))
