"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, root) for every node of ``links``: root is the smallest node that links reach.

    Large-star and small-star steps take turns.  Each node's neighbours move to its smallest
    neighbour, until every component is one star around its root.  A step is an aggregation and a
    join, so no component is ever gathered in one place, and a node with very many links is split
    by the skew join.  Links with a null end and links of a node to itself are ignored.  Every round
    is checkpointed, so a lost executor costs one round.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .distinct().checkpoint()
    )
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots.select("v", "v"))


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum: two equal states are the same links."""
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node among itself and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
