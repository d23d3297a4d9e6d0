"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.session import staged


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Ties neighbours of each node to the least node among them and itself.

    With ``larger_only`` each node passes on its larger neighbours, otherwise itself and its smaller ones.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = edges.join(least, "a")
    if larger_only:
        pairs = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return pairs.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long), where root is the least node that it reaches.

    Each pass joins the edges with one least neighbour per node, so that a
    node with very many neighbours never has to gather them in one place.
    The number of passes grows with the logarithm of the longest chain.
    Edges from a node to itself or with a null end are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = None
    while True:
        edges = staged(edges, "components")
        now = tuple(edges.agg(*mark).first())
        if now == before:
            break
        before = now
        edges = _towards_least(_towards_least(edges, larger_only=True), larger_only=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
