"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.storage import materialize


def _pairs(edges: DataFrame, *pairs: str) -> DataFrame:
    """``a, b``: the given SQL pairs of each row; a null pair is left out."""
    return edges.select(F.explode(F.expr(f"filter(array({', '.join(pairs)}), p -> p IS NOT NULL)")).alias("pair")).select("pair.a", "pair.b")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` has one parent only, smallest nodes being their own."""
    parents = _pairs(edges, "named_struct('a', a, 'b', b)", "named_struct('a', b, 'b', b)").groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
    return parents.where("least <> most").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _pairs(edges, "named_struct('a', a, 'b', b)", "named_struct('a', b, 'b', a)")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """For ``edges`` whose ``b`` is smaller than their ``a``, as those of a large star are."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _pairs(edges.join(least, "a"), "named_struct('a', a, 'b', m)", "if(b <> m, named_struct('a', b, 'b', m), null)").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``, both longs.

    ``component`` is the component's smallest node. Self-loops and repeated edges are
    allowed; a node that only links to itself, and an empty table, give no rows. The number
    of rounds grows with the logarithm of the longest path. Each half of a round writes its
    edges to shared storage: as one query, the plan of a round repeats its inputs many times
    and takes much of the driver's memory.
    """
    current = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _all_stars(current):
        current = materialize(_small_star(materialize(_large_star(current), "large-stars")), "edges")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
