"""Connected components of a graph of links, computed by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.session import materialize

MAX_ROUNDS = 60


def _min_links(edges: DataFrame) -> DataFrame:
    """For each ``a``, the smallest node among itself and its ``b``, beside every ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least.select("a", F.least("a", "least").alias("least")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``) for every linked node; ``root`` is the smallest node of its component.

    ``links`` has two columns of node keys, in any order and repeated at will; links of a node to itself and links
    with a null end are ignored.  Each round hangs the larger neighbours of every node, and then the
    smaller ones, on its smallest neighbour, until only stars are left (a logarithmic number of rounds in practice).
    A node with many links is aggregated in parts, and its rows are joined back, which Spark can split.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("apart"))
    edges = materialize(ends.where("apart").select("a", "b").distinct())
    state = _state(edges)
    for _ in range(MAX_ROUNDS):
        both = edges.union(edges.select("b", "a"))
        large = _min_links(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = _min_links(large)
        small = hung.select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("x"))
        edges = materialize(small.select("x.a", F.col("x.least").alias("b")).where("a > b").distinct())
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select("b", "b").distinct())
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the links, to see when a round changes nothing."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(h.bitwiseAND(0xFFFFFFFF))).first())
