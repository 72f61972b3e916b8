"""Connected components of a large undirected graph, with DataFrame joins
and aggregations only.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
grouped minimum and a join on vertex id, so a round costs a couple of
shuffles and no vertex's neighbourhood is ever collected in one place (the
minimum is a partial aggregate, and a hub vertex's edges are salted before
they are joined with it). Edges are checkpointed to the session's
checkpoint folder after every round, which keeps the lineage short and lets a
lost executor recompute only the current round. At convergence every vertex
points at the smallest vertex id of its component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.session import shared_root


def _canonical(edges: DataFrame) -> DataFrame:
    """(a, b) with a > b, self-loops and repeats removed."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


SALTS = 8


def _with_smallest(edges: DataFrame, key: str, other: str) -> DataFrame:
    """The edges with ``m``, the smallest ``other`` of their ``key``. A hub's edges
    are dealt over several salts, each with its own copy of the hub's minimum, so
    they never meet in one task."""
    smallest = (edges.groupBy(key).agg(F.min(other).alias("m"))
                .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return (edges.withColumn("_salt", F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int"))
            .join(smallest, [key, "_salt"]).drop("_salt"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    linked = _with_smallest(both, "u", "v").where(F.col("v") > F.col("u"))
    return _canonical(linked.select(F.col("v").alias("a"), F.least("u", "m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = _with_smallest(edges, "a", "b")
    moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select("a", F.col("m").alias("b")))
    return _canonical(moved)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every child has one parent and no parent is itself a child."""
    parents = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if not parents.where(F.col("n") > 1).isEmpty():
        return False
    return edges.join(parents.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; the component is the
    smallest vertex id reachable from the vertex. A self-loop adds a vertex
    without links."""
    shared_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    vertices = pairs.select(F.col("a").alias("vertex")).unionByName(
        pairs.select(F.col("b").alias("vertex"))).distinct()
    current = _canonical(pairs).checkpoint(eager=True)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = current.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return (vertices.join(parent, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))
