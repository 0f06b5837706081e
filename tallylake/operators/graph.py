"""Reachability in graphs of any depth. The number of iterations is logarithmic in the depth."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.skew import hot_key_rows, aggregate_by_key, salted_join
from tallylake.storage import RollingCheckpoint


def ancestors(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of (``node``, ``parent``) edges: ``node``, ``ancestor``, shortest ``distance``.

    Cycles are allowed, and no node is its own ancestor. Each iteration extends the longest known paths by all known
    paths, which doubles the maximum distance covered.
    """
    checkpoint = RollingCheckpoint(edges.sparkSession, "ancestors")
    direct_paths = edges.filter(F.col("node") != F.col("parent")).select(
        "node", F.col("parent").alias("ancestor")
    )
    paths = checkpoint.save(direct_paths.distinct().withColumn("distance", F.lit(1)))
    max_distance = 1
    while not (
        longest_paths := paths.filter(F.col("distance") == max_distance)
    ).isEmpty():
        frontier = longest_paths.select("node", F.col("ancestor").alias("via"))
        extended_paths = (
            salted_join(frontier, paths.withColumnRenamed("node", "via"), ["via"])
            .filter(F.col("node") != F.col("ancestor"))
            .select(
                "node", "ancestor", (F.col("distance") + max_distance).alias("distance")
            )
        )
        paths = checkpoint.save(
            paths.union(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
    return paths


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in the (``node``, ``other``) edges with its ``component``, the minimum node ID connected to it.

    The minimum nodes themselves are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), as aggregates and joins, so no neighbourhood is collected.
    The joins are salted in iterations where a node has too many edges for one task.
    """
    checkpoint = RollingCheckpoint(input_edges.sparkSession, "components")
    edges = input_edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    edges = checkpoint.save(edges.filter(F.col("high") != F.col("low")).distinct())
    while True:
        unconverged_count, max_degree = _convergence_stats(edges)
        if not unconverged_count:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        is_skewed = max_degree > hot_key_rows(input_edges.sparkSession)
        join_fn = partial(salted_join, left_like=edges) if is_skewed else DataFrame.join
        edges = checkpoint.save(_small_star(_large_star(edges, join_fn), join_fn))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["high"], F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node's higher-ID neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return join_fn(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = join_fn(edges, _lowest_neighbours(edges), ["high"])
    return edges_with_min.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _convergence_stats(edges: DataFrame) -> tuple[int, int | None]:
    """Return the number of unconverged nodes and the maximum degree.

    A node is unconverged if it has a lower-ID neighbour and any other edge, which cannot occur in a final star.
    """
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return node_stats.agg(
        F.count_if((F.col("is_high") == 1) & (F.col("degree") > 1)), F.max("degree")
    ).first()
