"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations scales with the logarithm of a component's size rather
than its diameter. Each step is a ``min`` aggregate and a join, so the neighbours of a high-degree
node are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.operators.joins import null_safe_join
from milieu.runtime import checkpoint_as_table


def _min_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*keys, "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges, keys).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbours, [*keys, "low"], "left").selectExpr(
        *keys, "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    return null_safe_join(
        edges, _min_neighbours(edges, keys), [*keys, "high"]
    ).selectExpr(
        *keys,
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each node in the edge list ``node, other`` with the smallest node in its component.

    ``keys`` partition the edges into independent graphs. Returns ``keys, node, component``,
    omitting each component's smallest node, which is its own label.
    """
    star_edges = checkpoint_as_table(
        edges.filter("node != other")
        .selectExpr(*keys, "greatest(node, other) AS high", "least(node, other) AS low")
        .distinct()
        .withColumn("moved", F.lit(True))
    )
    while not star_edges.filter("moved").isEmpty():
        updated_edges = _small_star(_large_star(star_edges.drop("moved"), keys), keys)
        distinct_edges = updated_edges.groupBy(*keys, "high", "low").agg(
            F.max("moved").alias("moved")
        )
        star_edges = checkpoint_as_table(distinct_edges)
    return star_edges.selectExpr(*keys, "high AS node", "low AS component")


def with_components(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``component`` and ``component_size`` (a row count) to rows with a ``node`` column."""
    labelled = nodes.join(
        connected_components(edges, keys), [*keys, "node"], "left"
    ).withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.groupBy(*keys, "component").agg(
        F.count("*").alias("component_size")
    )
    return null_safe_join(labelled, sizes, [*keys, "component"])
