"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from meterlake.operators.joins import salted_join


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce edges from ``node`` to a smaller ``parent`` to one edge per node, pointing to its component's minimum.

    The minimum node has no row of its own. The algorithm takes a logarithmic number of iterations, never
    adds edges, and salts joins on high-degree nodes. ``checkpoint`` writes each iteration's edges to a table.
    """
    while True:
        edges = checkpoint(edges.select("node", "parent").distinct())
        endpoints = inline(
            expr(
                "array(struct(node AS id, 1 AS parents), struct(parent AS id, 0 AS parents))"
            )
        )
        degrees = (
            edges.select(endpoints)
            .groupBy("id")
            .agg(F.sum("parents").alias("parents"), count("*").alias("edges"))
        )
        n_multi_parent, n_internal = degrees.selectExpr(
            "count_if(parents > 1)", "count_if(parents > 0 AND edges > parents)"
        ).first()
        if not n_multi_parent and not n_internal:
            return edges
        edges = _large_star(checkpoint(_small_star(edges)) if n_multi_parent else edges)


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and its other parents, to its minimum parent."""
    joined = salted_join(edges, _min_parents(edges), "node", col("parent"), "inner")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the children of each node to that node's minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, "parent", col("node"))
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")
