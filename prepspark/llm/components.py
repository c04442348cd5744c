"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step collects a node's adjacency list, so components can be arbitrarily large. The number of edges never
grows, and the algorithm converges in O(log^2 n) steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, least

from prepspark.llm.tables import materialize_table


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `id` in a two-column edge list to the smallest id in its `component`. That root id gets no row."""
    ordered = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize_table(ordered.filter("high != low").distinct(), "edges")
    use_large_star = False
    while True:
        nodes = materialize_table(_find_unconverged_nodes(edges), "nodes")
        has_chains, has_forks = nodes.agg(bool_or("chain"), bool_or("fork")).first()
        if not (has_chains or has_forks):
            return edges.toDF("id", "component")
        use_large_star = has_chains and not (has_forks and use_large_star)
        edges = materialize_table(
            (_large_star if use_large_star else _small_star)(edges, nodes).distinct(),
            "edges",
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the unconverged nodes with their `lowest` neighbour.

    A node is unconverged if it has both lower and higher neighbours (`chain`) or multiple lower ones (`fork`).
    """
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    n_lower = count_if(col("other") < col("node"))
    n_higher = count_if(col("other") > col("node"))
    flags = [
        ((n_lower > 0) & (n_higher > 0)).alias("chain"),
        (n_lower > 1).alias("fork"),
    ]
    return (
        adjacency.groupBy("node")
        .agg(F.min("other").alias("lowest"), *flags)
        .filter("chain OR fork")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    joined = edges.join(nodes.filter("chain"), col("low") == col("node"), "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's other lower neighbours to its lowest neighbour."""
    joined = edges.join(nodes.filter("fork"), col("high") == col("node"), "left")
    return joined.selectExpr(
        "IF(low > lowest, low, high) AS high", "coalesce(lowest, low) AS low"
    )
