"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize, materialize_measured


def star_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its minimum reachable node.

    The minimum node of a component has no output row. Self-loops and edges with a null endpoint
    are ignored.

    Adjacency lists are never collected: each step aggregates the minimum neighbour and joins it
    back, so a high-degree node is spread across tasks. Each step is materialized, so losing an
    executor recomputes only one step.
    """
    endpoints = F.greatest(*edge_list.columns).alias("high"), F.least(
        *edge_list.columns
    ).alias("low")
    edges = edge_list.select(*endpoints).where("high != low")
    while True:
        edges = materialize(edges.distinct())
        neighbours = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        inner_nodes, metrics = materialize_measured(
            neighbours.groupBy("node").agg(
                F.min("neighbour").alias("least"), F.count("*").alias("degree")
            )
            # Converged once no node matches: each component is then a star around its minimum node.
            .where("least < node AND degree > 1"),
            inner=F.count("*"),
        )
        if not metrics["inner"]:
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges, inner_nodes))


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, inner_nodes.selectExpr("node AS low", "least"), ["low"]
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = skew_aware_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
