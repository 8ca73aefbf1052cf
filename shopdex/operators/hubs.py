"""HITS hub and authority scores (Kleinberg, 1999), computed by power iteration over an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize, materialize_measured

# Iterations in one job reuse the edge shuffles. Updates are linear, so normalization can be deferred.
_ITERATIONS_PER_JOB = 4


def compute_hits_scores(edges: DataFrame, rounds: int) -> DataFrame:
    """Return ``links_out``, ``links_in``, ``hub`` and ``authority`` for each ``node``.

    Edges point from ``source`` to ``target`` and are deduplicated. Hub scores start at 1. Each
    iteration sets a node's authority score to the sum of the hub scores of nodes linking to it,
    then its hub score to the sum of the authority scores of nodes it links to. Both scores are
    normalized to a maximum of 1.
    """
    if rounds < 1:
        raise ValueError(f"rounds must be positive, not {rounds}")
    edges = materialize(edges.select("source", "target").dropna().distinct())
    hubs = edges.groupBy("source").agg(F.lit(1.0).alias("score"))
    for remaining in reversed(range(rounds)):
        authorities = _propagate_scores(edges, hubs, "target")
        if not remaining:
            authorities = _normalize_scores(authorities)
        hubs = _propagate_scores(edges, authorities, "source")
        if remaining % _ITERATIONS_PER_JOB == 0:
            hubs = _normalize_scores(hubs)
    nodes = hubs.toDF("node", "hub", "links_out").join(
        authorities.toDF("node", "authority", "links_in"), "node", "full"
    )
    return nodes.select("node", "links_out", "links_in", "hub", "authority").fillna(0)


def _propagate_scores(edges: DataFrame, scores: DataFrame, group_col: str) -> DataFrame:
    """For each node in ``group_col``, count its edges and sum the scores of their other endpoints."""
    join_key = scores.columns[0]
    # Avoid a broadcast: both sides grow with the graph, and one would go through the driver each iteration.
    scored_edges = skew_aware_join(
        edges, scores.select(join_key, "score").hint("merge"), [join_key], "inner"
    )
    return scored_edges.groupBy(group_col).agg(
        F.sum("score").alias("score"), F.count("*").alias("links")
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    materialized, metrics = materialize_measured(scores, greatest=F.max("score"))
    return materialized.withColumn(
        "score", F.col("score") / (metrics["greatest"] or 1.0)
    )
