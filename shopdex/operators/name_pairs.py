"""One-to-one matching of left and right names within each group, minimizing total edit distance.

Names on a group's smaller side are the queries (``choosers``), and names on the other side are the
candidates (``offers``). Distances are computed in tiles to spread a large group across many tasks,
and each query keeps only its nearest candidates. One task solves the assignment problem on this
sparse graph, and the dual prices show whether an omitted candidate could change the result. If so,
the group is solved again with longer candidate lists.

A query never needs more candidates than there are queries, so a group that is large on only one
side is resolved in a single pass. If both sides are large, the solver task must hold all of the
group's candidate lists in memory.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shopdex.operators.assignment import AssignmentSolver
from shopdex.operators.keyed import skew_aware_join, top_n_per_key
from shopdex.sources.workspace import materialize, materialize_measured

NAMES_PER_TILE = 512
INITIAL_DEPTH = 16

# ``depth`` is the number of candidates a query needs next, or 0 once its group is resolved.
_ASSIGNMENTS_SCHEMA = (
    "array<struct<name: string, partner: string, distance: int, depth: int>>"
)


def min_cost_name_pairs(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    tile_names: int = NAMES_PER_TILE,
    depth: int = INITIAL_DEPTH,
) -> DataFrame:
    """Return the group columns, left ``name``, right ``partner`` and ``distance`` of each match.

    Both sides must have ``group_cols`` and a non-null ``name``, and are deduplicated. Exact matches
    are paired first, then every remaining name on the smaller side is matched. To break ties in
    total cost, each left name, in code-point order, takes its smallest feasible match, with
    unmatched sorting last. ``tile_names`` and ``depth``, the initial number of candidates per
    query, do not affect the result.
    """
    group_key = F.struct(*group_cols).alias("pool")
    left_names = left.select(group_key, "name", F.lit(0).alias("side"))
    all_names = left_names.union(right.select(group_key, "name", F.lit(1)))
    side_flags = (F.min("side") == 0).alias("is_left"), (F.max("side") == 1).alias(
        "is_right"
    )
    names = materialize(all_names.groupBy("pool", "name").agg(*side_flags))
    exact_matches = names.where("is_left AND is_right")
    pair_dfs = [
        exact_matches.selectExpr("pool", "name", "name AS partner", "0 AS distance")
    ]

    unmatched = materialize(
        _filter_two_sided_groups(names.where("is_left != is_right"))
    )
    queries = unmatched.where("chooses")
    candidates = unmatched.where("NOT chooses")
    pending = queries.withColumn("depth", F.lit(depth))
    while depth:
        nearest = _nearest(pending, candidates, tile_names, depth)
        assignments, metrics = materialize_measured(
            _solve_assignments(nearest), depth=F.max("depth")
        )
        resolved = assignments.where("depth = 0")
        depth = metrics["depth"]
        left_right_exprs = "if(is_left, name, partner)", "if(is_left, partner, name)"
        pair_dfs.append(resolved.selectExpr("pool", *left_right_exprs, "distance"))
        unresolved = assignments.where("depth > 0").select("pool", "name", "depth")
        pending = queries.join(unresolved, ["pool", "name"])
    return reduce(DataFrame.union, pair_dfs).select(
        "pool.*", "name", "partner", "distance"
    )


def _filter_two_sided_groups(names: DataFrame) -> DataFrame:
    """Keep the groups that have names on both sides, and add the size of each side."""
    sizes = names.groupBy("pool").agg(
        F.count_if("is_left").alias("lefts"), F.count_if("is_right").alias("rights")
    )
    return skew_aware_join(
        names, sizes.where("lefts > 0 AND rights > 0"), ["pool"], "inner"
    ).selectExpr(
        "pool",
        "name",
        "is_left",
        "is_left = (lefts <= rights) AS chooses",
        "least(lefts, rights) AS choosers",
        "greatest(lefts, rights) AS offers",
    )


def _nearest(
    asking: DataFrame, offers: DataFrame, tile_names: int, deepest: int
) -> DataFrame:
    def assign_tiles(names: DataFrame, side: str, other_side: str) -> DataFrame:
        return names.selectExpr(
            "*",
            f"pmod(xxhash64(name), ceil({side} / {tile_names})) AS {side}_tile",
            f"explode(sequence(0, ({other_side} - 1) DIV {tile_names})) AS {other_side}_tile",
        )

    tile_keys = ["pool", "choosers_tile", "offers_tile"]
    candidates = assign_tiles(offers, "offers", "choosers").selectExpr(
        *tile_keys, "name AS offer"
    )
    # Size estimates ignore the tiling fan-out, so force a sort-merge join to avoid a broadcast.
    pairs = (
        assign_tiles(asking, "choosers", "offers")
        .hint("merge")
        .join(candidates, tile_keys)
    )
    scored_pairs = pairs.withColumn("distance", F.levenshtein("name", "offer"))
    return (
        top_n_per_key(
            scored_pairs, ["pool", "name"], ["distance", "offer"], deepest, "rank"
        )
        .where("rank <= least(depth, choosers)")
        .groupBy("pool", "name", "is_left")
        .agg(F.collect_list(F.struct("offer", "distance")).alias("nearest"))
    )


def _solve_assignments(nearest: DataFrame) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_ASSIGNMENTS_SCHEMA))

    def solve_batch(groups: pa.Array, is_left: pa.Array) -> pa.Array:
        return pa.array(
            map(choose, groups.to_pylist(), is_left.to_pylist()), arrow_type
        )

    candidate_lists = F.sort_array(F.collect_list(F.struct("name", "nearest"))).alias(
        "lists"
    )
    assignments = F.arrow_udf(solve_batch, _ASSIGNMENTS_SCHEMA)("lists", "is_left")
    groups = nearest.groupBy("pool", "is_left").agg(candidate_lists)
    return groups.select("pool", "is_left", F.inline_outer(assignments))


def choose(lists: list[dict], choosers_lead: bool) -> list[tuple]:
    """Solve one group, given each query's ``name`` and ``nearest`` candidates, sorted by name."""
    num_queries = len(lists)
    candidates = sorted({edge["offer"] for query in lists for edge in query["nearest"]})
    column_ids = {name: index for index, name in enumerate(candidates, num_queries)}
    costs = [
        {column_ids[edge["offer"]]: edge["distance"] for edge in query["nearest"]}
        for query in lists
    ]
    lower_bounds = {
        row: max(edges.values())
        for row, edges in enumerate(costs)
        if len(edges) < num_queries
    }
    solver = AssignmentSolver(costs, lower_bounds)
    if unresolved_rows := solver.unsure_rows():
        # Every list grows geometrically, so the iteration count is logarithmic in the group size.
        depths = (
            len(edges) * (8 if row in unresolved_rows else 2)
            for row, edges in enumerate(costs)
        )
        return [
            (query["name"], None, None, min(depth, num_queries))
            for query, depth in zip(lists, depths)
        ]
    return [
        (lists[row]["name"], candidates[column - num_queries], costs[row][column], 0)
        for row, column in solver.first_in_order(choosers_lead).items()
    ]
