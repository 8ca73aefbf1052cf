"""Graph algorithms implemented as iterative joins.

Each iteration is materialized, so losing an executor only requires recomputing one iteration.
"""

import heapq
from collections import defaultdict
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Compact the accumulated search results into one table after this many iterations.
_UNCOMPOSED_STEPS = 6
# Number of initial search iterations that use plain joins, which are cheaper than block relaxation.
_SINGLE_HOP_STEPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``component`` label, given edges between integer ids ``a`` and ``b``.

    The label is an arbitrary node of the component. Nodes with no edge to another node are omitted.

    Each iteration contracts every node into its lowest-ranked neighbour. Re-randomizing the ranks
    shrinks the graph by a constant factor regardless of its shape, including long paths (Bögeholz
    et al., "In-database connected component analysis", ICDE 2020).
    """
    contractions = []
    edges, num_edges = materialize_counted(_normalize_edges(edges))
    while num_edges:
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        representative = F.min_by(
            "choice", _node_priority("choice", step=len(contractions))
        )
        mapping = materialize(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        contractions.append(mapping)
        edges = _relabel(_relabel(edges, "a", mapping), "b", mapping)
        edges, num_edges = materialize_counted(_normalize_edges(edges))

    # Replay the contractions in reverse to propagate the final labels to the original nodes.
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def _node_priority(node: str, step: int) -> Column:
    """Return a node ranking that stays fixed for two iterations, enough to contract any star.

    The first ranking is by id, since callers link rows to the lowest id in their group.
    """
    seed = step // 2
    return F.xxhash64(F.lit(seed), node) if seed else F.col(node)


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = skew_aware_join(rows, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s single outgoing edge to ``target`` until reaching a terminal node.

    Returns ``node``, ``target`` and ``hops``; the last two are null if the path enters a cycle.

    Uses pointer jumping, which doubles the distance covered in each iteration. If any path
    terminates in the next iteration, one also terminates in the current one, so once an iteration
    resolves no paths, all remaining paths lead into cycles.
    """
    # A path stays "moving" until an iteration finds that its target has no outgoing edge.
    initial_paths = edges.selectExpr("node", "target", "1L AS hops", "true AS moving")
    paths, num_active = materialize_counted(initial_paths)
    prev_num_active = None
    while num_active not in (0, prev_num_active):
        successors = paths.selectExpr(
            "node AS target", "struct(target, hops, moving) AS onward"
        )
        paths, metrics = materialize_measured(
            skew_aware_join(paths, successors, ["target"]).selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.moving, false) AS moving",
            ),
            moving=F.count_if("moving"),
        )
        num_active, prev_num_active = metrics["moving"], num_active
    is_resolved = ~F.col("moving")
    return paths.select(
        "node", *[F.when(is_resolved, F.col(c)).alias(c) for c in ("target", "hops")]
    )


def find_nearest_goal(
    edges: DataFrame, goals: DataFrame, block_edges: int = 200_000
) -> DataFrame:
    """Return the nearest goal's ``label`` and ``hops`` for each ``node`` that can reach a goal.

    Ties are broken by the smallest label. Edges point from ``node`` to ``target``; goals have a
    ``node``, a ``label`` and no outgoing edges.

    This is a multi-source backward search from all goals. Non-branching chains are contracted, so
    each takes one iteration regardless of length. Most paths finish within a few iterations. After
    that, each iteration also runs Dijkstra's algorithm within blocks of nodes that are adjacent in
    sort order, such as the pages of one site. The iteration count then depends on the number of
    blocks a path crosses rather than on its number of branch points.
    """
    weighted_edges = materialize(_contract_chains(edges, goals))
    frontier = goals.selectExpr("node", "struct(0L AS hops, label) AS way")
    path_dfs = [frontier]
    for iteration in count():
        if iteration == _SINGLE_HOP_STEPS:
            weighted_edges = materialize(_assign_blocks(weighted_edges, block_edges))
        candidates = skew_aware_join(
            weighted_edges, frontier.toDF("target", "way"), ["target"], "inner"
        ).withColumn("way", F.expr("struct(way.hops + length AS hops, way.label)"))
        if iteration >= _SINGLE_HOP_STEPS:
            candidates = _relax_within_blocks(weighted_edges, materialize(candidates))
        candidates = candidates.select("node", "way")
        visited = reduce(DataFrame.union, path_dfs).toDF("known_node", "known_way")
        not_improved = F.expr("node = known_node AND known_way <= way")
        frontier, frontier_size = materialize_counted(
            _min_path_per_node([candidates]).join(visited, not_improved, "anti")
        )
        if not frontier_size:
            return _min_path_per_node(path_dfs).selectExpr(
                "node", "way.label", "int(way.hops) AS hops"
            )
        path_dfs.append(frontier)
        if len(path_dfs) > _UNCOMPOSED_STEPS:
            path_dfs = [materialize(_min_path_per_node(path_dfs))]


def _contract_chains(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Extend each edge to the next branch point or goal, adding ``length``. Drop dead ends."""
    valid_targets = (
        edges.select("node").union(goals.select("node")).distinct().toDF("target")
    )
    edges = materialize(
        skew_aware_join(
            edges.where("node != target"), valid_targets, ["target"], "semi"
        )
    )
    target_bounds = F.min("target").alias("target"), F.max("target").alias("last")
    chains = resolve_terminal_nodes(
        edges.groupBy("node").agg(*target_bounds).where("target = last")
    )
    chain_ends = chains.selectExpr("node AS target", "struct(target, hops) AS chain")
    return (
        skew_aware_join(edges, chain_ends, ["target"])
        .selectExpr(
            "node",
            "if(chain IS NULL, target, chain.target) AS target",
            "1 + coalesce(chain.hops, 0) AS length",
        )
        .dropna()
    )


def _assign_blocks(steps: DataFrame, size: int) -> DataFrame:
    sorted_edges = steps.repartitionByRange("node", "target").sortWithinPartitions(
        "node", "target"
    )
    return sorted_edges.withColumn(
        "block", F.expr(f"monotonically_increasing_id() DIV {size}")
    )


def _relax_within_blocks(steps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the shortest paths that extend the candidate paths without leaving their blocks."""
    sources = candidates.select("block", "way.hops", "way.label", "node")
    active_edges = skew_aware_join(
        steps, sources.select("block").distinct(), ["block"], "semi"
    )
    cogrouped = (
        materialize(active_edges).groupBy("block").cogroup(sources.groupBy("block"))
    )
    paths = cogrouped.applyInArrow(_dijkstra_block, sources.drop("block").schema)
    return paths.selectExpr("node", "struct(hops, label) AS way")


def _dijkstra_block(steps: pa.Table, starts: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra over the reversed edges of one block."""
    predecessors = defaultdict(list)
    starts = starts.drop_columns("block")
    for edge in steps.to_pylist():
        predecessors[edge["target"]].append((edge["node"], edge["length"]))
    queue = sorted(zip(*starts.to_pydict().values()))
    best_paths = {}
    while queue:
        hops, label, node = heapq.heappop(queue)
        if node not in best_paths:
            best_paths[node] = {"hops": hops, "label": label, "node": node}
            for predecessor, length in predecessors[node]:
                heapq.heappush(queue, (hops + length, label, predecessor))
    return pa.Table.from_pylist(list(best_paths.values()), starts.schema)


def _min_path_per_node(path_dfs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, path_dfs).groupBy("node").agg(F.min("way").alias("way"))
    )
