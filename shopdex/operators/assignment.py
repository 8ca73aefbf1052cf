"""Minimum-cost assignment on a sparse bipartite graph, with an optimality check for omitted edges."""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

# Sentinel for an unmatched node. Sorts after every real node.
_UNASSIGNED = math.inf


class AssignmentSolver:
    """Assigns each row a distinct column at minimum total cost, using shortest augmenting paths.

    Rows are numbered from 0, followed by the columns. ``costs`` holds each row's known edges. A row
    with an entry in ``lower_bounds`` also has omitted edges, which cost at least that much.
    """

    def __init__(
        self, costs: Sequence[Mapping[int, int]], lower_bounds: Mapping[int, int]
    ):
        self._bounds = lower_bounds
        # Represent a row's omitted edges with its own dummy column, whose cost is the lower bound.
        self._costs = [
            {**edges, ~row: lower_bounds[row]} if row in lower_bounds else edges
            for row, edges in enumerate(costs)
        ]
        self._partners: dict[int, int] = {}
        self._prices: Counter[int] = Counter()
        for row in range(len(costs)):
            self._add(row)

    def unsure_rows(self) -> set[int]:
        """Return the rows whose dual prices do not rule out an equally good omitted edge."""
        return {
            row for row, bound in self._bounds.items() if self._prices[row] >= bound
        }

    def first_in_order(self, order_by_rows: bool) -> dict[int, int]:
        """Return the lexicographically smallest optimal assignment, as a row-to-column mapping.

        Each row in turn (or each column, if ``order_by_rows`` is false) takes its smallest feasible
        match. Requires ``unsure_rows()`` to be empty.
        """
        rows = range(len(self._costs))
        columns = sorted(
            {column for edges in self._costs for column in edges if column > 0}
        )
        arcs = self._free_changes(columns)
        residual_graph = (
            _Digraph((b, a) for a, b in arcs) if order_by_rows else _Digraph(arcs)
        )
        pairs = [
            (node, residual_graph.settle(node))
            for node in (rows if order_by_rows else columns)
        ]
        return dict(sorted(pair) for pair in pairs if _UNASSIGNED not in pair)

    def _add(self, new_row: int) -> None:
        matching, prices = self._partners, self._prices
        queue, visited, row, distance = [], {}, new_row, 0
        while row is not None:
            for column, cost in self._costs[row].items():
                if column not in visited:
                    length = distance + cost - prices[row] - prices[column]
                    heapq.heappush(queue, (length, column in matching, column, row))
            while queue[0][2] in visited:
                heapq.heappop(queue)
            distance, _, column, predecessor = heapq.heappop(queue)
            visited[column], row = (distance, predecessor), matching.get(column)

        prices[new_row] = distance
        for visited_column, (length, _) in visited.items():
            prices[visited_column] -= distance - length
            prices[matching.get(visited_column, new_row)] += distance - length
        while column is not None:
            row = visited[column][1]
            previous_column = matching.get(row)
            matching[row], matching[column] = column, row
            column = previous_column

    def _free_changes(self, columns: Sequence[int]) -> list[tuple[float, float]]:
        """Return the residual arcs whose cycles are exactly the zero-cost reassignments.

        Each column has one outgoing arc, to its matched row or to ``_UNASSIGNED``.
        """
        arcs = [(column, self._partners.get(column, _UNASSIGNED)) for column in columns]
        arcs += [
            (_UNASSIGNED, c)
            for c in columns
            if c in self._partners and not self._prices[c]
        ]
        for row, edges in enumerate(self._costs):
            tight = (
                c
                for c, cost in edges.items()
                if cost == self._prices[row] + self._prices[c]
            )
            arcs += [(row, column) for column in tight if column != self._partners[row]]
        return arcs


class _Digraph:
    def __init__(self, arcs: Iterable[tuple[float, float]]):
        self._after = defaultdict(set)
        self._before = defaultdict(set)
        for source, target in arcs:
            self._after[source].add(target)
            self._before[target].add(source)

    def settle(self, node: float) -> float:
        """Finalize and return the node's smallest feasible match.

        Reverses the cycle that minimizes the target of its only outgoing arc, then drops that arc.
        """
        (partner,) = self._after[node]
        if candidates := {
            neighbor for neighbor in self._before[node] if neighbor < partner
        }:
            parents = self._paths(node, goal=min(candidates))
            partner = min(candidates & parents.keys(), default=partner)
            if partner in candidates:
                self._reverse(partner, node)
                current = partner
                while current != node:
                    self._reverse(parents[current], current)
                    current = parents[current]
        self._after[node].clear()
        return partner

    def _paths(self, start: float, goal: float) -> dict[float, float]:
        parents, queue = {start: start}, [start]
        for node in queue:
            unvisited = [
                neighbor for neighbor in self._after[node] if neighbor not in parents
            ]
            parents |= dict.fromkeys(unvisited, node)
            queue += unvisited
            if goal in parents:
                break
        return parents

    def _reverse(self, source: float, target: float) -> None:
        self._after[source].remove(target)
        self._before[target].remove(source)
        self._after[target].add(source)
        self._before[source].add(target)
