"""Helpers for ordered array columns. Each expression runs in time linear in the array's length.

Some functions require ``items`` to be a column name because it is referenced inside a lambda, where
an expression would be re-evaluated for every element.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName

Test = Callable[[Column], Column]


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an array literal via JSON, which takes one JVM call; ``lit`` takes one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def find_first(items: ColumnOrName, test: Test) -> Column:
    """Return the first element matching the predicate, or null if there is none."""
    return F.get(F.filter(items, test), 0)


def take_last(items: ColumnOrName, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(items, F.greatest(F.size(items) - count + 1, F.lit(1)), count)


def places(items: str, test: Test) -> Column:
    """Return the zero-based indices of the elements matching the predicate."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(test(item), index))
    )


def cut_after(items: str, ends_piece: Test) -> Column:
    """Split the array into non-empty segments after each element matching ``ends_piece``."""

    def build_segment(prev_end: Column, end: Column) -> Column:
        segment = F.transform(
            F.sequence(prev_end + 1, end), lambda index: F.get(items, index)
        )
        return F.when(end > prev_end, segment)

    return F.array_compact(_map_segments(items, ends_piece, build_segment))


def nearest_earlier(items: str, test: Test) -> Column:
    """For each element, return the index of the nearest preceding match, or -1 if there is none."""
    return F.flatten(
        _map_segments(
            items, test, lambda prev_end, end: F.array_repeat(prev_end, end - prev_end)
        )
    )


def _map_segments(
    items: str, ends_piece: Test, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with each segment's exclusive start index and inclusive end index."""
    end_indices = places(items, ends_piece)
    return F.zip_with(
        F.array_prepend(end_indices, -1),
        F.array_append(end_indices, F.size(items) - 1),
        func,
    )
