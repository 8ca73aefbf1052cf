"""Detect and collapse periodic repetitions in text.

A run is a maximal sequence of words that repeats with some smallest period. Runs are found with a
dictionary of basic factors (Karp, Miller and Rosenberg, 1972), which assigns ids to the factors
(n-grams) of 1, 2, 4, ... words so that two factors share an id if and only if they are equal.

Take the smallest of these lengths that is at least a run's period. Within the run, every factor of
that length next occurs exactly one period later. With four or more periods, a factor and its next
two occurrences thus form an arithmetic progression within twice its length, whose step is the
period.

Factors that occur only once in their text are pruned, so ordinary prose finishes after a few
lengths. Texts are processed within their partition, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.llm.frames import to_list_array, apply_text_udf, unpack_row
from shopdex.llm.text import Spans, TextBatch, lengths_to_bounds

_RUN_FIELDS = ("start", "length", "period", "char_start", "char_end")
_RUN_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in _RUN_FIELDS)}>"
_RESULT_SCHEMA = f"struct<runs: array<{_RUN_SCHEMA}>, n_words: long, n_dropped: long, collapsed: string>"

# A run with fewer periods is not guaranteed to contain three occurrences of a factor.
_MIN_ALLOWED_REPEATS = 4


@dataclass(frozen=True)
class RunFinder:
    """Finds runs with at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < _MIN_ALLOWED_REPEATS:
            raise ValueError(f"min_repeats must be at least {_MIN_ALLOWED_REPEATS}")

    def runs(self, symbols: np.ndarray) -> np.ndarray:
        """Return the starts, lengths and periods of runs in an integer array, by start then period."""
        candidates = [np.empty((3, 0), np.int64)]
        for size, positions, successors in _basic_factors(symbols):
            candidates.append(
                _extend_runs(*_find_progressions(size, positions, successors), size)
            )
        starts, lengths, periods = runs = np.hstack(candidates)
        is_valid = lengths >= np.maximum(self.min_words, self.min_repeats * periods)
        return runs[:, is_valid][:, np.lexsort((periods[is_valid], starts[is_valid]))]

    def assess(self, texts: TextBatch) -> pa.StructArray:
        """Return one result struct per text. ``collapsed`` is null if no words are dropped."""
        words = texts.spaced_words()
        # Give each text its own symbol range so that factors never match across texts.
        word_ids = words.numbered(texts.points).indices.to_numpy()
        starts, lengths, periods = self.runs(words.owners * len(words) + word_ids)
        ends = starts + lengths
        text_ids = words.owners[starts]
        char_offsets = (
            np.array([words.starts[starts], words.ends[ends - 1]])
            - texts.bounds[text_ids]
        )
        fields = [starts - words.bounds[text_ids], lengths, periods, *char_offsets]
        runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)

        dropped = _merged(starts + periods, ends, words.bounds)
        result = {
            "runs": to_list_array(runs, starts.searchsorted(words.bounds)),
            "n_words": np.diff(words.bounds),
            "n_dropped": np.diff(
                lengths_to_bounds(dropped.ends - dropped.starts)[dropped.bounds]
            ),
            "collapsed": pa.array(_remove_words(texts, words, dropped), pa.string()),
        }
        return pa.StructArray.from_arrays(list(result.values()), list(result))


def find_periodic_runs(text: ColumnOrName, finder: RunFinder = RunFinder()) -> Column:
    """Return an array column of the text's runs, as described in ``collapse_runs``."""
    return apply_text_udf(finder.assess, _RESULT_SCHEMA, text)["runs"]


def collapse_runs(docs: DataFrame, finder: RunFinder = RunFinder()) -> DataFrame:
    """Collapse every run in ``text`` to its first period and add columns describing the runs.

    Words are split on ASCII whitespace and compared exactly. ``runs`` lists each run's ``start``,
    ``length`` and ``period`` in words, and its code point range from ``char_start`` to ``char_end``
    (exclusive), sorted by start then period. Runs may overlap or nest; a word is dropped, along
    with the preceding whitespace, if it falls after the first period of any run. ``n_words`` is
    the original word count and ``n_dropped`` is the number of words removed.

    Null or empty texts have no runs and are left unchanged. Long texts are never truncated. Rows
    are processed independently, so duplicates are preserved and empty input gives empty output.
    Other columns are kept, unless an added column has the same name.
    """
    result_col = apply_text_udf(finder.assess, _RESULT_SCHEMA, "text").alias("found")
    return unpack_row(
        docs.select(F.struct("*").alias("row"), result_col),
        text=F.coalesce("found.collapsed", "row.text"),
        **{name: F.col("found")[name] for name in ("runs", "n_words", "n_dropped")},
    )


def _basic_factors(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each power-of-two size, yield the sorted positions of the factors that may recur.

    A factor's successor is the index of its next occurrence in these positions, or its own index
    if there is none.
    """
    size = 1
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions) and (_MIN_ALLOWED_REPEATS * size) // 2 < len(symbols):
        order = np.argsort(keys, kind="stable")
        is_repeat = np.diff(keys[order]) == 0
        successors = np.arange(len(positions))
        successors[order[:-1][is_repeat]] = order[1:][is_repeat]
        yield size, positions, successors

        # Factor ids start at 1; 0 marks a factor that occurs only once.
        is_first = np.append(True, ~is_repeat)
        is_last = np.append(~is_repeat, True)
        factor_ids = np.zeros(len(symbols) + size, np.int64)
        factor_ids[positions[order]] = is_first.cumsum() * ~(is_first & is_last)
        left_ids = factor_ids[positions]
        right_ids = factor_ids[positions + size]
        may_recur = (left_ids > 0) & (right_ids > 0)
        keys = (left_ids * (len(positions) + 1) + right_ids)[may_recur]
        size, positions = 2 * size, positions[may_recur]


def _find_progressions(
    size: int, positions: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions from which a factor recurs twice at equal steps, and those steps.

    Steps of at most half the size are skipped, since a shorter factor has already found them.
    """
    steps = positions[successors] - positions
    is_candidate = (steps > size // 2) & (steps <= size) & (steps[successors] == steps)
    return positions[is_candidate], steps[is_candidate]


def _extend_runs(positions: np.ndarray, periods: np.ndarray, size: int) -> np.ndarray:
    """Merge adjacent candidates with the same period so that each run is returned once."""
    is_first = (np.diff(positions, prepend=-2) > 1) | (np.diff(periods, prepend=0) != 0)
    first_pos = positions[is_first]
    last_pos = positions[np.roll(is_first, -1)]
    periods = periods[is_first]
    return np.array([first_pos, last_pos - first_pos + 2 * periods + size, periods])


def _merged(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Spans:
    """Return the union of the word ranges, grouped by text according to ``bounds``."""
    start_counts, end_counts = (
        np.bincount(edges, minlength=bounds[-1] + 1) for edges in (starts, ends)
    )
    edges = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    return Spans(edges[::2], edges[1::2], edges[::2].searchsorted(bounds))


def _remove_words(
    texts: TextBatch, words: Spans, dropped: Spans
) -> Iterator[str | None]:
    drop_starts, drop_ends = (
        words.ends[edges - 1].tolist() for edges in (dropped.starts, dropped.ends)
    )
    for (first, last), (start, end) in zip(
        pairwise(dropped.bounds), pairwise(texts.bounds)
    ):
        kept_ranges = zip(
            [start, *drop_ends[first:last]], [*drop_starts[first:last], end - 1]
        )
        yield (
            "".join(texts.joined[a:b] for a, b in kept_ranges) if last > first else None
        )
