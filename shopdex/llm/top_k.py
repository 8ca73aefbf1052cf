"""Exact top-k search by inner product, with cover trees whose top level spans the cluster.

That level is a net of pivots, and every row lies in the ball of its nearest one. A query first
searches its most promising ball. The k-th score that it finds there rules out, by their covering
radii, the balls that cannot hold a better row, and it is shuffled to the others only.

In a ball, each block of visiting queries meets each block of rows in a task of its own, which
indexes both in cover trees, walks them together and passes on ``k`` rows per query.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shopdex.llm.cover_tree import CoverTree, DualTreeSearch
from shopdex.llm.frames import arrow_schema, bounded_sample, to_list_array
from shopdex.llm.text import lengths_to_bounds
from shopdex.operators.keyed import top_n_per_key
from shopdex.sources.workspace import materialize, materialize_counted

_LEAF_SIZE = 128
# Below these squared lengths, no inner product overflows the type.
_MAX_SQUARED_LENGTH = {"long": 2.0**63 * (1 - 1e-9), "double": 1e300}

# The net is chosen from a sample of at most ``_MAX_PIVOTS * _SAMPLE_PER_PIVOT`` rows.
_ROWS_PER_PIVOT = 1024
_MAX_PIVOTS = 2048
_SAMPLE_PER_PIVOT = 16
_ROW_BATCH_SIZE = 1024
# Widens a bound, so that rounding never prunes an answer or a tie.
_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_size: int = 8192
) -> DataFrame:
    """Each query's ``k`` best rows of the data: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact longs
    if both hold integers, else doubles. Ranks count from 1, ties go to the smaller id, and a query
    never finds its own id. A query with fewer candidates than ``k`` gets them all.

    A row takes no part if its id or vector is null, a component is null or not finite, or its
    scores could overflow. A shorter vector counts as padded with zeros. Of rows with one id, the
    one with the least vector counts. If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    kinds = [
        side.select("embedding").schema[0].dataType.elementType
        for side in (queries, data)
    ]
    kind = (
        "long" if all(isinstance(found, IntegralType) for found in kinds) else "double"
    )
    balls = BallPartitions(_clean_embeddings(data, kind))

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_key(
            found, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    first_visits = materialize(
        _clean_embeddings(queries, kind).withColumn("ball", balls.most_promising())
    )
    first = materialize(best(_search(first_visits, balls, k, block_size, kind)))
    bars = first.where(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "double(score) AS bar"
    )
    others = F.explode(F.array_remove(balls.in_reach(), F.col("ball")))
    visits = (
        first_visits.join(bars, "vec_id", "left").withColumn("ball", others).drop("bar")
    )
    found = _search(visits, balls, k, block_size, kind).union(first.drop("rank"))
    return best(found).select("query_id", "rank", "vec_id", "score")


class BallPartitions:
    """Stored ``rows`` with their ``ball``, and each ball's number of rows in ``sizes``."""

    def __init__(self, data: DataFrame):
        data, count = materialize_counted(data)
        wanted = min(_MAX_PIVOTS, math.ceil(count / _ROWS_PER_PIVOT))
        sample = bounded_sample(data, _SAMPLE_PER_PIVOT * wanted, "vec_id").toArrow()[
            "embedding"
        ]
        pivots = (
            _farthest_point_sample(
                _to_padded_matrix([sample]).astype(np.float64), wanted
            )
            if count
            else np.zeros((1, 1))
        )
        self._pivots = data.sparkSession.sparkContext.broadcast(pivots)

        nearest = self._beside_pivots(_nearest, "struct<ball: long, distance: double>")
        placed = data.withColumn("nearest", nearest).select(*data.columns, "nearest.*")
        self.rows = materialize(placed)
        extents = F.count("*").alias("size"), F.max("distance").alias("radius")
        self.sizes = materialize(self.rows.groupBy("ball").agg(*extents))
        self._radii = np.zeros(len(pivots))
        for ball, _, radius in self.sizes.collect():
            self._radii[ball] = radius

    def most_promising(self) -> Column:
        return self._beside_pivots(
            lambda own, pivots: pa.array((own @ pivots.T).argmax(1)), "long"
        )

    def in_reach(self) -> Column:
        """The balls in which an ``embedding`` may score its ``bar``; all if that is null."""
        radii = self._radii

        def reachable(
            vectors: np.ndarray, pivots: np.ndarray, bars: pa.Array
        ) -> pa.Array:
            widths = radii + _TOLERANCE * (radii + np.linalg.norm(pivots, axis=1))
            bounds = vectors @ pivots.T + np.outer(
                np.linalg.norm(vectors, axis=1), widths
            )
            is_near = bounds >= bars.fill_null(-np.inf).to_numpy()[:, None]
            return to_list_array(
                np.nonzero(is_near)[1], lengths_to_bounds(is_near.sum(axis=1))
            )

        return self._beside_pivots(reachable, "array<long>", "bar")

    def _beside_pivots(
        self, function: Callable[..., pa.Array], result: str, *more: str
    ) -> Column:
        """A column from a function of embeddings and pivots, padded alike, and ``more`` columns."""
        shared = self._pivots

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for first in range(0, len(batch), _ROW_BATCH_SIZE):
                    embeddings, *rest = batch.slice(first, _ROW_BATCH_SIZE).flatten()
                    vectors = _to_padded_matrix(
                        [embeddings], shared.value.shape[1]
                    ).astype(np.float64)
                    padding = (0, 0), (0, vectors.shape[1] - shared.value.shape[1])
                    yield function(vectors, np.pad(shared.value, padding), *rest)

        return F.arrow_udf(apply, result)(F.struct("embedding", *more))


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` for each component; null where that is no 64-bit integer."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def _clean_embeddings(rows: DataFrame, kind: str) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    squared_length = F.aggregate(components, F.lit(0.0), lambda total, x: total + x * x)
    usable = rows.where(
        F.isnotnull("vec_id") & (squared_length < _MAX_SQUARED_LENGTH[kind])
    )
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.col("embedding").cast(f"array<{kind}>")).alias("embedding")
    )


def _farthest_point_sample(sample: np.ndarray, size: int) -> np.ndarray:
    """Up to ``size`` points, each the farthest from those before it."""
    squares = np.einsum("ij,ij->i", sample, sample)
    chosen = set()
    distances = np.full(len(sample), np.inf)
    for _ in range(size):
        chosen.add(point := distances.argmax())
        distances = np.minimum(
            distances, squares + squares[point] - 2 * (sample @ sample[point])
        )
    return sample[sorted(chosen)]


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> pa.Array:
    balls = (2 * vectors @ pivots.T - np.einsum("ij,ij->i", pivots, pivots)).argmax(
        axis=1
    )
    distances = np.linalg.norm(vectors - pivots[balls], axis=1)
    return pa.StructArray.from_arrays([balls, distances], ["ball", "distance"])


def _search(
    visits: DataFrame, balls: BallPartitions, k: int, block_size: int, kind: str
) -> DataFrame:
    """Each query's best rows in every block of the balls that it visits."""
    blocks = materialize(
        visits.groupBy("ball")
        .count()
        .join(balls.sizes, "ball")
        .select(
            "ball",
            F.ceil(F.col("count") / block_size).alias("query_blocks"),
            F.ceil(F.col("size") / block_size).alias("data_blocks"),
        )
    )
    columns = f"query_id long, vec_id long, score {kind}"
    schema = arrow_schema(columns)

    def search(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(data_block):
            return schema.empty_table()
        return pa.table(
            _search_block(query_block, data_block.sort_by("vec_id"), k), schema=schema
        )

    tile = "ball", "query_block", "data_block"
    queries = _replicate_to_blocks(visits, blocks, "query_block", "data_block").groupBy(
        *tile
    )
    data = _replicate_to_blocks(
        balls.rows, blocks, "data_block", "query_block"
    ).groupBy(*tile)
    return queries.cogroup(data).applyInArrow(search, columns)


def _replicate_to_blocks(
    rows: DataFrame, blocks: DataFrame, own: str, other: str
) -> DataFrame:
    """Each row in one block of its own side, once for each block of the other in its ball."""
    # There are at most ``_MAX_PIVOTS`` balls.
    return rows.join(F.broadcast(blocks), "ball").selectExpr(
        "ball AS ball",
        f"pmod(xxhash64(vec_id), {own}s) AS {own}",
        f"explode(sequence(0, {other}s - 1)) AS {other}",
        "vec_id",
        "embedding",
    )


def _search_block(queries: pa.Table, data: pa.Table, k: int) -> list[np.ndarray]:
    """Query id, data id and score of the best matches within one block, sorted by id."""
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    vectors = _to_padded_matrix([queries["embedding"], data["embedding"]])
    kind = vectors.dtype
    floats = vectors.astype(np.float64)
    # Doubles multiply much faster, and hold integer sums exactly up to this size.
    if np.einsum("ij,ij->i", floats, floats).max() < 2.0**52:
        vectors = floats
    places = data_ids.searchsorted(query_ids).clip(max=len(data_ids) - 1)
    own = np.where(data_ids[places] == query_ids, places, -1)
    trees = (
        CoverTree(side, _LEAF_SIZE) for side in np.split(vectors, [len(query_ids)])
    )
    search = DualTreeSearch(*trees, k, own)
    is_found = search.found >= 0
    return [
        query_ids.repeat(is_found.sum(axis=1)),
        data_ids[search.found[is_found]],
        search.scores[is_found].astype(kind),
    ]


def _to_padded_matrix(
    columns: list[pa.Array | pa.ChunkedArray], least_width: int = 0
) -> np.ndarray:
    lengths = np.concatenate(
        [pc.list_value_length(column).to_numpy() for column in columns]
    )
    values = np.concatenate([pc.list_flatten(column).to_numpy() for column in columns])
    matrix = np.zeros((len(lengths), lengths.max(initial=least_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
