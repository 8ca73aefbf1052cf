"""Similar shops, by their city and all the words of their name and site."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.crawl.audit import offers_domain
from shopdex.crawl.responses import with_site_page
from shopdex.crawl.sites import get_distinct_websites
from shopdex.functions import ColumnOrName, markup
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import skew_aware_join, top_n_per_key
from shopdex.operators.ordered import add_global_row_number
from shopdex.sources.workspace import materialize, materialize_measured

NUM_NEIGHBOURS = 5

# A shop's first partners come from this many of its traits. Neither number changes the result.
NUM_SAMPLES = 32
BLOCK_SIZE = 512

_QUERY_BLOCKS = 4
# The later stretches of a common trait are merged into this many, of at most so many blocks and
# about so many traits of holders each.
_WIDE_STRETCHES = 4
_WIDEST = 32
_TILE_TRAITS = 1 << 20
# A trait that more than this share of a tile's pairs have in common is a column of a matrix.
_DENSE_SHARE, _DENSE_TRAITS = 1 / 1024, 512
_PAIRS_PER_BATCH = 1 << 21
# A bound and a score that are equal but for rounding differ by less than this factor.
_TOLERANCE_FACTOR = 1 + 1e-14
_FLOAT32_TOLERANCE_FACTOR = 1 + 1e-5
_CANDIDATE_SCHEMA = "listing_id long, similar_id long, similarity double"


def _terms(text: ColumnOrName) -> Column:
    """The distinct words of two or more letters, leaving out the names of entities."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"&\w+;|(\p{L}{2,})"), 1)
    )


def terms_columns() -> dict[str, Column]:
    """The ``terms`` of a page's text. A domain broker's page says nothing about the shop."""
    return {"terms": F.when(~offers_domain(), _terms(markup.strip_markup("html")))}


def build_shop_profiles(
    shops: DataFrame, responses: DataFrame, shop_count: int
) -> DataFrame:
    """Each shop's ``profile``: all its traits, weighted by their squared inverse frequency.

    Responses need the ``terms_fact``.
    """
    pages = with_site_page(
        get_distinct_websites(shops), responses.select("page_key", "ok", "terms")
    )
    values = {
        "city": F.array(F.lower("city")),
        "name": _terms("name"),
        "site": F.array_except("terms", _terms(F.concat_ws(" ", "name", "city"))),
    }
    held = materialize(
        skew_aware_join(shops, pages.select("website", "page.terms"), ["website"])
        .withColumns(values)
        .unpivot("listing_id", list(values), "kind", "values")
        .withColumn("value", F.explode(F.array_remove(F.array_compact("values"), "")))
        .select("listing_id", F.concat_ws(":", "kind", "value").alias("trait"))
    )
    # Whole numbers, so that sums do not depend on the order in which they are taken.
    weight = F.ceil(1000 * F.log1p(shop_count / F.count("*")) ** 2).alias("weight")
    return (
        skew_aware_join(held, held.groupBy("trait").agg(weight), ["trait"])
        .groupBy("listing_id")
        .agg(F.sort_array(F.collect_list(F.struct("trait", "weight"))).alias("profile"))
    )


def find_nearest_shops(
    profiles: DataFrame, count: int = NUM_NEIGHBOURS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For each shop the others with the highest cosine of whole profiles; lower ids win ties.

    The search is exact. First, shops queue up under each trait of a weighted MinHash sample, and
    are compared within each stretch of ``block_size`` places. That gives each a score to beat.
    Then each meets all holders of its traits that could reach this score, tile by tile. The
    likeliest holders come first, which settles ties without visiting everyone who ties. Shops
    that are alike only in common words rule out few holders, so their pairs grow as a square.

    A trait must have the same weight in every profile.
    """
    size = F.size("profile").cast("long")
    profiles, seen = materialize_measured(
        profiles, size=F.try_divide(F.sum(size**2), F.sum(size))
    )
    widest = int(np.clip(_TILE_TRAITS / block_size / (seen["size"] or 1), 1, _WIDEST))
    queue = add_global_row_number(
        _sample_features(profiles), ["trait", "companion", "listing_id"], "place"
    )
    blocks = queue.select(
        "listing_id", F.ceil(F.col("place") / block_size).alias("block")
    )
    hashed = F.transform("profile.trait", lambda trait: F.xxhash64(trait)).alias(
        "traits"
    )
    vectors = profiles.select(
        "listing_id", hashed, F.col("profile.weight").alias("weights")
    )

    def within(block: pa.Table) -> pa.Table:
        return _nearest_in_tile(block, block, count, np.zeros(len(block)))

    def across(askers: pa.Table, holders: pa.Table) -> pa.Table:
        return _nearest_in_tile(askers, holders, count, askers["bar"].to_numpy())

    def ranked(offers: DataFrame) -> DataFrame:
        order = [F.desc("similarity"), "similar_id"]
        return top_n_per_key(offers.distinct(), ["listing_id"], order, count, "rank")

    queued = blocks.distinct().join(vectors, "listing_id").groupBy("block")
    best = ranked(queued.applyInArrow(within, _CANDIDATE_SCHEMA))
    holdings, stretches = _build_inverted_index(profiles, count, block_size)
    heads = holdings, stretches.where("is_head"), block_size
    wide_size = block_size * max(1, widest // _QUERY_BLOCKS)
    tails = (
        *_merge_index_segments(holdings, stretches.where("NOT is_head"), widest),
        wide_size,
    )
    for members, some, tile_size in (heads, tails):
        best = materialize(best)
        asked = _find_candidate_blocks(
            holdings, some, best.where(F.col("rank") == count)
        )
        askers, holders = (
            side.join(vectors, "listing_id").toDF(*side.columns, "traits", "weights")
            for side in _tiles(members, asked, tile_size)
        )
        tiles = askers.groupBy("block", "part").cogroup(
            holders.groupBy("block", "part")
        )
        best = ranked(
            tiles.applyInArrow(across, _CANDIDATE_SCHEMA).union(best.drop("rank"))
        )
    others = profiles.selectExpr(
        "listing_id AS similar_id", "profile.trait AS other_traits"
    )
    shared = F.array_join(F.array_intersect("profile.trait", "other_traits"), ", ")
    return skew_aware_join(
        best.join(profiles, "listing_id"), others, ["similar_id"]
    ).select(
        "listing_id", "rank", "similar_id", "similarity", shared.alias("shared_traits")
    )


def _build_inverted_index(
    profiles: DataFrame, count: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """All holders of each trait in blocks, shortest profile first, and a summary of each stretch.

    A stretch ``is_head`` if it has one of the holders to which this trait alone is the best match.
    """
    entries = profiles.select("listing_id", F.inline("profile"))
    shop = Window.partitionBy("listing_id")
    rest = F.sum("weight").over(shop.orderBy("weight", "trait"))
    total = F.sum("weight").over(shop)
    held = entries.select(
        "listing_id", "trait", rest.alias("rest"), total.alias("total")
    )
    queue = add_global_row_number(held, ["trait", "total", "listing_id"], "place")
    queue = materialize(queue.withColumn("block", F.ceil(F.col("place") / block_size)))
    stretches = queue.groupBy("trait", "block").agg(
        F.max(F.col("rest") / F.col("total")).alias("most_share"),
        F.min("total").alias("least_total"),
        F.min("listing_id").alias("low_id"),
        F.max("listing_id").alias("high_id"),
        F.min("place").alias("start"),
    )
    is_head = F.col("start") - F.min("start").over(Window.partitionBy("trait")) <= count
    return queue, materialize(stretches.withColumn("is_head", is_head))


def _merge_index_segments(
    queue: DataFrame, stretches: DataFrame, widest: int
) -> tuple[DataFrame, DataFrame]:
    """The holders and summaries of these stretches, with up to ``widest`` of a trait made one.

    An asker's profile is shuffled once for each block that it asks, however many holders are in it.
    """
    trait = Window.partitionBy("trait")
    block = F.col("block")
    width = F.least(F.ceil(F.count("*").over(trait) / _WIDE_STRETCHES), F.lit(widest))
    merged = stretches.withColumn(
        "wide", block - (block - F.min(block).over(trait)) % width
    )
    merged = materialize(merged)
    wide = F.col("wide").alias("block")
    members = skew_aware_join(
        queue, merged.select("trait", "block", "wide"), ["block", "trait"], "inner"
    )
    summaries = merged.groupBy("trait", wide).agg(
        *[F.max(name).alias(name) for name in ("most_share", "high_id")],
        *[F.min(name).alias(name) for name in ("least_total", "low_id")],
    )
    return members.select("listing_id", wide), summaries


def _find_candidate_blocks(
    queue: DataFrame, stretches: DataFrame, last: DataFrame
) -> DataFrame:
    """Each ``listing_id`` with every ``block`` that could displace the ``last`` of its best so far.

    With traits ordered rarest first, a pair shares at most the ``rest`` of either shop's weight
    from their first common trait on. So their cosine is at most the root of the product of these
    two shares of weight. A stretch that can only tie must have a lower id to matter. The score to
    reach is passed on as ``bar``.
    """

    def bound(other_share: Column) -> Column:
        return F.sqrt(F.col("rest") / F.col("total") * other_share)

    bars = last.selectExpr("listing_id", "similarity AS bar", "similar_id")
    bar = F.col("bar")
    barred = queue.drop("block").join(bars, "listing_id", "left").fillna({"bar": 0})
    most = bound(F.least("most_share", F.col("rest") / F.col("least_total")))
    wins_tie = (most * _TOLERANCE_FACTOR >= bar) & (
        F.col("low_id") < F.col("similar_id")
    )
    return materialize(
        skew_aware_join(
            barred.where(bound(F.lit(1)) * _TOLERANCE_FACTOR >= bar),
            stretches,
            ["trait"],
            "inner",
        )
        .where("low_id != listing_id OR high_id != listing_id")
        .where((most > bar * _TOLERANCE_FACTOR) | wins_tie)
        .select("listing_id", "bar", "block")
        .distinct()
    )


def _tiles(
    queue: DataFrame, asked: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """The askers and the holders of each tile, as ``listing_id``, ``block`` and ``part``."""
    parts = F.ceil(F.count("*") / (_QUERY_BLOCKS * block_size)).alias("parts")
    splits = asked.groupBy("block").agg(parts)
    members = queue.select("listing_id", "block").distinct()
    one_part = F.pmod(F.xxhash64("listing_id"), "parts").alias("part")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    return (
        skew_aware_join(asked, splits, ["block"], "inner").select(
            "listing_id", "bar", "block", one_part
        ),
        skew_aware_join(members, splits, ["block"], "inner").select(
            "listing_id", "block", every_part
        ),
    )


def _sample_features(profiles: DataFrame) -> DataFrame:
    """The drawn traits of each shop. The ``companion`` orders the many holders of a common one.

    Short profiles come first there, as one shared trait makes them most alike.
    """

    def finish(entry: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(entry["trait"]), 11) + 1) / 2**53
        return F.struct(
            -F.log(uniform) / entry["weight"], entry["trait"].alias("trait")
        )

    drawn = F.slice(
        F.sort_array(F.transform("profile", finish))["trait"], 1, NUM_SAMPLES
    )
    other = F.get("drawn", (F.col("place") == 0).cast("int"))
    companion = F.struct(
        F.floor(F.log(8.0, F.size("profile"))).alias("size"), other.alias("other")
    )
    return (
        with_columns_evaluated_once(profiles, drawn=drawn)
        .select("*", F.posexplode("drawn").alias("place", "trait"))
        .select("listing_id", "trait", companion.alias("companion"))
    )


class _Entries(NamedTuple):
    """The ascending row, the trait and the weight of everything that some shops hold."""

    rows: np.ndarray
    traits: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, shops: pa.Table) -> "_Entries":
        rows = np.arange(len(shops)).repeat(
            pc.list_value_length(shops["traits"]).to_numpy()
        )
        return cls(
            rows, *(pc.list_flatten(shops[n]).to_numpy() for n in ("traits", "weights"))
        )

    def where(self, kept: np.ndarray | slice) -> "_Entries":
        return _Entries(*(column[kept] for column in self))


def _nearest_in_tile(
    askers: pa.Table, holders: pa.Table, count: int, bars: np.ndarray
) -> pa.Table:
    """Each asker's best holders, as far as they reach its bar."""
    holders = holders.sort_by("listing_id")
    ids = askers["listing_id"].to_numpy()
    other_ids = holders["listing_id"].to_numpy()
    own = _Entries.of(askers)
    other = _Entries.of(holders)
    totals, other_totals = (
        np.bincount(side.rows, side.weights) for side in (own, other)
    )
    # Single precision is twice as fast, and adds whole numbers up to this size without error.
    is_small = own.weights.dtype.kind == "i" and totals.max() <= 1 << 24
    kind = np.float32 if is_small else np.float64
    needed = (bars * np.sqrt(totals) / _FLOAT32_TOLERANCE_FACTOR).astype(kind)
    scales = (other_totals**-0.5).astype(kind)
    selves = other_ids.searchsorted(ids).clip(max=len(other_ids) - 1)

    found = [(ids[:0], other_ids[:0], np.empty(0))]
    for rows, shared in _iter_shared_weights(own, other, kind):
        shared[rows - rows[0], selves[rows]] *= other_ids[selves[rows]] != ids[rows]
        promising = shared * scales > needed[rows, None]
        some, others = (np.flatnonzero(promising.any(axis=axis)) for axis in (1, 0))
        rows, each = rows[some], np.arange(len(some))
        lengths = np.sqrt(np.outer(totals[rows], other_totals[others]))
        cosines = shared.take(others, axis=1)[some] / lengths
        for _ in range(min(count, len(others))):
            best = cosines.argmax(axis=1)
            scores, cosines[each, best] = cosines[each, best], 0
            kept = (scores > 0) & (scores >= bars[rows])
            found.append((ids[rows[kept]], other_ids[others[best[kept]]], scores[kept]))
    columns = [np.concatenate(parts) for parts in zip(*found)]
    return pa.table(columns, names=["listing_id", "similar_id", "similarity"])


def _iter_shared_weights(
    own: _Entries, other: _Entries, kind: type
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A few askers' rows at a time, with the weight that each of them shares with every holder.

    The commonest traits are multiplied as matrices. The others are added for just their pairs.
    """
    askers = own.rows[-1] + 1
    holders = other.rows[-1] + 1
    numbered = pa.array(np.append(own.traits, other.traits)).dictionary_encode()
    numbers = np.split(numbered.indices.to_numpy(), [len(own.traits)])
    own = own._replace(traits=numbers[0])
    other = other._replace(traits=numbers[1])
    asking, holding = (
        np.bincount(side, minlength=len(numbered.dictionary)) for side in numbers
    )
    pairs = asking * holding
    dense = np.flatnonzero(pairs > _DENSE_SHARE * askers * holders)
    dense = dense[np.argsort(-pairs[dense])[:_DENSE_TRAITS]]
    columns = np.full(len(pairs), -1)
    columns[dense] = np.arange(len(dense))

    common = other.where(columns[other.traits] >= 0)
    held = np.zeros((len(dense), holders), kind)
    held[columns[common.traits], common.rows] = 1
    holding[(columns >= 0) | (asking == 0)] = 0
    rare = other.where(holding[other.traits] > 0)
    by_trait = rare.rows[np.argsort(rare.traits)]
    ends = holding.cumsum()

    at_once = max(1, _PAIRS_PER_BATCH // max(holders, len(dense)))
    for first in range(0, askers, at_once):
        rows = np.arange(first, min(first + at_once, askers))
        strip = own.where(slice(*own.rows.searchsorted([first, first + at_once])))
        common = strip.where(columns[strip.traits] >= 0)
        weights = np.zeros((len(rows), len(dense)), kind)
        weights[common.rows - first, columns[common.traits]] = common.weights
        shared = weights @ held
        portions = holding[strip.traits].cumsum() // _PAIRS_PER_BATCH
        for portion in range(portions[-1] + 1):
            rare = strip.where(portions == portion)
            fans = holding[rare.traits]
            places = np.arange(fans.sum()) + (ends[rare.traits] - fans.cumsum()).repeat(
                fans
            )
            cells = ((rare.rows - first) * holders).repeat(fans) + by_trait[places]
            np.add.at(shared.ravel(), cells, rare.weights.astype(kind).repeat(fans))
        yield rows, shared
