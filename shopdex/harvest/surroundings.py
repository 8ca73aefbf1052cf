"""Extract address lines and their surrounding context from frames of any length."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions import arrays
from shopdex.harvest.frames import CHUNK_KEY, ELEMENT_KEY, FRAME_KEY, build_frame_chunks
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.sources.workspace import materialize_measured

# Single-chunk frames with at most this many links are matched by a linear scan instead of a join.
MAX_INLINE_LINKS = 256


@dataclass(frozen=True)
class ExtractionConfig:
    """Page parsing rules for a harvest. Expressions refer to the columns of ``clean_elements``."""

    is_address: Column
    is_name: Column
    is_link: Column
    link_text: Column
    before: int
    after: int
    name_may_be_far: bool


class ExtractionResult(NamedTuple):
    """Output of one pass over the frames: one row per address, and the ``link_count`` per chunk."""

    addresses: DataFrame
    link_counts: DataFrame


def parse_chunks(elements: DataFrame, config: ExtractionConfig) -> DataFrame:
    """Return each chunk's ordered ``addresses`` and ``links``, with an ``is_whole_frame`` flag.

    An address has ``pos``, ``line``, the nearest preceding ``name``, and ``text``: the lowercased
    context from ``before`` lines above it to ``after`` lines below it. A link has ``pos``,
    ``href`` and ``text``.
    """
    link = F.when(
        config.is_link, F.struct("pos", "href", config.link_text.alias("text"))
    )
    # Drop null keys up front: the join below reuses one shuffle for both sides only if it adds
    # no null checks to either.
    keyed_elements = elements.where(
        " AND ".join(f"{column} IS NOT NULL" for column in ELEMENT_KEY)
    )
    chunks = build_frame_chunks(
        keyed_elements, is_address=config.is_address, is_name=config.is_name, link=link
    )
    chunks = with_columns_evaluated_once(
        chunks, lines=F.filter("elements", lambda e: e["line"].isNotNull())
    )

    padded = with_columns_evaluated_once(
        chunks.join(_get_adjacent_chunk_lines(chunks, config), list(CHUNK_KEY), "left"),
        lines=F.flatten(F.array_compact(F.array("earlier", "lines", "later"))),
    )
    indexed = with_columns_evaluated_once(
        padded, name_at=arrays.nearest_earlier("lines", lambda e: e["is_name"])
    )
    chunk_bounds = [
        F.try_element_at("elements", F.lit(index))["pos"] for index in (1, -1)
    ]
    address_indices = arrays.places(
        "lines", lambda e: e["is_address"] & e["pos"].between(*chunk_bounds)
    )
    return indexed.select(
        *FRAME_KEY,
        F.isnull("earlier").alias("is_whole_frame"),
        F.transform(address_indices, lambda index: _address_at(index, config)).alias(
            "addresses"
        ),
        F.array_compact("elements.link").alias("links"),
    )


def _get_adjacent_chunk_lines(chunks: DataFrame, config: ExtractionConfig) -> DataFrame:
    """Return the ``earlier`` and ``later`` context lines for each chunk of a multi-chunk frame."""
    boundaries = chunks.select(
        *CHUNK_KEY,
        F.slice("lines", 1, config.after).alias("head"),
        arrays.take_last("lines", config.before).alias("tail"),
        F.try_element_at(F.filter("lines", lambda e: e["is_name"]), F.lit(-1)).alias(
            "last_name"
        ),
        (F.size("lines") > 0).alias("has_lines"),
    )
    with_chunk_count = boundaries.withColumn(
        "chunks", F.count("*").over(Window.partitionBy(*FRAME_KEY))
    )

    # Partitioning by has_lines skips empty chunks, so the nearest n lines are within n chunks.
    window = Window.partitionBy(*FRAME_KEY, "has_lines").orderBy("chunk")
    tails = F.collect_list("tail").over(window.rowsBetween(-max(config.before, 1), -1))
    heads = F.collect_list("head").over(window.rowsBetween(1, max(config.after, 1)))
    previous_name = F.last("last_name", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = F.sort_array(
        F.array_union(F.array_compact(F.array(previous_name)), F.flatten(tails))
    )
    return with_chunk_count.where("chunks > 1").select(
        *CHUNK_KEY, earlier.alias("earlier"), F.flatten(heads).alias("later")
    )


def _address_at(index: Column, config: ExtractionConfig) -> Column:
    def line_at(line_index: Column) -> Column:
        return F.get("lines", line_index)["line"]

    name_index = F.get("name_at", index)
    if not config.name_may_be_far:
        name_index = F.when(name_index >= index - config.before, name_index)
    context_lines = [
        line_at(index + offset) for offset in range(-config.before, config.after + 1)
    ]
    return F.struct(
        F.get("lines", index)["pos"].alias("pos"),
        line_at(index).alias("line"),
        line_at(name_index).alias("name"),
        F.lower(F.concat_ws(" ", *context_lines)).alias("text"),
    )


def match_address_websites(
    chunks: DataFrame,
    match_inline: Callable[[str], Column],
    match_by_join: Callable[[DataFrame, DataFrame], DataFrame],
) -> ExtractionResult:
    """Return the addresses from ``parse_chunks``, each with its ``line``, ``name`` and ``website``.

    For short frames, ``match_inline`` takes the name of an array column of all the frame's links
    and selects the website. That would be quadratic for long frames, so ``match_by_join`` takes
    their addresses and links as DataFrames and returns the ``website`` for each matched ``pos``.
    """
    is_short = F.col("is_whole_frame") & (F.size("links") <= MAX_INLINE_LINKS)
    routed_chunks = with_columns_evaluated_once(
        chunks,
        few_links=F.when(is_short, F.col("links")),
        address=F.col("addresses"),
        link=F.when(is_short, F.array()).otherwise(F.col("links")),
        link_count=F.array(F.size("links")),
    )
    # Zip addresses, link counts and the links of long frames to materialize them in one pass.
    zipped = F.arrays_zip("address", "link", "link_count")
    exploded = routed_chunks.select(*FRAME_KEY, "few_links", F.inline(zipped))
    materialized, metrics = materialize_measured(
        exploded.select("*", "address.*")
        .withColumn("website", match_inline("few_links"))
        .withColumn("text", F.when(F.isnull("few_links"), F.col("text")))
        .drop("few_links", "address"),
        links=F.count("link"),
    )
    addresses = materialized.where("pos IS NOT NULL").drop("link", "link_count")
    link_counts = materialized.select(*FRAME_KEY, "link_count").dropna()
    if not metrics["links"]:
        return ExtractionResult(addresses.drop("text"), link_counts)

    pending = addresses.where("text IS NOT NULL").drop("website")
    links = materialized.select(*FRAME_KEY, "link.*").where("pos IS NOT NULL")
    joined = pending.join(match_by_join(pending, links), list(ELEMENT_KEY), "left")
    return ExtractionResult(
        addresses.where("text IS NULL").unionByName(joined).drop("text"), link_counts
    )
