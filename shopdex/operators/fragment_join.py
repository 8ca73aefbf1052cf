"""A substring join of texts and fragments, for when neither table fits in one process.

Fragments are partitioned into bounded-size shards, and each shard is compiled into an Aho-Corasick
automaton. A fragment is indexed by its anchor: its n-gram with the lowest document frequency. Each
text is routed only to the shards whose anchors it contains, so its fan-out stays low regardless of
the shard count. Texts routed to a hot shard are salted across several sub-partitions (lanes).
"""

import math

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize, materialize_measured

# An anchor uses the first of these lengths that does not exceed the fragment's length.
_ANCHOR_LENGTHS = (8, 4, 2, 1)
_MATCHES_SCHEMA = pa.schema([("text", pa.string()), ("fragment", pa.string())])


def find_contained_fragments(
    texts: DataFrame,
    fragments: DataFrame,
    shard_chars: int = 1 << 20,
    lane_texts: int = 200_000,
) -> DataFrame:
    """Return the distinct (``text``, ``fragment``) pairs where the text contains the fragment.

    Fragments are matched literally, including overlapping and nested ones. Null and empty values
    never match. Each automaton holds about ``shard_chars`` characters and scans about
    ``lane_texts`` texts; neither setting affects the result.
    """
    length_cases = [
        F.when(F.length("fragment") >= length, length) for length in _ANCHOR_LENGTHS
    ]
    fragments, metrics = materialize_measured(
        fragments.select("fragment", F.coalesce(*length_cases).alias("length"))
        .dropna()
        .distinct(),
        chars=F.sum(F.length("fragment")),
        lengths=F.collect_set("length"),
    )
    anchor_lengths = sorted(metrics["lengths"]) or [1]
    # Hash collisions are harmless: colliding texts are just routed to each other's shards as well.
    texts = materialize(
        texts.select(F.xxhash64("text").alias("id"), "text").dropna().distinct()
    )
    text_ngrams = F.concat(
        *[_distinct_ngrams("text", length) for length in anchor_lengths]
    )
    text_ngrams = texts.select("id", F.explode(text_ngrams).alias("anchor"))

    num_shards = math.ceil((metrics["chars"] or 1) / shard_chars)
    sharded = materialize(
        _assign_shards(
            _select_anchors(fragments, text_ngrams, anchor_lengths),
            num_shards,
            shard_chars,
        )
    )
    anchor_shards = sharded.select("anchor", "holders", "shard").distinct()
    lane_counts = anchor_shards.groupBy("shard").agg(
        F.ceil(F.sum("holders") / lane_texts).alias("lanes")
    )
    routes = F.collect_list(F.struct("shard", "lanes")).alias("stops")
    routes = (
        skew_aware_join(anchor_shards, lane_counts, ["shard"])
        .groupBy("anchor")
        .agg(routes)
    )

    # Size estimates ignore the fan-out of ``text_ngrams``. A left join prevents broadcasting it.
    text_routes = (
        skew_aware_join(text_ngrams, routes, ["anchor"])
        .select("id", F.inline(F.coalesce("stops", F.array())))
        .selectExpr("id", "shard", "pmod(id, lanes) AS lane")
        .distinct()
    )
    routed_texts = materialize(text_routes.join(texts, "id").drop("id"))
    replicated_fragments = skew_aware_join(sharded, lane_counts, ["shard"]).selectExpr(
        "shard", "explode(sequence(0, lanes - 1)) AS lane", "fragment"
    )
    cogrouped = replicated_fragments.groupBy("shard", "lane").cogroup(
        routed_texts.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(_scan, "text string, fragment string")


def _distinct_ngrams(text_col: str, length: int) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
    )


def _select_anchors(
    fragments: DataFrame, text_ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Select each fragment's rarest n-gram as ``anchor``, with its document frequency as ``holders``.

    Fragments with an n-gram that occurs in no text are dropped.
    """
    ngrams = F.coalesce(
        *[
            F.when(F.col("length") == n, _distinct_ngrams("fragment", n))
            for n in lengths
        ]
    )
    candidates = fragments.select("fragment", F.explode(ngrams).alias("anchor"))
    rarest = F.min(F.struct(F.zeroifnull("count").alias("holders"), "anchor"))
    with_counts = skew_aware_join(
        candidates, text_ngrams.groupBy("anchor").count().hint("merge"), ["anchor"]
    )
    anchors = (
        with_counts.groupBy("fragment")
        .agg(rarest.alias("rarest"))
        .select("fragment", "rarest.*")
    )
    return materialize(anchors.where("holders > 0"))


def _assign_shards(
    fragments: DataFrame, num_shards: int, shard_chars: int
) -> DataFrame:
    """Hash-partition fragments by anchor, salting anchors whose fragments exceed one shard."""
    num_parts = F.ceil(F.sum(F.length("fragment")) / shard_chars).alias("parts")
    shard_hash = F.xxhash64("anchor", F.pmod(F.xxhash64("fragment"), "parts"))
    with_parts = skew_aware_join(
        fragments, fragments.groupBy("anchor").agg(num_parts), ["anchor"]
    )
    return with_parts.withColumn("shard", F.pmod(shard_hash, F.lit(num_shards)))


def _scan(shard: pa.Table, visitors: pa.Table) -> pa.Table:
    automaton = ahocorasick.Automaton()
    for fragment in shard["fragment"].to_pylist():
        automaton.add_word(fragment, fragment)
    automaton.make_automaton()
    matches = [
        {"text": text, "fragment": fragment}
        for text in visitors["text"].to_pylist()
        for fragment in {fragment for _, fragment in automaton.iter(text)}
    ]
    return pa.Table.from_pylist(matches, _MATCHES_SCHEMA)
