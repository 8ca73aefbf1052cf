"""Tests for matching hosts against rule tables, checked against a brute-force reference."""

import random

import pyarrow as pa

from shopdex.operators.fragment_join import find_contained_fragments
from shopdex.search.screening import exclude_matching_hosts
from tests.support import assert_same_rows, collect_tuples


def column(spark, name, values):
    return spark.createDataFrame(
        pa.table({name: pa.array(values, pa.string())})
    ).coalesce(4)


def assert_matches_brute_force(spark, texts, fragments, **size_options):
    matches_df = find_contained_fragments(
        column(spark, "text", texts),
        column(spark, "fragment", fragments),
        **size_options,
    )
    texts, fragments = (set(filter(None, values)) for values in (texts, fragments))
    expected = [
        (text, fragment) for text in texts for fragment in fragments if fragment in text
    ]
    assert_same_rows(collect_tuples(matches_df), expected)
    return len(expected)


def test_matches_100k_fragments_across_many_shards(spark):
    rng = random.Random(1)
    names = [
        "".join(rng.choices("abcdefgh", k=rng.randint(3, 12))) for _ in range(160_000)
    ]
    fragments = [f"{name}.example" for name in names] + [".example", "www."]
    hosts = [f"www.{name}.example" for name in names[:300]] + ["fern.test"]
    assert len(set(fragments)) > 100_000
    assert (
        assert_matches_brute_force(
            spark, hosts, fragments, shard_chars=50_000, lane_texts=100
        )
        > 900
    )


def test_matches_nested_overlapping_and_edge_case_fragments_with_skewed_anchors(spark):
    rng = random.Random(2)
    edge_cases = [None, "", "😀", "a😀b", "é", ".*", "\0", "a\nb", "b" * 5000]
    texts, fragments = (
        ["".join(rng.choices("ab", k=rng.randint(1, max_length))) for _ in range(400)]
        + edge_cases
        for max_length in (30, 12)
    )
    assert_matches_brute_force(
        spark, [*texts, "xa😀b\0.*"], fragments, shard_chars=40, lane_texts=100
    )


def test_excludes_hosts_by_substring_or_by_whole_label_when_strict(spark):
    hosts_df = column(
        spark, "host", ["z.example", "fizz.example", "fern.example", None]
    )
    rules_df = spark.sql("SELECT 'ban' AS list_name, 'z.example' AS fragment")
    expected = [("fern.example",), (None,)]
    assert_same_rows(
        collect_tuples(exclude_matching_hosts(hosts_df, rules_df)), expected
    )
    assert_same_rows(
        collect_tuples(exclude_matching_hosts(hosts_df, rules_df, strict=True)),
        [*expected, ("fizz.example",)],
    )
