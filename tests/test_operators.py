"""Test the generic operators against brute force, with low thresholds to cover every code path."""

import random
from functools import cache
from itertools import combinations, groupby, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopdex.functions.text import words
from shopdex.operators import graphs, keyed, ordered
from shopdex.operators.edit_join import edit_distance_self_join
from shopdex.operators.selection import transform_selected
from shopdex.operators.set_join import set_containment_join, jaccard_similarity_join
from shopdex.operators.substrings import substring_join
from shopdex.sources import workspace
from tests.support import assert_same_rows, settings, fail_on_nth_call, collect_tuples


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def placed(draw):
    """Return sorted (group, position) rows with one skewed group and gaps of varying size."""
    positions = {
        draw.randrange(-(10**exponent), 10**exponent) for exponent in [4, 5, 15] * 200
    }
    return sorted((draw.choice("aaaabc"), position) for position in positions)


def split_by_group(rows):
    return [list(members) for _, members in groupby(rows, key=lambda row: row[0])]


def test_first_and_last_per_key_return_whole_rows(spark):
    df = spark.createDataFrame(
        [
            ("a", 2, "x"),
            ("a", 1, None),
            (None, 3, "y"),
            (None, 4, "z"),
        ],
        "key string, n int, v string",
    )
    first_df = keyed.first_per_key(df, ["key"], ["n"], copies=F.count("*"))
    assert_same_rows(collect_tuples(first_df), [("a", 1, None, 2), (None, 3, "y", 2)])
    assert_same_rows(
        collect_tuples(keyed.last_per_key(df, ["key"], ["n"])),
        [("a", 2, "x"), (None, 4, "z")],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_aware_join_matches_plain_join(spark, how):
    df = spark.createDataFrame(
        list(product([1, 2, None], repeat=2)) * 2, "a int, b int"
    )
    lookup_df = spark.createDataFrame(
        [(1, 1, "x"), (None, 1, "y"), (2, None, "z")], "a int, b int, v string"
    )
    expected = df.join(lookup_df, ["a", "b"], how)
    assert_same_rows(
        collect_tuples(keyed.skew_aware_join(df, lookup_df, ["a", "b"], how)),
        collect_tuples(expected),
    )


def test_row_number_per_group(spark, placed):
    df = spark.createDataFrame(placed, "name string, position long").repartition(5)
    expected = [
        (*row, n)
        for group in split_by_group(placed)
        for n, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        collect_tuples(
            ordered.add_row_number_by_position(df, ["name"], "position", "n")
        ),
        expected,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            collect_tuples(
                ordered.add_row_number_per_group(df, ["name"], ["position"], "n")
            ),
            expected,
        )


def test_global_row_number(spark, placed):
    df = spark.createDataFrame(placed, "name string, position long").repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordered.add_global_row_number(df, ["name", "position"], "n")
    assert_same_rows(
        collect_tuples(numbered_df),
        [(*row, n) for n, row in enumerate(placed, start=1)],
    )


def test_with_previous_value_crosses_chunk_boundaries(spark, placed):
    df = spark.createDataFrame(placed, "name string, position long")
    chunk = ordered.position_chunk("position")
    lagged_df = ordered.with_previous_value(
        df, ["name"], ["position"], chunk, F.col("position")
    )
    expected = [
        (*row, previous[1])
        for group in split_by_group(placed)
        for previous, row in zip([(0, None), *group], group)
    ]
    assert_same_rows(collect_tuples(lagged_df), expected)


@pytest.mark.parametrize("letters", ["ab.🌿", "ab "])
def test_substring_join(spark, draw, letters):
    def random_string(alphabet, min_length, max_length):
        return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))

    texts = {
        (draw.randrange(3), random_string(letters + " ", 0, 25)) for _ in range(150)
    }
    needles = {(draw.randrange(4), random_string(letters, 2, 6)) for _ in range(150)}
    actual = substring_join(
        spark.createDataFrame(texts, "page int, text string"),
        spark.createDataFrame(needles, "page int, needle string"),
        ["page"],
    )
    expected = [
        (*text, needle)
        for text, (page, needle) in product(texts, needles)
        if page == text[0] and needle in text[1]
    ]
    assert_same_rows(collect_tuples(actual.distinct()), expected)


@cache
def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    substitution = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


@pytest.mark.parametrize("crowd", [12, 1000])
def test_edit_distance_self_join(spark, draw, crowd):
    def add_typos(text):
        for _ in range(draw.randrange(3)):
            index = draw.randrange(len(text) + 1)
            text = (
                text[:index]
                + draw.choice(["", "e", "🌿"])
                + text[index + draw.randrange(2) :]
            )
        return text

    names = ["fern hall", "ab", "", "aaaaaaa"]
    streets = ["12 elm st", "b", "21 elm"]
    shops = [
        (
            n,
            draw.choice("xxy"),
            add_typos(draw.choice(names)),
            add_typos(draw.choice(streets)),
        )
        for n in range(200)
    ]
    df = spark.createDataFrame(
        shops, "id long, city string, name string, street string"
    )
    pair_distances = [
        (
            left[0],
            right[0],
            edit_distance(left[2], right[2]),
            edit_distance(left[3], right[3]),
        )
        for left, right in combinations(shops, 2)
        if left[1] == right[1]
    ]
    pairs = edit_distance_self_join(df, "id", ["city"], ["name", "street"], 2, crowd)
    assert_same_rows(
        collect_tuples(pairs), [pair for pair in pair_distances if max(pair[2:]) <= 2]
    )


@pytest.fixture
def word_sets(spark, draw):
    """Return two text DataFrames over a small vocabulary, and all pairs of their distinct word sets."""
    sides = [
        [
            " ".join(sorted(draw.sample("abcdefghijklm", draw.randrange(13))))
            for _ in range(120)
        ]
        for _ in range(2)
    ]
    pairs = [
        (*texts, *(set(text.split()) for text in texts))
        for texts in product(*map(set, sides))
    ]
    return *(spark.createDataFrame(zip(side), "text string") for side in sides), pairs


@pytest.mark.parametrize("crowd", [20, 1000])
def test_jaccard_similarity_join(word_sets, crowd):
    left, right, pairs = word_sets
    expected = [
        (
            a,
            b,
            len(x & y) / len(x | y),
        )
        for a, b, x, y in pairs
        if a != b and 5 * len(x & y) >= 4 * len(x | y)
    ]
    assert_same_rows(
        collect_tuples(jaccard_similarity_join(left, right, words, 0.8, crowd)),
        expected,
    )


def test_jaccard_join_limits_disk_usage_for_oversized_blocks(
    spark, draw, tmp_path, monkeypatch
):
    token_sets = [{f"w{n}" for n in draw.sample(range(60), 30)} for _ in range(300)]
    token_sets += [
        set(sorted(tokens)[n % 8 :]) | {"extra"} for n, tokens in enumerate(token_sets)
    ]
    texts = {" ".join(sorted(tokens)): tokens for tokens in token_sets}
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in product(texts.items(), repeat=2)
        if a != b and 5 * len(x & y) >= 4 * len(x | y)
    ]
    df = spark.createDataFrame(zip(texts), "text string")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    assert_same_rows(
        collect_tuples(jaccard_similarity_join(df, df, words, 0.8, crowd=40)), expected
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert 0 < rows_written < 3 * len(texts)


@pytest.mark.parametrize("crowd", [10, 1000])
def test_set_containment_join(word_sets, crowd):
    left, right, pairs = word_sets
    expected = [(a, b) for a, b, x, y in pairs if x and x <= y]
    assert_same_rows(
        collect_tuples(set_containment_join(left, right, words, crowd)), expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, draw):
    path = draw.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1000)),
        (-1, -2),
        (-2, -1),
    ]
    labels = graphs.connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "a long, b long")
    )
    component_stats = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        collect_tuples(component_stats.drop("component")),
        [(0, 299, 300), (900, 1000, 101), (-2, -1, 2)],
    )


def test_resolve_terminal_nodes_distinguishes_long_chains_from_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cyclic_chain = [(n, n + 1) for n in range(100, 140)] + [(140, 130)]
    actual = graphs.resolve_terminal_nodes(
        spark.createDataFrame(chain + cyclic_chain, "node int, target int")
    )
    expected = [(n, 70, 70 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cyclic_chain
    ]
    assert_same_rows(collect_tuples(actual), expected)


def test_nearest_goal_breaks_ties_by_label_and_ignores_cycles(spark):
    bidirectional_edges = [(n, n + step) for n in range(1, 16) for step in (-1, 0, 1)]
    edges = spark.createDataFrame(
        [*bidirectional_edges, (50, 51), (51, 50)], "node int, target int"
    )
    goals = spark.createDataFrame([(0, "z"), (16, "a")], "node int, label string")
    expected = [(n, "z" if n < 8 else "a", min(n, 16 - n)) for n in range(17)]
    assert_same_rows(collect_tuples(graphs.find_nearest_goal(edges, goals)), expected)


def test_nearest_goal_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    chain = [(n, target) for n in range(1, 1001) for target in (n - 1, -n)]
    edges = spark.createDataFrame(
        [*chain, (2000, 1000), (2000, 5)], "node int, target int"
    )
    goals = spark.createDataFrame([(0, "a")], "node int, label string")
    monkeypatch.setattr(
        graphs, "materialize_counted", fail_on_nth_call(5, graphs.materialize_counted)
    )
    expected = [(n, "a", n) for n in range(1001)] + [(2000, "a", 6)]
    assert_same_rows(collect_tuples(graphs.find_nearest_goal(edges, goals)), expected)


def test_nearest_goal_converges_in_few_iterations_on_deep_branching_dag(
    spark, monkeypatch
):
    dag_edges = [(n, n // 2 * 2 - offset) for n in range(2, 1002) for offset in (1, 2)]
    edges = spark.createDataFrame(dag_edges, "node int, target int")
    goals = spark.createDataFrame([(0, "b"), (1, "a")], "node int, label string")
    monkeypatch.setattr(
        graphs, "materialize_counted", fail_on_nth_call(9, graphs.materialize_counted)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        actual = collect_tuples(
            graphs.find_nearest_goal(edges, goals, block_edges=1000)
        )
    assert_same_rows(actual, [(0, "b", 0)] + [(n, "a", n // 2) for n in range(1, 1002)])


@pytest.mark.parametrize("max_cells", [4, 1000])
def test_transform_selected_filters_by_id_in_one_pass_or_by_range(
    spark, draw, max_cells
):
    selected_ids = {*draw.sample(range(-300, 300), 80), -65, -64, -1, 0, 63, 64}
    ids_df = spark.createDataFrame(
        [(n,) for n in [*selected_ids, *selected_ids, 2**63 - 1]], "id long"
    )
    actual = transform_selected(
        spark.range(-300, 300), ids_df, lambda df: df, max_cells
    )
    assert_same_rows(collect_tuples(actual), zip(selected_ids))
