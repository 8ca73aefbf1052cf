"""Tests for minimum-cost name matching against a brute-force reference. All shops are synthetic."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise, permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from shopdex.operators import name_pairs
from shopdex.operators.name_pairs import min_cost_name_pairs, choose
from shopdex.plans.history import shop_lineage
from shopdex.plans.matching import match_shops_at_address
from shopdex.sources.runs import read_latest_table
from tests.support import (
    assert_same_rows,
    day,
    numbered,
    run_job_sql,
    collect_tuples,
    write_tables,
)


@cache
def distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def brute_force_pairing(left, right):
    exact_matches, left, right = (
        left & right,
        sorted(left - right),
        sorted(right - left),
    )

    def sort_key(assignment):
        cost = sum(distance(a, b) for a, b in zip(left, assignment) if b is not None)
        return cost, [(b is None, b) for b in assignment]

    padding = [None] * (len(left) - len(right))
    best = (
        min(set(permutations(right + padding, len(left))), key=sort_key)
        if right
        else ()
    )
    return {name: name for name in exact_matches} | {
        a: b for a, b in zip(left, best) if b is not None
    }


def run_pairing_rounds(left, right, depth):
    """Run the ``min_cost_name_pairs`` iterations locally for one group with no exact matches."""
    left_is_smaller = len(left) <= len(right)
    source_names, candidates = (
        (sorted(left), right) if left_is_smaller else (sorted(right), left)
    )
    ranked = {a: sorted((distance(a, b), b) for b in candidates) for a in source_names}
    assignments = [
        (name, None, None, min(depth, len(source_names))) for name in source_names
    ]
    while assignments[0][3]:
        candidate_lists = [
            {
                "name": name,
                "nearest": [
                    {"distance": d, "offer": b} for d, b in ranked[name][:top_k]
                ],
            }
            for name, _, _, top_k in assignments
        ]
        assignments = choose(candidate_lists, left_is_smaller)
    return (
        {a: b for a, b, *_ in assignments}
        if left_is_smaller
        else {b: a for a, b, *_ in assignments}
    )


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(st.text("abé", max_size=4), min_size=2, max_size=10, unique=True),
    st.data(),
)
def test_truncated_candidate_lists_yield_lexicographically_first_min_cost_pairing(
    names, data
):
    split_index = data.draw(st.integers(max(1, len(names) - 6), min(6, len(names) - 1)))
    left = set(names[:split_index])
    right = set(names[split_index:])
    assert (
        run_pairing_rounds(left, right, 1)
        == run_pairing_rounds(left, right, 9)
        == brute_force_pairing(left, right)
    )


def test_tiling_and_candidate_expansion_preserve_results_for_large_groups(
    spark, monkeypatch
):
    rng = random.Random(3)
    calls = []
    original_nearest = name_pairs._nearest

    def generate_names(count, prefix):
        return {
            prefix + "".join(rng.choices("abc😀", k=rng.randint(2, 6)))
            for _ in range(count)
        }

    def nearest_spy(*args):
        calls.append(args[-1])
        return original_nearest(*args)

    sizes = [(70, 60), (3, 300), (300, 4), (1, 1), (5, 5)]
    groups = [
        (generate_names(left_size, "x"), generate_names(right_size, "y"))
        for left_size, right_size in sizes
    ]
    left_df, right_df = (
        spark.createDataFrame(
            [(n, name) for n, group in enumerate(groups) for name in group[side]]
            + [(8 + side, "z")],
            "place int, name string",
        )
        for side in (0, 1)
    )
    monkeypatch.setattr(name_pairs, "_nearest", nearest_spy)
    actual_df = min_cost_name_pairs(
        left_df, right_df, ["place"], tile_names=16, depth=8
    )
    expected = [
        (n, a, b, distance(a, b))
        for n, group in enumerate(groups)
        for a, b in run_pairing_rounds(*group, depth=1000).items()
    ]
    assert_same_rows(collect_tuples(actual_df), expected)
    assert len(calls) > 1


def test_sample_listing_matches_equal_brute_force_pairing(spark, sample_dir):
    def get_shop_key(row):
        return row["street"].lower(), row["city"].lower(), (row["name"] or "").lower()

    listings, curated = (
        [row for row in run_job_sql(sample_dir, table) if row["street"] and row["city"]]
        for table in ("listings_clean", "clean_curated")
    )
    curated.sort(key=lambda row: -row["curated_id"])
    curated = {
        get_shop_key(row): (row["curated_id"], row["name"])
        for row in curated
        if row["name"]
    }
    names_by_address = defaultdict(lambda: (set(), set()))
    for side, shop_keys in enumerate([map(get_shop_key, listings), curated]):
        for street, city, name in shop_keys:
            names_by_address[street, city][side].add(name)
    expected = []
    for row in listings:
        street, city, name = get_shop_key(row)
        matched_name = brute_force_pairing(*names_by_address[street, city]).get(name)
        match = matched_name and (
            *curated[street, city, matched_name],
            distance(name, matched_name),
        )
        expected.append((row["listing_id"], *(match or [None] * 3)))
    assert_same_rows(
        collect_tuples(match_shops_at_address(spark, sample_dir)), expected
    )


def test_shop_ids_are_stable_across_renames(spark, tmp_path):
    runs = {
        ("a", 3): [
            ("FERN", "1 Elm"),
            ("Moss Two", "1 Elm"),
            ("Reed", "2 Oak"),
            ("Ivy", None),
        ],
        ("a", 1): [
            ("Fern", "1 Elm"),
            ("Moss", "1 Elm"),
            ("Reed", "2 Oak"),
            ("Yew", None),
        ],
        ("a", 2): [
            ("Moss Co", "1 elm"),
            ("Ferns", "1 Elm"),
            ("Ferns", "1 Elm"),
            (None, "2 Oak"),
        ],
        ("b", 2): [("Ferns", "1 Elm")],
    }
    rows = [
        (source, day(run), name, street, "Dell")
        for (source, run), shops in runs.items()
        for name, street in shops
    ]
    saved_listings = numbered("row_id", "source saved_at name street city", rows)
    out_dir = str(tmp_path / "out")
    lineage_df = shop_lineage(
        spark, write_tables(tmp_path, saved_listings=saved_listings), out_dir
    )
    assert sorted(collect_tuples(lineage_df)) == [
        ("a", "ferns|1 elm|dell", 0, "FERN", 2),
        ("a", "fern|1 elm|dell", 0, "FERN", 2),
        ("a", "ivy||dell", 3, "Ivy", 0),
        ("a", "moss co|1 elm|dell", 1, "Moss Two", 2),
        ("a", "moss two|1 elm|dell", 1, "Moss Two", 2),
        ("a", "moss|1 elm|dell", 1, "Moss Two", 2),
        ("a", "reed|2 oak|dell", 2, "Reed", 0),
        ("a", "yew||dell", 7, "Yew", 0),
        ("b", "ferns|1 elm|dell", 12, "Ferns", 0),
    ]
    renames_df = read_latest_table(spark, out_dir, "shop_lineage", "renames")
    assert sorted(
        collect_tuples(renames_df.select("saved_at", "old_name", "new_name"))
    ) == [
        (day(2), "fern", "ferns"),
        (day(2), "moss", "moss co"),
        (day(3), "ferns", "fern"),
        (day(3), "moss co", "moss two"),
    ]


def test_sample_lineage_matches_sequential_reference(spark, sample_dir):
    rows = [row for row in run_job_sql(sample_dir, "clean_saved") if row["name"]]
    runs = defaultdict(lambda: defaultdict(set))
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row["source"], row["match_key"]].append(row)
        names_by_address = runs[row["source"], row["saved_at"]]
        if row["street"] and row["city"]:
            names_by_address[f"|{row['street']}|{row['city']}".lower()].add(
                row["name"].lower()
            )
    renames = [
        ((prev_run[0], a + address), (prev_run[0], b + address))
        for prev_run, next_run in pairwise(sorted(runs))
        for address, names in runs[prev_run].items()
        if prev_run[0] == next_run[0]
        for a, b in brute_force_pairing(
            names, runs[next_run].get(address, set())
        ).items()
        if a != b
    ]
    components = {key: {key} for key in rows_by_key}
    for a, b in renames:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = []
    for key, component in components.items():
        history = sorted(
            (r["saved_at"], r["row_id"], r["name"])
            for k in component
            for r in rows_by_key[k]
        )
        rename_count = sum(old_key in component for old_key, _ in renames)
        expected.append(
            (*key, min(row[1] for row in history), history[-1][2], rename_count)
        )
    assert_same_rows(collect_tuples(shop_lineage(spark, sample_dir)), expected)
