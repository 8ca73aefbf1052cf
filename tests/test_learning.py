"""Tests for the ML jobs, evaluated on held-out rows. All shops and model responses are synthetic."""

import math
import random
import re
from collections import defaultdict
from itertools import permutations, product
from statistics import mean

import pytest

from shopdex.crawl.responses import latest_responses
from shopdex.learning import similar_shops
from shopdex.learning.cross_fit import NUM_FOLDS, score_out_of_fold
from shopdex.learning.similar_shops import (
    find_nearest_shops,
    build_shop_profiles,
    terms_columns,
)
from shopdex.listings.cleaning import distinct_shops
from shopdex.plans import learned
from shopdex.plans.sql import statement
from shopdex.sources.runs import read_latest_report
from shopdex.sources.tables import Tables
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    collect_dicts,
    numbered,
    run_sql,
    run_job_sql,
    collect_tuples,
    write_tables,
)


def domain(url):
    return re.match(r"(?:https?://)?(?:www\.)?([^/?#]*)", url.lower())[1]


def figures(spark, out_dir, job):
    return read_latest_report(spark, str(out_dir), job)["figures"]


def test_out_of_fold_scores_have_no_label_leakage(spark):
    def compute_scores(flipped_fold):
        rows = [
            (n, n % NUM_FOLDS, [n / 90], (n > 45) != (n % NUM_FOLDS == flipped_fold))
            for n in range(90)
        ]
        examples = spark.createDataFrame(
            rows, "n int, fold int, features array<double>, truth boolean"
        )
        return [row.score for row in score_out_of_fold(examples).orderBy("n").collect()]

    baseline = compute_scores(None)
    flipped = compute_scores(0)
    assert baseline[::NUM_FOLDS] == pytest.approx(flipped[::NUM_FOLDS], abs=1e-5)
    assert baseline[1::NUM_FOLDS] != pytest.approx(flipped[1::NUM_FOLDS], abs=0.1)


def test_website_choice_model_is_at_least_as_accurate_as_rule(
    spark, sample_dir, tmp_path
):
    true_domains = defaultdict(set)
    candidate_urls = defaultdict(set)
    for shop, suffix in product(
        run_job_sql(sample_dir, "clean_curated"),
        ["nj dispensary", "new jersey cannabis"],
    ):
        if shop["name"] and shop["website"]:
            query = " ".join(filter(None, [shop["name"], shop["city"], suffix])).lower()
            true_domains[query].add(domain(shop["website"]))
    for candidate in run_job_sql(sample_dir, "search_candidates"):
        candidate_urls[candidate["query_key"]].add(candidate["url"])

    choices = collect_tuples(
        learned.learned_website_choice(spark, sample_dir, str(tmp_path))
    )
    assert sorted(query for query, _, _ in choices) == sorted(candidate_urls)
    assert all(
        url in candidate_urls[query] and 0 <= score <= 1
        for query, url, score in choices
    )
    accuracy = mean(
        domain(url) in true_domains[query]
        for query, url, _ in choices
        if true_domains[query] & set(map(domain, candidate_urls[query]))
    )
    metrics = figures(spark, tmp_path, "learned_website_choice")
    assert metrics["model_accuracy"] == pytest.approx(accuracy)
    assert accuracy >= max(0.85, metrics["rule_accuracy"])


def test_pair_scores_are_accurate_and_symmetric(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    pairs = collect_dicts(tables["reviewed_pairs"])
    scores = dict(
        collect_tuples(
            learned.learned_pair_match(spark, sample_dir, str(tmp_path)).drop(
                "predicted"
            )
        )
    )
    for label in (True, False):
        pair_ids = [
            p["pair_id"]
            for p in pairs
            if p["same_shop"] is label and p["pair_id"] in scores
        ]
        assert mean((scores[pair_id] >= 0.5) == label for pair_id in pair_ids) >= 0.8
    metrics = figures(spark, tmp_path, "learned_pair_match")
    assert min(metrics["precision"], metrics["recall"]) >= 0.8

    swapped_pairs = [
        {**p, "left_id": p["right_id"], "right_id": p["left_id"]} for p in pairs
    ]
    swapped_dir = write_tables(
        tmp_path / "in",
        reviewed_pairs=swapped_pairs,
        listings=collect_dicts(tables["listings"]),
    )
    swapped_scores = dict(
        collect_tuples(learned.learned_pair_match(spark, swapped_dir).drop("predicted"))
    )
    assert swapped_scores == pytest.approx(scores, abs=1e-5)


def test_bad_names_score_higher_than_good_names(spark, sample_dir, tmp_path):
    labels = run_sql(
        sample_dir,
        f"""
        SELECT listing_id, bool_and(lower(c.name) != lower(l.name))
        FROM ({statement("listings_clean")}) l
        LEFT JOIN ({statement("clean_curated")}) c
            ON lower(c.street) = lower(l.street) AND lower(c.city) = lower(l.city)
        WHERE l.name IS NOT NULL
        GROUP BY listing_id
        """,
    )
    scored = collect_tuples(learned.learned_bad_names(spark, sample_dir, str(tmp_path)))
    assert_same_rows(
        [row[:2] for row in scored], [tuple(row.values()) for row in labels.to_pylist()]
    )
    bad, good = (
        [score for _, is_bad, score in scored if is_bad is label]
        for label in (True, False)
    )
    auc = mean((b > g) + (b == g) / 2 for b, g in product(bad, good))
    assert auc >= 0.8
    assert figures(spark, tmp_path, "learned_bad_names")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def test_menu_platforms_are_classified_without_platform_urls(
    spark, sample_dir, tmp_path
):
    labels = run_sql(
        sample_dir,
        f"""
        SELECT page_key, platform
        FROM ({statement("page_platforms")})
        JOIN ({statement("good_pages")}) USING (page_key)
        LEFT JOIN host_rules ON rule_id = page_rule
        WHERE html != '' AND NOT EXISTS (
            FROM host_rules
            WHERE list_name = 'platform'
                AND contains(lower(split_part(final_url, '/', 3)), fragment)
        )
        """,
    )
    pages = collect_tuples(
        learned.learned_menu_platform(spark, sample_dir, str(tmp_path))
    )
    assert_same_rows(
        [row[:2] for row in pages], [tuple(row.values()) for row in labels.to_pylist()]
    )
    assert mean(label == predicted for _, label, predicted, _ in pages if label) >= 0.7
    accuracy_by_platform = figures(spark, tmp_path, "learned_menu_platform")["accuracy"]
    assert set(accuracy_by_platform) == {label for _, label, _, _ in pages if label}


def test_models_return_default_scores_without_labels(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    ids = [row["listing_id"] for row in tables["listings"]]
    tables["reviewed_pairs"] = [
        {"pair_id": n, "left_id": ids[0], "right_id": n} for n in [*ids, 77_777]
    ]
    tables["host_rules"] = [
        rule for rule in tables["host_rules"] if not rule["platform"]
    ]
    data_dir = write_tables(tmp_path, **{**tables, "curated_listings": []})

    assert_same_rows(
        collect_tuples(learned.learned_pair_match(spark, data_dir)),
        [(n, 0.5, True) for n in ids],
    )
    assert {
        row[1:] for row in collect_tuples(learned.learned_bad_names(spark, data_dir))
    } == {(None, 0.5)}
    assert {
        row[1:]
        for row in collect_tuples(learned.learned_menu_platform(spark, data_dir))
    } == {(None,) * 3}
    rule_choices = [
        (c["query_key"], c["url"], 0.5)
        for c in run_job_sql(data_dir, "search_candidates")
        if c["is_best"]
    ]
    assert_same_rows(
        collect_tuples(learned.learned_website_choice(spark, data_dir)), rule_choices
    )


@pytest.mark.parametrize(
    "job",
    [
        learned.learned_website_choice,
        learned.learned_pair_match,
        learned.learned_bad_names,
        learned.learned_menu_platform,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, job):
    rows = collect_dicts(job(spark, awkward_dir))
    assert rows and all(0 <= row["score"] <= 1 for row in rows)
    assert job(spark, empty_dir).isEmpty()


def brute_force_cosines(profiles):
    """Map each shop to the other shops that share a trait, as (-cosine, id), nearest first."""
    shops = {
        n: {t["trait"]: t["weight"] for t in profile}
        for n, profile in collect_tuples(profiles)
    }
    totals = {n: sum(traits.values()) for n, traits in shops.items()}
    return {
        n: sorted(
            (
                -sum(map(traits.get, shared)) / math.sqrt(totals[n] * totals[other]),
                other,
            )
            for other in shops
            if other != n and (shared := traits.keys() & shops[other].keys())
        )
        for n, traits in shops.items()
    }


def test_nearest_shops_match_brute_force_within_one_block(spark):
    rng = random.Random(3)
    weights = [(f"trait{n}", rng.randint(1, 4)) for n in range(9)]
    profiles = spark.createDataFrame(
        [(shop, sorted(rng.sample(weights, rng.randint(1, 5)))) for shop in range(120)],
        "listing_id long, profile array<struct<trait: string, weight: long>>",
    )
    expected = [
        (shop, rank, other, -neg_cosine)
        for shop, ranked in brute_force_cosines(profiles).items()
        for rank, (neg_cosine, other) in enumerate(ranked[:5], start=1)
    ]
    assert_same_rows(
        collect_tuples(find_nearest_shops(profiles).drop("shared_traits")), expected
    )


def test_nearest_shops_match_brute_force_when_traits_span_blocks(spark):
    rng = random.Random(4)
    weights = [(f"trait{n}", rng.randint(1, 9)) for n in range(50)]
    shop_traits = [rng.sample(weights, rng.choice([1, 2, 5, 40])) for _ in range(150)]
    shop_traits += [weights[:3]] * 40 + [[("pair", 20)]] * 2 + [[("alone", 30)]]
    profiles = spark.createDataFrame(
        list(enumerate(map(sorted, shop_traits))),
        "listing_id long, profile array<struct<trait: string, weight: long>>",
    )
    expected = [
        (shop, rank, other, -neg_cosine)
        for shop, ranked in brute_force_cosines(profiles).items()
        for rank, (neg_cosine, other) in enumerate(ranked[:5], start=1)
    ]
    assert_same_rows(
        collect_tuples(
            find_nearest_shops(profiles, block_size=8).drop("shared_traits")
        ),
        expected,
    )


def test_nearest_shops_keep_high_recall_with_small_blocks(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    shops = distinct_shops(tables["listings"], ["name", "city", "website"])
    pages = latest_responses(tables["site_fetches"], **terms_columns())
    profiles = build_shop_profiles(shops, pages, shops.count())
    expected = {
        (n, other)
        for n, ranked in brute_force_cosines(profiles).items()
        for _, other in ranked[:5]
    }
    actual = find_nearest_shops(profiles, block_size=64).select(
        "listing_id", "similar_id"
    )
    assert len(expected & set(collect_tuples(actual))) > 0.95 * len(expected)


def test_shops_sharing_eight_site_terms_are_mutual_neighbors(spark, tmp_path):
    shared_terms = "rooftop lounge vinyl espresso mural patio bonsai karaoke"
    term_pairs = ["aaa aab", "aac aad", "aae aaf"]
    texts = (
        [f"{shared_terms} {pair}" for pair in term_pairs]
        + term_pairs
        + ["This domain is for sale"] * 2
    )
    sites = [f"https://{letter}.example" for letter in "abcdefgh"]
    shops = [(f"shop{site[8]}", f"city{site[8]}", site) for site in sites]
    data_dir = write_tables(
        tmp_path,
        listings=numbered("listing_id", "name city website", shops),
        site_fetches=numbered(
            "fetch_id", "url html status", zip(sites, texts, [200] * 8)
        ),
    )
    actual = learned.similar_shops(spark, data_dir, count=2).select(
        "listing_id", "similar_id"
    )
    assert_same_rows(
        collect_tuples(actual), [*permutations(range(3), 2), (3, 0), (4, 1), (5, 2)]
    )


def test_tied_shops_probe_one_block_each(spark, monkeypatch):
    def tiles_spy(queue, probes, block_size):
        probe_counts.append(probes.count())
        return original_tiles(queue, probes, block_size)

    probe_counts = []
    original_tiles = similar_shops._tiles
    monkeypatch.setattr(similar_shops, "_tiles", tiles_spy)
    traits = [("'city:dell'", 10), ("'name:fern'", 20), ("concat('name:', id)", 70)]
    profile = ", ".join(
        f"struct({trait} AS trait, {n}L AS weight)" for trait, n in traits
    )
    profiles = spark.range(1024).selectExpr(
        "id AS listing_id", f"array({profile}) AS profile"
    )
    actual = collect_tuples(
        find_nearest_shops(profiles, block_size=32).select("listing_id", "similar_id")
    )
    assert sorted(actual) == [
        (n, m) for n in range(1024) for m in range(6) if m != min(n, 5)
    ]
    assert sum(probe_counts) == 1024


@pytest.mark.parametrize("heaviest", [9, 1 << 26])
def test_shops_sharing_only_common_terms_probe_few_blocks(spark, monkeypatch, heaviest):
    def tiles_spy(queue, probes, block_size):
        probe_counts.append(probes.count())
        return original_tiles(queue, probes, block_size)

    probe_counts = []
    original_tiles = similar_shops._tiles
    rng = random.Random(5)
    monkeypatch.setattr(similar_shops, "_tiles", tiles_spy)
    weights = [(f"trait{n}", rng.randint(heaviest // 2, heaviest)) for n in range(24)]
    profiles = spark.createDataFrame(
        [(shop, sorted(rng.sample(weights, 8))) for shop in range(500)],
        "listing_id long, profile array<struct<trait: string, weight: long>>",
    )
    expected = [
        (shop, rank, other, -neg_cosine)
        for shop, ranked in brute_force_cosines(profiles).items()
        for rank, (neg_cosine, other) in enumerate(ranked[:5], start=1)
    ]
    assert_same_rows(
        collect_tuples(
            find_nearest_shops(profiles, block_size=4).drop("shared_traits")
        ),
        expected,
    )
    assert sum(probe_counts) < 30 * 500


def test_similar_shops_share_rare_terms(spark, tmp_path):
    shops = [
        ("Fern", "Dell", "a.example"),
        ("Moss", "Ash", "b.example"),
        ("Pine", "Dell", None),
    ]
    shops += [
        ("Oak", "Dell", "nan"),
        (None, "Dell", "a.example"),
        ("Lone", "Far", None),
    ]
    fetch = {"fetched_at": day(1), "status": 200, "html": "<p>Rooftop&nbsp;lounge</p>"}
    data_dir = write_tables(
        tmp_path,
        listings=[
            dict(zip(("listing_id", "name", "city", "website"), (n, *s)))
            for n, s in enumerate(shops)
        ],
        site_fetches=[
            {**fetch, "fetch_id": n, "url": f"https://{'ab'[n]}.example"}
            for n in (0, 1)
        ],
    )
    nearest = learned.similar_shops(spark, data_dir, count=1).select(
        "listing_id", "similar_id", "shared_traits"
    )
    terms = "site:lounge, site:rooftop"
    assert_same_rows(
        collect_tuples(nearest),
        [(0, 1, terms), (1, 0, terms), (2, 3, "city:dell"), (3, 2, "city:dell")],
    )


def test_extracted_contacts_are_validated_against_source_data(spark, tmp_path):
    answers = {
        "Fern": "It is https://fern.example/.",
        "Moss": "https://invented.example",
        "Pine": "201-055-0100",
        "Oak": "201-055-0199",
    }

    def fake_model(prompts):
        return [answers[prompt.partition("Shop: ")[2].split()[0]] for prompt in prompts]

    hit = {
        "searched_at": day(1),
        "layout": "new",
        "pos": 1,
        "href": "https://fern.example",
    }
    contact_html = "filler " * 3000 + "Call two zero one, 055 / 0100"
    data_dir = write_tables(
        tmp_path,
        listings=[
            {
                "listing_id": n,
                "name": name,
                "website": "site.example" if n > 1 else None,
            }
            for n, name in enumerate(answers)
        ],
        search_hits=[
            {
                **hit,
                "search_id": n,
                "query_text": f"{name} NJ dispensary",
            }
            for n, name in enumerate(answers)
        ],
        site_fetches=[
            {
                "fetch_id": 1,
                "url": "https://site.example/contact",
                "fetched_at": day(1),
                "status": 200,
                "html": contact_html,
            }
        ],
    )
    expected = [
        (0, "https://fern.example/", None),
        (1, None, None),
        (2, None, "(201) 055-0100"),
        (3, None, None),
    ]
    assert_same_rows(
        collect_tuples(learned.model_contact_extraction(spark, data_dir, fake_model)),
        expected,
    )
