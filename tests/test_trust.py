"""Tests for contact consensus and website verification. All test data is fictional."""

import numpy as np
import pytest

from shopdex.learning import truth
from shopdex.plans.trust import consensus_contacts, verified_directory
from shopdex.sources.runs import read_latest_report, read_latest_table
from tests.support import (
    assert_matches_job_sql,
    read_csv_rows,
    day,
    collect_dicts,
    numbered,
    collect_tuples,
    write_tables,
)


def reference_beliefs(claim_mask, reliability):
    """Return the probability of each item's values, given an (item, source, value) claim mask."""
    ratios = (
        truth.NUM_POSSIBLE_VALUES
        * reliability
        / (1 - reliability)
        / claim_mask.sum(2).clip(min=1)
    )
    odds = np.where(claim_mask, ratios.clip(min=1)[:, :, None], 1).prod(axis=1)
    return odds / odds.sum(axis=1, keepdims=True)


def test_reliabilities_and_beliefs_match_dense_reference_and_outperform_majority_vote(
    spark,
):
    rng = np.random.default_rng(1)
    true_reliability = np.array([0.97, 0.8, 0.5, 0.35])
    true_values = rng.integers(100, size=1500)
    claim_mask = np.zeros((1500, 4, truth.NUM_POSSIBLE_VALUES), bool)
    for item, source in np.argwhere(rng.random((1500, 4)) < 0.7):
        is_correct = rng.random() < true_reliability[source]
        claim_mask[
            item, source, true_values[item] if is_correct else rng.integers(100)
        ] = True
        claim_mask[item, source, rng.integers(100, size=rng.binomial(2, 0.05))] = True
    rows = [
        (item, "f", f"{value:02}", f"s{n}")
        for item, n, value in np.argwhere(claim_mask).tolist()
    ]
    claims_df = spark.createDataFrame(
        rows + rows[:99], ["item", "field", "value", "source"]
    )
    claims = truth.Claims(claims_df, ["s0", "s1", "s2", "s3"])
    learned_reliability = claims.reliabilities()

    multi_source_claims = claim_mask[claim_mask.any(2).sum(1) > 1]
    reliability = np.full(4, 0.8)
    for _ in range(100):
        expected_correct = np.einsum(
            "isv,iv->s",
            multi_source_claims,
            reference_beliefs(multi_source_claims, reliability),
        )
        reliability = (expected_correct + 1.6) / (multi_source_claims.any(2).sum(0) + 2)
    assert learned_reliability["f"] == pytest.approx(reliability, abs=0.01)
    assert learned_reliability["f"] == pytest.approx(true_reliability, abs=0.05)

    beliefs = reference_beliefs(claim_mask, np.array(learned_reliability["f"]))
    consensus_rows = collect_dicts(claims.settled(learned_reliability))
    assert len(consensus_rows) == claim_mask.any((1, 2)).sum()
    for row in consensus_rows:
        item_claims = claim_mask[row["item"]]
        assert (row["candidates"], row["sources"]) == (
            item_claims.any(0).sum(),
            item_claims.any(1).sum(),
        )
        assert int(row["value"]) == beliefs[row["item"]].argmax()
        assert row["confidence"] == pytest.approx(beliefs[row["item"]].max())
    correct_by_belief, correct_by_vote = (
        sum(int(row[column]) == true_values[row["item"]] for row in consensus_rows)
        for column in ("value", "voted")
    )
    assert correct_by_belief > correct_by_vote + 100


def test_sample_consensus_is_evaluated_on_held_out_websites(
    spark, sample_dir, tmp_path
):
    consensus_rows = collect_dicts(consensus_contacts(spark, sample_dir, str(tmp_path)))
    assert len({(row["match_key"], row["field"]) for row in consensus_rows}) == len(
        consensus_rows
    )
    assert all(0 < row["confidence"] <= 1 for row in consensus_rows)
    claims_df = read_latest_table(spark, str(tmp_path), "consensus_contacts", "claims")
    assert_matches_job_sql(claims_df, sample_dir, "contact_claims")
    metrics = read_latest_report(spark, str(tmp_path), "consensus_contacts")["figures"]
    accuracy = metrics["website_accuracy"]
    reliability = metrics["reliability"]["website"]
    assert accuracy["cases"] >= 50 and accuracy["consensus"] >= max(
        0.75, accuracy["vote"]
    )
    assert min(reliability, key=reliability.get) == "search"


def test_websites_are_kept_replaced_guessed_or_dropped_based_on_page_content(
    spark, tmp_path
):
    shops = [
        ("Fern & Co", "fern.example/?ref=1", None),
        ("Moss", "moss.example", None),
        ("Reed House", None, "own phone"),
        ("Ivy", "ivy.example", None),
        (None, "fern.example", None),
    ]
    links = [
        "https://social.example/moss",
        "https://fern.example",
        "https://getmoss.example",
    ]
    hits = [
        ("Moss NJ dispensary", day(1), "new", n, link)
        for n, link in enumerate(links, 1)
    ]
    pages = [
        ("https://fern.example", 200, "https://new.example/?a", "<b>FERN</b> &amp; Co"),
        ("https://fern.example/contact", 200, None, "201-055-0101"),
        ("https://moss.example", 200, None, "Moss? Buy this domain: 201-055-0199"),
        (links[0], 200, None, "Moss 201-055-0198"),
        (links[2], 200, None, "Moss 201-055-0102"),
        ("https://reedhouse.example.com", 503, None, "Reed House"),
        ("https://reedhouse.example.org", 200, None, "Reed House 201-055-0103"),
        ("https://ivy.example", 200, None, "<!-- Ivy -->Yew 201-055-0197"),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=numbered("listing_id", "name website phone", shops),
        search_hits=[
            hit | {"search_id": 1}
            for hit in numbered(
                "search_id", "query_text searched_at layout pos href", hits
            )
        ],
        site_fetches=[
            page | {"fetched_at": day(1)}
            for page in numbered("fetch_id", "url status final_url html", pages)
        ],
        host_rules=[
            {"rule_id": 1, "list_name": "search_ban", "fragment": "social.example"}
        ],
    )
    out_dir = str(tmp_path / "out")
    listing_df = verified_directory(spark, data_dir, out_dir).orderBy("listing_id")
    assert collect_tuples(
        listing_df.select("website", "found_by", "fetch_id", "phone")
    ) == [
        ("https://new.example/", "listed", 0, "(201) 055-0101"),
        (links[2], "search", 4, "(201) 055-0102"),
        ("https://reedhouse.example.org", "guess", 6, "own phone"),
        *[(None, None, None, None)] * 2,
    ]
    report = read_latest_report(spark, out_dir, "verify_websites")
    assert list(report["figures"]["listing"].values()) == [5, 1, 1, 1, 2, 2]
    header, records = read_csv_rows(report["stages"]["listing_csv"]["path"])
    assert records == collect_tuples(listing_df.select(header))
