"""Tests for listing invariants, checked against the edge-case dataset."""

import pytest

from shopdex.listings import cleaning, merging
from shopdex.operators.keyed import last_per_key
from shopdex.plans import listings
from shopdex.sources.tables import LISTING_COLUMNS, Tables
from tests.support import assert_same_rows, collect_dicts, collect_tuples, write_tables


@pytest.fixture
def listing(spark, awkward_dir):
    return Tables(spark, awkward_dir)["listings"]


@pytest.mark.parametrize(
    "step", [cleaning.clean_listing, cleaning.standardize, cleaning.distinct_shops]
)
def test_cleaning_steps_are_idempotent(listing, step):
    first_pass = step(cleaning.clean_listing(listing)).select(*listing.columns)
    assert_same_rows(
        collect_tuples(step(first_pass).select(*listing.columns)),
        collect_tuples(first_pass),
    )


def test_clean_listing_adds_missing_columns_and_keeps_extra_columns(spark):
    partial_df = spark.createDataFrame([(" Fern ", " R")], "name string, type string")
    expected = {**dict.fromkeys(LISTING_COLUMNS), "name": "Fern", "type": " R"}
    assert collect_dicts(cleaning.clean_listing(partial_df)) == [expected]


def test_fill_missing_contacts_preserves_existing_values_and_is_idempotent(listing):
    contacts = last_per_key(
        cleaning.clean_listing_with_key(listing), ["match_key"], ["listing_id"]
    )
    filled = merging.fill_missing_contacts(listing, contacts)
    original_by_id = {
        row["listing_id"]: row for row in collect_dicts(cleaning.clean_listing(listing))
    }
    for row in collect_dicts(filled):
        existing = {
            column: value
            for column, value in original_by_id[row["listing_id"]].items()
            if value
        }
        assert existing.items() <= row.items()

    was_filled = "website_filled OR phone_filled"
    assert not filled.where(was_filled).isEmpty()
    assert merging.fill_missing_contacts(filled, contacts).where(was_filled).isEmpty()


def test_zip_is_filled_only_when_multiple_addresses_agree(spark, tmp_path):
    shops = [
        ("Dell", "a", "7304.0"),
        ("Dell", "b", "07304"),
        ("Split", "a", "07001"),
        ("Split", "b", "07001"),
        ("Split", "c", "07002"),
        *[("Copied", "a", "07003")] * 5,
        *[(city, "z", "nan") for city in ("DELL", "Split", "Copied", None)],
    ]
    columns = ("listing_id", "city", "street", "zip")
    rows = [
        dict(zip(columns, (listing_id, *shop))) for listing_id, shop in enumerate(shops)
    ]
    filled = listings.fill_missing_zips(spark, write_tables(tmp_path, listings=rows))
    assert collect_tuples(filled.where("zip_filled")) == [(10, "07304", True)]
