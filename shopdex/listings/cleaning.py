"""Clean, validate and deduplicate listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.functions.addresses import DEFAULT_STATE, is_address_line, normalize_zip
from shopdex.functions.phones import standard_phone
from shopdex.functions.text import clean, replace_nbsp
from shopdex.operators.keyed import first_per_key
from shopdex.sources.tables import LISTING_COLUMNS

# Button labels on a listing card, which a scraper can mistake for the shop's name.
BUTTON_LABELS = ("get directions", "directions", "website", "view website")

IDENTITY_COLUMNS = ("name", "street", "city")
CONTACT_COLUMNS = ("website", "phone")

INCOMPLETE_REASONS = ("no_name", "no_place")
INVALID_REASONS = (*INCOMPLETE_REASONS, "name_is_button", "name_is_address")


def clean_listing(
    rows: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Trim the listing columns, convert blanks to null, and add missing columns as null."""
    input_columns = rows.columns
    null_string = F.lit(None).cast("string")
    extra_columns = [column for column in input_columns if column not in columns]
    return rows.select(
        *extra_columns,
        *[(clean(c) if c in input_columns else null_string).alias(c) for c in columns]
    )


def match_key(
    name: ColumnOrName = "name",
    street: ColumnOrName = "street",
    city: ColumnOrName = "city",
) -> Column:
    """Build a shop's cross-source join key from cleaned values: ``name|street|city``."""
    return F.array_join(F.array(F.lower(name), F.lower(street), F.lower(city)), "|", "")


def clean_listing_with_key(
    rows: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Apply ``clean_listing`` and add the ``match_key`` column."""
    return clean_listing(rows, columns).withColumn("match_key", match_key())


def city_key() -> Column:
    """Return the normalized city used as the grouping key in reports."""
    return F.coalesce(F.lower("city"), F.lit(""))


def is_button_label(text: ColumnOrName) -> Column:
    return F.lower(text).isin(*BUTTON_LABELS)


def is_complete() -> Column:
    """Check that a row has the fields that identify a shop: a name, and a street or a city."""
    return F.expr("name IS NOT NULL AND (street IS NOT NULL OR city IS NOT NULL)")


def incomplete_reason() -> Column:
    return F.when(F.isnull("name"), "no_name").when(~is_complete(), "no_place")


def with_rejection_reason(listing: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Add a rejection ``reason`` column to a cleaned listing; it is null for valid rows."""
    reason = (
        incomplete_reason()
        .when(is_button_label("name"), "name_is_button")
        .when(is_address_line(replace_nbsp("name"), state), "name_is_address")
    )
    return listing.withColumn("reason", reason)


def standardize(listing: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Normalize a cleaned listing's zip and phone where possible, and add a validity flag for each."""
    normalized = listing.withColumns(
        {"_zip": normalize_zip("zip"), "_phone": standard_phone("phone")}
    )
    return normalized.withColumns(
        {
            "state": F.coalesce("state", F.lit(state)),
            "zip": F.coalesce("_zip", "zip"),
            "zip_ok": F.isnotnull("_zip"),
            "phone": F.coalesce("_phone", "phone"),
            "phone_ok": F.isnotnull("_phone"),
        }
    ).drop("_zip", "_phone")


def distinct_shops(
    listings: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Return the first complete row per match key, with its ``copies`` count and ``last_listing_id``."""
    return first_per_key(
        clean_listing_with_key(listings)
        .where(is_complete())
        .select("listing_id", *columns, "match_key"),
        ["match_key"],
        ["listing_id"],
        copies=F.count("*"),
        last_listing_id=F.max("listing_id"),
    )


def deduplicate_complete_records(
    records: DataFrame,
    within: Sequence[str],
    alike: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Deduplicate complete records per batch on the ``alike`` columns, ignoring case and keeping the first.

    All incomplete records are retained with a ``reason`` so that they can be quarantined.
    """
    validated = records.withColumn("reason", incomplete_reason())
    rejected_row_key = F.when(F.isnotnull("reason"), F.struct(*order))
    return first_per_key(
        validated, [*within, *map(F.lower, alike), rejected_row_key], order
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that have no rejection ``reason``."""
    return validated.where("reason IS NULL").drop("reason")
