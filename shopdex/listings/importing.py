"""Import listings from CSV files and open-data feeds, each with its own field names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import records
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.functions.dates import utc_hour
from shopdex.functions.text import clean, strip
from shopdex.listings.cleaning import (
    filter_valid_rows,
    clean_listing,
    deduplicate_complete_records,
)
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import last_per_key, skew_aware_join
from shopdex.operators.ordered import with_previous_value
from shopdex.sources.tables import LISTING_COLUMNS
from shopdex.sources.workspace import materialize

# Feed field names for each listing column, in priority order.
FIELD_ALIASES = {
    "name": ("name", "business_name", "retailer_name", "dispensary_name"),
    "street": ("address", "street_address", "location_address", "site_address"),
    "city": ("city", "municipality", "town"),
    "state": ("state", "st"),
    "zip": ("zip", "zipcode", "postal_code"),
    "phone": ("phone", "phone_number", "telephone"),
    "website": ("website", "website_url", "url"),
}

# Some feeds nest the address in an object: its key, and its field for each listing column.
LOCATION_KEY = "location"
LOCATION_FIELDS = {"street": "address", "city": "city", "state": "state", "zip": "zip"}

# Maximum records a portal returns per request; a pull of this size is probably truncated.
PORTAL_ROW_LIMIT = 5000

UNREADABLE_REASONS = ("no_body", "open_quote")

_PULL_COLUMNS = ("pull_id", "feed", "json_status", "csv_status", "record_count")


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed, with a ``reason`` column."""
    has_text = F.coalesce(F.col("body").rlike(r"[^\r\n\x{feff}]"), F.lit(False))
    reason = F.when(~has_text, "no_body").when(
        records.has_unclosed_quote("body"), "open_quote"
    )
    return files.withColumn("reason", reason).where("reason IS NOT NULL")


def parse_csv_listings(files: DataFrame) -> DataFrame:
    """Parse CSV files into cleaned listing rows, keyed by ``file_id`` and ``row_no``."""
    lines = with_columns_evaluated_once(
        files.select("file_id", "body"), lines=records.split_csv_records("body")
    )
    with_header = with_columns_evaluated_once(
        lines, backwards=F.reverse(_parse_header("lines"))
    )
    indexed_records = F.posexplode(_data("lines")).alias("place", "record")
    rows = with_header.select("file_id", "backwards", indexed_records)
    return clean_listing(
        with_columns_evaluated_once(
            rows, values=records.csv_values(F.col("record"))
        ).select(
            "file_id",
            (F.col("place") + 1).alias("row_no"),
            *[_get_field(name).alias(name) for name in LISTING_COLUMNS],
        )
    )


def _parse_header(lines_col: str) -> Column:
    return F.transform(
        records.csv_values(F.get(lines_col, 0)), lambda name: F.lower(strip(name))
    )


def _data(lines_col: str) -> Column:
    return F.slice(lines_col, 2, F.greatest(F.array_size(lines_col), F.lit(0)))


def _get_field(name: Column | str) -> Column:
    return records.field("backwards", "values", name)


def _parse_pull_bodies(pulls: DataFrame) -> DataFrame:
    """Split each pull into raw ``records``, trying JSON then CSV. ``form`` is the format used."""
    json_records = F.when(
        F.col("json_status") == 200, records.parse_json_records("json_body")
    )
    needs_csv = F.isnull("objects") & (F.col("csv_status") == 200)
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(pulls, objects=json_records),
        lines=F.when(needs_csv, records.split_csv_records("csv_body")),
    )
    body_format = F.when(F.isnotnull("objects"), "json").when(
        F.array_size("lines") > 0, "csv"
    )
    return parsed.select(
        *[
            column
            for column in pulls.columns
            if column not in ("json_body", "csv_body")
        ],
        body_format.alias("form"),
        _parse_header("lines").alias("header"),
        F.coalesce("objects", _data("lines"), F.array()).alias("records"),
    )


def _explode_records(parsed_pulls: DataFrame) -> DataFrame:
    """Explode pulls into one row per record, with its field names and raw ``values``.

    ``backwards`` holds the lowercased field names in reverse order. An empty pull yields one row
    with a null ``record_no``.
    """
    with_count = parsed_pulls.withColumn("record_count", F.array_size("records"))
    rows = with_count.select(
        "*", F.posexplode_outer("records").alias("place", "record")
    )
    is_json = F.col("form") == "json"
    record = F.col("record")
    with_json_fields = with_columns_evaluated_once(
        rows.drop("records"), members=F.when(is_json, records.parse_json_fields(record))
    )
    keys = F.transform("members.key", lambda key: F.lower(records.json_scalar(key)))
    return with_columns_evaluated_once(
        with_json_fields,
        record_no=F.col("place") + 1,
        backwards=F.reverse(F.when(is_json, keys).otherwise(F.col("header"))),
        values=F.when(is_json, F.col("members.value")).otherwise(
            records.csv_values(record)
        ),
    )


def parse_pulls(pulls: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Parse pulls into records with pull status, resolving aliases to cleaned listing columns.

    An empty pull also yields one row, so a single parse serves both ``filter_feed_records`` and
    ``find_problem_pulls``.
    """
    is_json = F.col("form") == "json"
    values = F.col("values")
    rows = with_columns_evaluated_once(
        _explode_records(_parse_pull_bodies(pulls)),
        location=F.when(is_json, records.parse_json_fields(_get_field(LOCATION_KEY))),
        values=F.when(is_json, F.transform(values, records.json_scalar)).otherwise(
            values
        ),
    )

    def resolve_column(column: str) -> Column:
        aliases = F.lit(list(FIELD_ALIASES[column]))
        alias_values = F.transform(aliases, lambda alias: clean(_get_field(alias)))
        candidates = [F.get(F.array_compact(alias_values), 0)]
        if column in LOCATION_FIELDS:
            candidates.append(
                clean(records.get_json_field("location", LOCATION_FIELDS[column]))
            )
        if column == "state":
            candidates.append(F.lit(state))
        return F.coalesce(*candidates)

    listing = with_columns_evaluated_once(
        rows, **{column: resolve_column(column) for column in FIELD_ALIASES}
    )
    return listing.select(*_PULL_COLUMNS, "record_no", "form", *FIELD_ALIASES)


def filter_feed_records(parsed_pulls: DataFrame) -> DataFrame:
    """Return the records from ``parse_pulls``, dropping the placeholder rows of empty pulls."""
    columns = ["pull_id", "record_no", "form", "feed", *FIELD_ALIASES]
    return parsed_pulls.where("record_no IS NOT NULL").select(*columns)


def find_problem_pulls(parsed_pulls: DataFrame) -> DataFrame:
    """Return pulls from ``parse_pulls`` that failed in both formats or hit the portal row limit."""
    at_limit = F.col("record_no") == PORTAL_ROW_LIMIT
    problem = F.when(F.isnull("form"), "failed").when(at_limit, "at_limit")
    return parsed_pulls.select(*_PULL_COLUMNS, problem.alias("problem")).where(
        "problem IS NOT NULL"
    )


def build_feed_listing(feed_records: DataFrame) -> DataFrame:
    """Keep each pull's first record per name and street; flag incomplete records with a reason."""
    listing = feed_records.withColumnRenamed("feed", "source")
    return deduplicate_complete_records(
        listing.select("pull_id", "record_no", *LISTING_COLUMNS),
        within=["pull_id"],
        alike=["name", "street"],
        order=["record_no"],
    )


def get_current_feed_rows(pulls: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Return the valid rows from each feed's latest pull that has any.

    Parsing is expensive, so older pulls are only parsed when a feed's latest has no valid rows.
    """
    order = ["pulled_at", "pull_id"]
    pull_log = pulls.select("feed", *order)

    def parse_valid_rows(selected_pulls: DataFrame) -> DataFrame:
        parsed = parse_pulls(
            skew_aware_join(pulls, selected_pulls, ["pull_id"], "semi"), state
        )
        return materialize(
            filter_valid_rows(build_feed_listing(filter_feed_records(parsed)))
        )

    latest_rows = parse_valid_rows(last_per_key(pull_log, ["feed"], order))
    covered_feeds = latest_rows.selectExpr("source AS feed").distinct()
    older_rows = parse_valid_rows(
        skew_aware_join(pull_log, covered_feeds, ["feed"], "anti")
    )
    valid_pulls = skew_aware_join(
        pull_log, older_rows.select("pull_id").distinct(), ["pull_id"], "semi"
    )
    fallback_rows = skew_aware_join(
        older_rows, last_per_key(valid_pulls, ["feed"], order), ["pull_id"], "semi"
    )
    return latest_rows.unionByName(fallback_rows)


def detect_schema_drift(pulls: DataFrame) -> DataFrame:
    """Return the fields added or removed in each pull since its feed's previous non-empty pull."""
    # A pull's field names come from a single document, which bounds the size of the collected set.
    fields = (
        _explode_records(_parse_pull_bodies(pulls).where("size(records) > 0"))
        .select(
            "feed",
            "pulled_at",
            "pull_id",
            F.explode_outer("backwards").alias("field_name"),
        )
        .groupBy("feed", "pulled_at", "pull_id")
        .agg(F.collect_set("field_name").alias("fields"))
    )
    order = ["pulled_at", "pull_id"]
    with_previous = with_previous_value(
        fields, ["feed"], order, utc_hour("pulled_at"), F.struct("pull_id", "fields")
    )
    changed_fields = F.concat(
        F.array_except("fields", "previous.fields"),
        F.array_except("previous.fields", "fields"),
    )
    is_added = F.array_contains("fields", F.col("field_name"))
    known_fields = [
        LOCATION_KEY,
        *(alias for aliases in FIELD_ALIASES.values() for alias in aliases),
    ]
    return with_previous.withColumn("field_name", F.explode(changed_fields)).select(
        "pull_id",
        "field_name",
        "feed",
        F.col("previous.pull_id").alias("previous_pull_id"),
        F.when(is_added, "added").otherwise("removed").alias("change_kind"),
        F.col("field_name").isin(known_fields).alias("is_known"),
    )
