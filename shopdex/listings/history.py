"""Track shop additions, changes and removals across saved runs, keyed by ``source`` and ``saved_at``.

Rows are aggregated to one per run, or one per shop and run, before any window function is applied.
Window partition size is therefore bounded by the number of runs, however many rows a source or a
shop has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.listings.cleaning import city_key, clean_listing_with_key
from shopdex.operators.keyed import last_per_key, skew_aware_join, top_n_per_key
from shopdex.sources.keyed_table import KeyedTable
from shopdex.sources.workspace import materialize

SHOP_KEY = ("source", "match_key")
RUN_KEY = ("source", "saved_at")
_LOCATION_COLUMNS = ("name", "street", "city", "state", "zip")
_CONTACT_COLUMNS = ("website", "phone")


def clean_saved(snapshots: DataFrame) -> DataFrame:
    """Clean saved rows and add their match key. ``source`` is part of the run key and is left unchanged."""
    return clean_listing_with_key(snapshots, [*_LOCATION_COLUMNS, *_CONTACT_COLUMNS])


def _clean_named_rows(snapshots: DataFrame) -> DataFrame:
    return clean_saved(snapshots).where("name IS NOT NULL")


def _get_distinct_runs(snapshots: DataFrame) -> DataFrame:
    return _clean_named_rows(snapshots).select(*RUN_KEY).distinct()


def get_next_runs(rows: DataFrame) -> DataFrame:
    """Return the distinct runs, with the timestamp of the source's next run as ``next_at``."""
    source_window = Window.partitionBy("source").orderBy("saved_at")
    return (
        rows.select(*RUN_KEY)
        .distinct()
        .withColumn("next_at", F.lead("saved_at").over(source_window))
    )


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Return the shops added, removed or changed between the last two runs of each source."""
    latest_runs = top_n_per_key(
        _get_distinct_runs(snapshots), ["source"], [F.desc("saved_at")], 2, "age"
    )
    counted_runs = latest_runs.withColumn(
        "runs", F.count("*").over(Window.partitionBy("source"))
    )
    rows = skew_aware_join(
        _clean_named_rows(snapshots), counted_runs.where("runs = 2"), RUN_KEY, "inner"
    )

    def contact_in_run(run_rank: int) -> Column:
        return F.max_by(
            F.struct(*_CONTACT_COLUMNS),
            F.when(F.col("age") == run_rank, F.col("row_id")),
        )

    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        rows.groupBy("match_key", "source")
        .agg(contact_in_run(2).alias("old"), contact_in_run(1).alias("new"))
        .where("NOT old <=> new")
        .select(
            *SHOP_KEY,
            change_kind.alias("change_kind"),
            *[
                F.col(f"{side}.{c}").alias(f"{side}_{c}")
                for c in _CONTACT_COLUMNS
                for side in ("old", "new")
            ],
        )
    )


def build_contact_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per shop and span of consecutive runs with the same contacts."""
    rows = _clean_named_rows(snapshots).select(
        *SHOP_KEY, "saved_at", "row_id", F.struct(*_CONTACT_COLUMNS).alias("contact")
    )
    with_next_run = skew_aware_join(
        rows, get_next_runs(_clean_named_rows(snapshots)), RUN_KEY
    )
    observations = last_per_key(with_next_run, [*SHOP_KEY, "saved_at"], ["row_id"])

    shop_window = Window.partitionBy("match_key", "source").orderBy("saved_at")
    expected = F.lag(F.struct(F.col("next_at").alias("saved_at"), "contact")).over(
        shop_window
    )
    is_new_version = ~expected.eqNullSafe(F.struct("saved_at", "contact"))
    return (
        observations.withColumn("start", F.when(is_new_version, F.col("saved_at")))
        .withColumn("valid_from", F.max("start").over(shop_window))
        .groupBy("match_key", "source", "valid_from", "contact")
        .agg(
            F.max_by("next_at", "saved_at").alias("valid_to"),
            F.count("*").alias("runs"),
        )
        .select(*SHOP_KEY, "valid_from", "valid_to", "contact.*", "runs")
    )


def compute_shop_lifetimes(snapshots: DataFrame) -> DataFrame:
    """Return each shop's ``city``, ``first_seen`` and ``left_at`` (the run after it was last seen)."""
    shops = last_per_key(
        _clean_named_rows(snapshots).select(
            *SHOP_KEY, "saved_at", "row_id", city_key().alias("city")
        ),
        SHOP_KEY,
        ["saved_at", "row_id"],
        first_seen=F.min("saved_at"),
    )
    with_next_run = skew_aware_join(
        shops, get_next_runs(_clean_named_rows(snapshots)), RUN_KEY
    )
    return with_next_run.select("city", "first_seen", F.col("next_at").alias("left_at"))


def split_into_loads(snapshots: DataFrame, loads: int) -> dict[str, DataFrame]:
    """Split all rows into loads covering equal-length ``saved_at`` intervals, oldest first.

    Load names include a checksum of the row ids. If new rows arrive after an interruption, the
    loads get new names, so none is mistaken for one that has already been committed.
    """
    saved_micros = F.unix_micros("saved_at")
    stats = snapshots.agg(
        F.min(saved_micros), F.max(saved_micros), F.hex(F.bit_xor(F.xxhash64("row_id")))
    )
    min_micros, max_micros, checksum = stats.first()
    if min_micros is None:
        return {}
    interval_micros = (max_micros - min_micros) // loads + 1

    def filter_interval(start: int) -> DataFrame:
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval_micros - 1)
        )
        return snapshots.where(F.col("saved_at").between(*bounds))

    starts = enumerate(range(min_micros, max_micros + 1, interval_micros), start=1)
    return {
        f"{checksum}.{load_number}": filter_interval(start)
        for load_number, start in starts
    }


def to_shop_states(snapshots: DataFrame) -> DataFrame:
    """Convert each row with a name to a single-observation shop state, with ``active`` left null.

    Values are versioned by their row's timestamp and id, which makes merging states
    order-independent and idempotent.
    """

    def versioned_struct(*columns: str) -> Column:
        return F.struct("saved_at", "row_id", *columns)

    return _clean_named_rows(snapshots).select(
        *SHOP_KEY,
        versioned_struct(*_LOCATION_COLUMNS).alias("place"),
        *[
            F.when(F.isnotnull(c), versioned_struct(c)).alias(c)
            for c in _CONTACT_COLUMNS
        ],
        F.col("saved_at").alias("first_seen"),
        F.lit(None).cast("boolean").alias("active"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge to one state per shop, using the latest non-null values so a blank never overwrites a contact.

    ``active`` is preserved only for shops with no new rows.
    """
    latest_values = [
        F.max(column).alias(column) for column in ("place", *_CONTACT_COLUMNS)
    ]
    active = F.when(F.count("active") == F.count("*"), F.bool_and("active"))
    return (
        states.groupBy("match_key", "source")
        .agg(
            *latest_values,
            F.min("first_seen").alias("first_seen"),
            active.alias("active"),
        )
        .select(*states.columns)
    )


def changed_states(merged: DataFrame) -> DataFrame:
    """Set ``active`` and return the states that are new, updated or no longer active.

    A shop is active if it appears in the latest run of its source.
    """
    latest_runs = merged.groupBy("source").agg(
        F.max("place.saved_at").alias("newest_run")
    )
    is_active = F.col("place.saved_at") == F.col("newest_run")
    return (
        skew_aware_join(merged, latest_runs, ["source"])
        .where(~is_active.eqNullSafe(F.col("active")))
        .withColumn("active", is_active)
        .drop("newest_run")
    )


def get_directory_table(snapshots: DataFrame, folder: str) -> KeyedTable:
    """Return the target table of shop states, with its schema derived from ``snapshots``."""
    schema = to_shop_states(snapshots).schema
    return KeyedTable(
        snapshots.sparkSession, folder, SHOP_KEY, schema, bucket_by=["source"]
    )


def merge_runs(directory: KeyedTable, load_id: str, snapshots: DataFrame) -> None:
    """Upsert complete runs into the directory table, reading only the stored rows for their sources."""

    def compute_changes() -> DataFrame:
        merged = merge_states(
            to_shop_states(snapshots).unionByName(directory.read(matching=snapshots))
        )
        return changed_states(materialize(merged))

    directory.upsert(load_id, compute_changes)


def states_to_directory(states: DataFrame) -> DataFrame:
    """Flatten stored shop states into directory rows."""
    return states.select(
        *SHOP_KEY,
        *[f"place.{column}" for column in _LOCATION_COLUMNS],
        *[f"{column}.{column}" for column in _CONTACT_COLUMNS],
        "first_seen",
        F.col("place.saved_at").alias("last_seen"),
        "active",
    )
