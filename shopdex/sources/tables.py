"""Landed input tables and their declared schemas."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopdex.functions import ColumnOrName
from shopdex.sources.files import Location
from shopdex.sources.host_rules import HostRules

# Listing columns in their published order. All are strings, because schema inference would turn
# the zip code 07304 into 7304.0.
LISTING_COLUMNS = (
    "name",
    "street",
    "city",
    "state",
    "zip",
    "website",
    "phone",
    "source",
)
_LISTING_SCHEMA = ", ".join(f"{column} string" for column in LISTING_COLUMNS)

SCHEMAS = {
    "listings": f"listing_id bigint, {_LISTING_SCHEMA}",
    "saved_listings": f"row_id bigint, saved_at timestamp, {_LISTING_SCHEMA}",
    "curated_listings": (
        "curated_id bigint, name string, street string, city string, state string, zip string, "
        "shop_type string, remark string, website string"
    ),
    "reviewed_pairs": "pair_id bigint, left_id bigint, right_id bigint, same_shop boolean",
    "listing_files": "file_id bigint, file_name string, landed_at timestamp, body string",
    "feed_pulls": (
        "pull_id bigint, feed string, pulled_at timestamp, json_status int, json_body string, "
        "csv_status int, csv_body string"
    ),
    "finder_captures": (
        "capture_id bigint, url string, captured_at timestamp, "
        "switches array<struct<caption: string, pressed: boolean>>"
    ),
    "finder_elements": (
        "capture_id bigint, frame_no int, pos bigint, tag string, line string, href string"
    ),
    "detail_panels": (
        "capture_id bigint, frame_no int, marker_pos bigint, panel_no int, html string"
    ),
    "search_hits": (
        "search_id bigint, query_text string, searched_at timestamp, layout string, pos int, "
        "href string, title string"
    ),
    "site_fetches": (
        "fetch_id bigint, url string, host string, fetched_at timestamp, status int, "
        "final_url string, elapsed_ms int, html string"
    ),
    "host_rules": "rule_id bigint, list_name string, fragment string, platform string",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
}

TABLE_SETTING_PREFIX = "spark.shopdex.table."
PARSE_TASKS_SETTING = "spark.shopdex.parseTasks"

# The event-time column of each log table.
_EVENT_TIME_COLUMNS = {
    "finder_captures": "captured_at",
    "search_hits": "searched_at",
    "site_fetches": "fetched_at",
}


class Tables:
    """Reader for a folder with one ``<table>.parquet`` file or folder per input table.

    Set ``spark.shopdex.table.<table>`` to override a table's path, for example with the output of
    an upstream job. If ``before`` is set, only earlier captures, searches and fetches are read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, before: datetime | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.before = before
        self._used: set[str] = set()

    def path(self, name: str) -> str:
        return self.spark.conf.get(
            TABLE_SETTING_PREFIX + name, f"{self.folder}/{name}.parquet"
        )

    def locations(self) -> dict[str, str]:
        return {name: self.path(name) for name in SCHEMAS}

    def fingerprints(self) -> dict[str, list[int] | None]:
        """Return the current file fingerprint of each table requested so far."""
        return {
            n: Location(self.spark, self.path(n)).fingerprint()
            for n in sorted(self._used)
        }

    def require(self, *names: str) -> None:
        """Fail fast if any of the tables is missing."""
        self._used.update(names)
        missing = [
            name for name in names if not Location(self.spark, self.path(name)).exists()
        ]
        if missing:
            raise FileNotFoundError(
                f"missing input in {self.folder}: {', '.join(missing)}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        columns = StructType.fromDDL(SCHEMAS[name]).names
        df = (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self.path(name))
            .selectExpr(*columns)
        )
        if self.before and name in _EVENT_TIME_COLUMNS:
            return df.where(df[_EVENT_TIME_COLUMNS[name]] < self.before)
        return df

    def get(self, name: str) -> DataFrame | None:
        """Read an optional table, returning None if it is missing."""
        self._used.add(name)
        return self[name] if Location(self.spark, self.path(name)).exists() else None

    def spread(self, name: str, *partition_cols: ColumnOrName) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning it only if configured to.

        A scan cannot split a row group. For inputs with too few row groups, set
        ``spark.shopdex.parseTasks`` to shuffle such tables into that many partitions first, by
        ``partition_cols`` or, by default, their first column.
        """
        df = self[name]
        num_tasks = self.spark.conf.get(PARSE_TASKS_SETTING, None)
        return (
            df.repartition(int(num_tasks), *(partition_cols or df.columns[:1]))
            if num_tasks
            else df
        )

    @cached_property
    def rules(self) -> HostRules:
        return HostRules.from_table(self["host_rules"])
