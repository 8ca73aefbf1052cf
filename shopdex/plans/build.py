"""End-to-end directory build: harvest, find websites, enrich phones, detect menu platforms, publish."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopdex.crawl import platforms, sites
from shopdex.crawl.responses import newest_fetches
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest import lines
from shopdex.harvest.frames import ELEMENT_KEY
from shopdex.harvest.inputs import FINDER_TABLES
from shopdex.listings import history
from shopdex.listings.merging import carry_over_websites
from shopdex.operators.ordered import add_global_row_number
from shopdex.reports import progress
from shopdex.search.candidates import query_results
from shopdex.search.websites import fill_from_search
from shopdex.sources.csv_files import write_csv
from shopdex.sources.keyed_table import KeyedTable
from shopdex.sources.runs import Run, job_folder
from shopdex.sources.tables import LISTING_COLUMNS, SCHEMAS, Tables
from shopdex.sources.workspace import new_shared_path, materialize

STAGES = ("harvest", "websites", "phones", "platforms", "publish")
QUARTERS = ("2025-04-01", "2025-07-01")

_INPUT_TABLES = (*FINDER_TABLES, "search_hits", "site_fetches")
_LISTING_ROW_COLUMNS = (*ELEMENT_KEY, *LISTING_COLUMNS)
_STORED_RUN_SCHEMA = (
    f"{SCHEMAS['saved_listings']}, capture_id bigint, frame_no int, pos bigint, platform string, "
    "found_by string"
)


def directory_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build the directory end to end and return the listing from the last stage that ran.

    Rerunning with the same ``out_dir`` resumes an unfinished build, skipping completed stages.
    ``only`` runs a single stage on the latest output of its upstream stages, so a scheduler can
    run each stage as a separate task and rerun any of them later.
    """
    if only not in (None, *STAGES):
        raise ValueError(f"only must be one of {', '.join(STAGES)}")
    tables = Tables(spark, data_dir)
    tables.require(*_INPUT_TABLES)
    run = Run("directory_build", tables, out_dir, state=state)
    if only:
        run.take_over(STAGES[: STAGES.index(only)])
    return getattr(_BuildPipeline(run, tables, state), only or STAGES[-1])().drop(
        "found_by"
    )


def directory_run(
    spark: SparkSession,
    data_dir: str,
    saved_at: str,
    out_dir: str | None = None,
    backdated: bool = False,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Run one scheduled build on top of previous runs, store the result and report the changes.

    ``saved_at`` is the run's ISO timestamp, in UTC unless it includes an offset. A ``backdated``
    run reads its inputs as of that time. Websites are carried over from the runs stored under
    ``out_dir``, so only shops without one are searched for. The run is appended to ``runs``,
    merged into the ``directory`` table, and diffed against the previous run in the ``changes``
    stage. A run that is already stored is left unchanged. Returns all stored runs.
    """
    run_time = datetime.fromisoformat(saved_at)
    run_time = (
        run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)
    )
    tables = Tables(spark, data_dir, before=run_time if backdated else None)
    tables.require(*_INPUT_TABLES)
    job_dir = job_folder(spark, "directory_run", out_dir)
    load_id = f"{run_time:%Y%m%dT%H%M%S.%fZ}"
    schema = StructType.fromDDL(_STORED_RUN_SCHEMA)
    runs_table = KeyedTable(
        spark, f"{job_dir}/runs", ["row_id"], schema, append_only=True
    )

    def build_snapshot() -> DataFrame:
        previous_runs = runs_table.read().where(F.col("saved_at") < run_time)
        listing = add_global_row_number(
            _BuildPipeline(run, tables, state, previous_runs).platforms(),
            ELEMENT_KEY,
            "row_id",
        )
        max_row_id = runs_table.read().agg(F.max("row_id")).first()[0] or 0
        return listing.withColumns(
            {"row_id": F.col("row_id") + max_row_id, "saved_at": F.lit(run_time)}
        )

    with Run(
        "builds", tables, job_dir, saved_at=load_id, backdated=backdated, state=state
    ) as run:
        is_new = runs_table.upsert(load_id, build_snapshot)
        snapshot = runs_table.read_load(load_id)
        history.merge_runs(
            history.get_directory_table(snapshot, f"{job_dir}/directory"),
            load_id,
            snapshot,
        )
        run.table("changes", lambda: history.snapshot_diff(runs_table.read()))
        if is_new:
            added_count = run.counts("websites")["websites_added"]
        else:
            # An already stored run skips the stage that records this metric, so recompute it.
            added_count = snapshot.where(
                progress.WEBSITES_ADDED_METRICS["websites_added"]
            ).count()
        run.report(saved_at=run_time.isoformat(), websites_added=added_count)
    return runs_table.read().select(
        "saved_at", *_LISTING_ROW_COLUMNS, "platform", "found_by"
    )


def scheduled_directory_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Sequence[str] = QUARTERS,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Backfill a schedule by calling ``directory_run`` for each timestamp in order.

    All runs except the last are backdated. Returns one row per run and harvested shop.
    """
    out_dir, (*backfill_times, latest_time) = (
        out_dir or new_shared_path(spark, "output"),
        schedule,
    )
    for saved_at in backfill_times:
        directory_run(spark, data_dir, saved_at, out_dir, backdated=True, state=state)
    return directory_run(spark, data_dir, latest_time, out_dir, state=state)


@dataclass(frozen=True)
class _BuildPipeline:
    """One method per build stage. Each first runs its upstream stage or loads its saved output."""

    run: Run
    tables: Tables
    state: str
    saved: DataFrame | None = None

    @cached_property
    def _newest(self) -> DataFrame:
        return newest_fetches(self.tables["site_fetches"])

    def harvest(self) -> DataFrame:
        def build_listing() -> DataFrame:
            elements = self.tables["finder_elements"]
            captures = self.tables["finder_captures"]
            return lines.build_current_listing(
                elements, captures, self.tables.rules, self.state
            )

        return self.run.table(
            "harvest", build_listing, {"with_website": "website IS NOT NULL"}
        )

    def websites(self) -> DataFrame:
        listing = self.harvest()

        def fill_websites() -> DataFrame:
            results = query_results(self.tables["search_hits"], self.tables.rules)
            best_results = materialize(results.select("query_key", "best"))
            return fill_from_search(
                carry_over_websites(listing, self.saved), best_results, self.state
            )

        stage_output = self.run.table(
            "websites", fill_websites, progress.WEBSITES_ADDED_METRICS
        )
        return stage_output.select(*_LISTING_ROW_COLUMNS, "found_by")

    def phones(self) -> DataFrame:
        listing = self.websites()
        rules = self.tables.rules

        def fill_phones() -> DataFrame:
            fetches = self.tables.spread("site_fetches")
            pages = sites.followed_pages(listing, fetches, rules, newest=self._newest)
            return sites.enrich_phones(listing, materialize(pages), rules)

        return self.run.table(
            "phones", fill_phones, progress.SITE_VISIT_METRICS
        ).select(*listing.columns)

    def platforms(self) -> DataFrame:
        listing, rules = self.phones(), self.tables.rules

        def detect_platforms() -> DataFrame:
            fetches = self.tables.spread("site_fetches")
            pages = platforms.platform_pages(listing, fetches, rules, self._newest)
            return platforms.detect_platforms(listing, pages, rules)

        stage_output = self.run.table(
            "platforms", detect_platforms, progress.PLATFORMS_DETECTED_METRICS
        )
        return stage_output.select(*listing.columns, "platform")

    def publish(self) -> DataFrame:
        listing = self.platforms()

        def export_csv(path: str) -> dict:
            csv_path = f"{path}/directory_{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
            write_csv(listing, csv_path, [*LISTING_COLUMNS, "platform"])
            return {"csv": csv_path}

        self.run.stage("publish", export_csv)
        self.run.finish()
        return listing
