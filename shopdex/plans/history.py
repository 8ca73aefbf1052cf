"""Jobs that track shops across scheduled runs."""

from pyspark.sql import DataFrame, SparkSession

from shopdex.listings import history, identity
from shopdex.sources.runs import Run, job_folder
from shopdex.sources.tables import Tables

BACKLOG_LOADS = 3


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last two runs of each source.

    One row per shop that was added or removed, or whose website or phone changed. A renamed shop
    appears as one removal and one addition.
    """
    return history.snapshot_diff(Tables(spark, data_dir)["saved_listings"])


def listing_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each shop's website and phone.

    One row per version, valid from one run until a later one. A version is also closed when the
    shop is missing from a run.
    """
    tables = Tables(spark, data_dir)
    saved_listings = tables["saved_listings"]
    with Run("listing_history", tables, out_dir) as run:
        metrics = {"current": "valid_to IS NULL"}
        return run.table(
            "history", lambda: history.build_contact_history(saved_listings), metrics
        )


def shop_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each shop a stable ID across runs, so a rename is not seen as a closure and an opening.

    One row per source and match key, with the ``shop_id`` shared by all keys of a shop. The
    ``renames`` stage lists each rename with its run and the lower-cased old and new names.
    """
    tables = Tables(spark, data_dir)
    saved_listings = tables["saved_listings"]
    with Run("shop_lineage", tables, out_dir) as run:
        observations = run.table(
            "sightings", lambda: identity.sightings(saved_listings)
        )
        renames = run.table("renames", lambda: identity.renames(observations))
        metrics = {"renamed": "renames > 0"}
        return run.table(
            "identities", lambda: identity.identities(observations, renames), metrics
        )


def daily_refresh_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = BACKLOG_LOADS,
) -> DataFrame:
    """Upsert the saved runs into the shop directory table, and flag shops that are no longer listed.

    The table under ``out_dir`` persists between calls, so ``data_dir`` only needs to contain the
    new runs. They are merged oldest first, in at most ``loads`` batches of whole runs. The result
    is the same if runs arrive late or are replayed.
    """
    tables = Tables(spark, data_dir)
    saved_listings = tables["saved_listings"]
    job_dir = job_folder(spark, "daily_refresh_upsert", out_dir)
    directory_table = history.get_directory_table(
        saved_listings, f"{job_dir}/directory"
    )
    with Run("loads", tables, job_dir, loads=loads) as run:
        run.table(
            "nameless_rows",
            lambda: history.clean_saved(saved_listings).where("name IS NULL"),
        )
        for load_name, rows in history.split_into_loads(saved_listings, loads).items():
            history.merge_runs(directory_table, f"{run.name}.{load_name}", rows)
    return history.states_to_directory(directory_table.read())
