"""Tests for run directories, keyed tables, the archive, CSV I/O, JDBC and shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shopdex.sources import workspace
from shopdex.sources.archive import append_to_archive, read_archive
from shopdex.sources.csv_files import read_csv_in_order, write_csv
from shopdex.sources.database import Database
from shopdex.sources.files import Location
from shopdex.sources.host_rules import MAX_RULES, HostRules
from shopdex.sources.keyed_table import KeyedTable
from shopdex.sources.runs import Run, read_latest_report, read_latest_table
from shopdex.sources.tables import Tables
from tests.support import SimulatedCrash, assert_same_rows, stop, collect_tuples


def with_write_failure(df):
    """Return a DataFrame that raises an error after its write has started."""
    return df.where(F.assert_true(F.col(df.columns[0]) < 0).isNull())


def test_failed_run_resumes_and_leaves_previous_output_readable(spark, tmp_path):
    tables = Tables(spark, "input")
    out_dir = str(tmp_path)
    with Run("job", tables, out_dir) as run:
        run.table("first", lambda: spark.range(1))
    with pytest.raises(Exception, match="is not true"), Run(
        "job", tables, out_dir
    ) as run:
        run.table("first", lambda: spark.range(5), {"odd": "id % 2 = 1"})
        run.table("second", lambda: with_write_failure(spark.range(9)))
    assert read_latest_table(spark, out_dir, "job", "first").count() == 1

    with Run("job", tables, out_dir) as run:
        run.table("first", stop)
        run.table("second", lambda: spark.range(0))
    metrics = read_latest_report(spark, out_dir, "job")["figures"]
    assert metrics == {"first": {"rows": 5, "odd": 2}, "second": {"rows": 0}}


def test_failed_run_is_not_resumed_with_different_settings(spark, tmp_path):
    tables = Tables(spark, "input")
    with pytest.raises(SimulatedCrash), Run(
        "job", tables, str(tmp_path), state="NJ"
    ) as run:
        run.table("rows", lambda: spark.range(1))
        stop()
    with Run("job", tables, str(tmp_path), state="PA") as run:
        assert run.table("rows", lambda: spark.range(2)).count() == 2


@pytest.mark.parametrize("compact_after", [2, 16])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, compact_after):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key int, value string")

    table = KeyedTable(spark, str(tmp_path), ["key"], make_df().schema, compact_after)
    # Each entry holds a load's changes ("gone" marks a delete) and the expected rows afterwards.
    versions = [
        ([(1, "a"), (2, "b")], [(1, "a"), (2, "b")]),
        ([(1, None), (3, "c")], [(1, None), (2, "b"), (3, "c")]),
        ([(1, "gone"), (2, "gone")], [(3, "c")]),
        ([(2, "d")], [(2, "d"), (3, "c")]),
    ]
    for load_index, (changed_rows, expected) in enumerate(versions):
        with pytest.raises(Exception, match="is not true"):
            table.upsert(
                f"load{load_index}", lambda: with_write_failure(make_df((9, "lost")))
            )
        changes_df = make_df(*changed_rows).selectExpr(
            "*", "value <=> 'gone' AS removed"
        )
        assert table.upsert(
            f"load{load_index}", lambda changes_df=changes_df: changes_df
        )
        assert_same_rows(collect_tuples(table.read()), expected)

    assert not table.upsert("load0", stop)
    assert collect_tuples(table.read_load("load3")) == [(2, "d")]
    assert collect_tuples(
        table.read(matching=make_df((1, ""), (3, "")).select("key"))
    ) == [(3, "c")]
    assert bool(table.obsolete_folders()) == (compact_after == 2)


def test_single_row_upsert_reads_and_compacts_only_its_bucket(spark, tmp_path):
    df = spark.range(200).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(spark, str(tmp_path), ["key"], df.schema, compact_after=1)
    table.upsert("all", lambda: df)
    files_before = set(table.read().inputFiles())
    single_row_df = df.where("key = 7")
    table.upsert(
        "one", lambda: table.read(matching=single_row_df).withColumn("value", F.lit(1))
    )
    (bucket_file,) = table.read(matching=single_row_df).inputFiles()
    assert len(files_before) == 8 and set(table.read().inputFiles()) - files_before == {
        bucket_file
    }
    assert_same_rows(
        collect_tuples(table.read()), [(key, int(key == 7)) for key in range(200)]
    )


def test_archive_deduplicates_fetches_across_overlapping_appends(
    spark, awkward_dir, tmp_path
):
    fetches_df = Tables(spark, awkward_dir)["site_fetches"]
    archive_dir = tmp_path / "archive"
    for batch_df in (
        fetches_df.limit(0),
        fetches_df.where("status = 200"),
        fetches_df,
        fetches_df,
    ):
        append_to_archive(batch_df, str(archive_dir))
    archived_df = read_archive(spark, str(archive_dir)).drop("fetch_date")
    assert_same_rows(collect_tuples(archived_df), set(collect_tuples(fetches_df)))
    assert (archive_dir / "fetch_date=2024-12-31").is_dir()


def test_csv_round_trip_preserves_values_and_order(spark, tmp_path):
    values = [
        'a,"b"',
        "back\\",
        '\\"',
        "two\r\nlines\n.",
        "lone\rreturn",
        "#1",
        "007",
        "é🌿",
        None,
    ]
    rows = [(n + 1, values[n % 9], values[n // 9 % 9]) for n in range(200)]
    df = spark.createDataFrame(rows, "n long, a string, b string").repartition(4)
    write_csv(df, str(tmp_path / "csv"), ["a", "b"], order=["n"])
    assert_same_rows(
        collect_tuples(read_csv_in_order(spark, str(tmp_path / "csv"), ["a", "b"])),
        rows,
    )


def test_database_load_replaces_rows_and_retries_after_duplicate_writes(
    spark, monkeypatch
):
    database = Database.from_session(spark)
    database.replace_rows("numbers", spark.range(50))
    original_staged = Database._staged
    copies_per_attempt = iter([2, 1, 2, 2, 2])

    def stage_with_retried_tasks(self, rows, table):
        return original_staged(
            self, rows.union(rows) if next(copies_per_attempt) == 2 else rows, table
        )

    monkeypatch.setattr(Database, "_staged", stage_with_retried_tasks)
    database.replace_rows("numbers", spark.range(3))
    with pytest.raises(RuntimeError, match="did not give 7 rows"):
        database.replace_rows("numbers", spark.range(7))
    assert_same_rows(collect_tuples(database.read("numbers", "id")), [(0,), (1,), (2,)])


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "spark://local:7077"]
)
def test_cluster_requires_checkpoint_dir_and_jdbc_url(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=sc, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(cluster_session)


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        file_path = Path.from_uri(workspace.materialize(spark.range(3)).inputFiles()[0])
        assert (
            file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file_path.exists()
        )
    assert not file_path.exists()


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).temporary_folder():
        pass
    assert tmp_path.exists()


def test_rejects_too_many_host_rules(spark):
    rules_df = spark.range(MAX_RULES + 1).selectExpr(
        "id AS rule_id",
        "'social' AS list_name",
        "string(id) AS fragment",
        "'' AS platform",
    )
    with pytest.raises(ValueError, match="at most"):
        HostRules.from_table(rules_df)
