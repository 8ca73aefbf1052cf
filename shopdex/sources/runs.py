"""Manage the output directory of a job run.

    <out_dir>/<job>/run-000007/
        listing/        a stage, committed once it contains _stage.json
        listing_csv/
        report.json     written last: stage paths and counts

A job's current output is its latest run with a report. A rerun therefore replaces the previous
output atomically, and an interrupted run leaves it readable. No bulk deletes or renames are needed,
which object stores cannot do atomically. Only one run of a job may write to a directory at a time.
"""

import json
import logging
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopdex.sources.csv_files import write_csv
from shopdex.sources.files import Location
from shopdex.sources.tables import LISTING_COLUMNS, Tables
from shopdex.sources.workspace import new_shared_path

logger = logging.getLogger(__name__)

_REPORT_FILE = "report.json"
_SETTINGS_FILE = "settings.json"
_STAGE_FILE = "_stage.json"
_INPUT_FILES_KEY = "input_files"


def job_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Return a job's output directory, under ``out_dir`` or else a new path in shared storage."""
    return f"{out_dir or new_shared_path(spark, 'output')}/{job}"


def value_count_conditions(column: str, values: Iterable[str]) -> dict[str, str]:
    """Build the ``counts`` conditions for ``Run.table`` that count the rows with each value."""
    return {value: f"{column} = '{value}'" for value in values}


class Run:
    """A resumable job run, used as a context manager.

    If the job's latest run was interrupted, had the same settings, and none of the input tables
    the job requested have changed since, that run is resumed and its finished stages are skipped.
    """

    def __init__(
        self, job: str, tables: Tables, out_dir: str | None = None, **settings: Any
    ):
        self.spark = tables.spark
        self.job = job
        self._stages: dict[str, dict] = {}
        self._figures: dict[str, Any] = {}
        self._root = Location(self.spark, job_folder(self.spark, job, out_dir))
        run_settings = {
            "input": tables.locations(),
            **settings,
            _INPUT_FILES_KEY: tables.fingerprints(),
        }
        self.folder = _open_run(self._root, json.dumps(run_settings))
        self.name = self.folder.path.rpartition("/")[2]

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.finish()

    def finish(self) -> None:
        """Write the report, which commits this run as the job's current output."""
        report = {"job": self.job, "figures": self._figures, "stages": self._stages}
        (self.folder / _REPORT_FILE).write_text(json.dumps(report, indent=2))
        logger.info("%s finished in %s: %s", self.job, self.folder.path, self._figures)

    def report(self, **figures: Any) -> None:
        """Add metrics to the run's report."""
        self._figures.update(figures)

    def stage(self, name: str, write_fn: Callable[[str], dict | None]) -> dict:
        """Call ``write_fn`` on a new path unless the stage is finished; return its metadata."""
        if finished_stage := _find_finished_stage(self.folder, name):
            logger.info("%s: stage %s is finished already", self.job, name)
            self._stages[name] = finished_stage
        else:
            logger.info("%s: running stage %s", self.job, name)
            self._stages[name] = self._attempt(name, write_fn)
        return self._stages[name]

    def _attempt(self, name: str, write_fn: Callable[[str], dict | None]) -> dict:
        """Run a stage in a new directory, leaving the output of interrupted attempts untouched."""
        prior_attempts = len(_list_attempts(self.folder, name))
        start_time = time.monotonic()
        target = self.folder / (
            f"{name}.retry{prior_attempts}" if prior_attempts else name
        )
        details = {"path": target.path, **(write_fn(target.path) or {})}
        details["seconds"] = int(time.monotonic() - start_time)
        (target / _STAGE_FILE).write_text(json.dumps(details))
        return details

    def take_over(self, names: Sequence[str]) -> None:
        """Reuse these stages from the latest run with the same settings that finished them all."""
        for run_name in reversed(self._root.names("run-*", holding=_SETTINGS_FILE)):
            stages = [
                _find_finished_stage(self._root / run_name, name) for name in names
            ]
            if all(stages) and _read_run_settings(
                self._root / run_name
            ) == _read_run_settings(self.folder):
                for name, details in zip(names, stages):
                    self.stage(name, lambda _, details=details: details)
                return
        raise FileNotFoundError(f"{self.job} needs the output of stage {names[-1]}")

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        counts: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        keep: str = "true",
    ) -> DataFrame:
        """Run a stage that writes a Parquet table, and return the table read back from storage.

        The total row count and a count for each SQL condition in ``counts`` are collected for the
        report during the write. Rows that fail the ``keep`` filter are counted but not written.
        """

        def write_table(path: str) -> dict:
            df, observation = build_fn(), Observation()
            conditions = {"rows": "true", **(counts or {})}
            metrics = [
                F.count_if(F.expr(condition)).alias(label)
                for label, condition in conditions.items()
            ]
            df.observe(observation, *metrics).where(keep).write.partitionBy(
                *partition_by
            ).parquet(path)
            return {"schema": df.schema.json(), "counts": observation.get}

        details = self.stage(name, write_table)
        self.report(**{name: details["counts"]})
        return _read_stage(self.spark, details)

    def sift(
        self, name: str, build_fn: Callable[[], DataFrame], reasons: Sequence[str]
    ) -> DataFrame:
        """Run a stage that quarantines rows with a rejection ``reason``, and return the valid rows.

        A single pass writes the ``verdict=kept`` and ``verdict=rejected`` partitions and counts
        each reason.
        """
        verdict = F.when(F.isnull("reason"), "kept").otherwise("rejected")
        stage_df = self.table(
            name,
            lambda: build_fn().withColumn("verdict", verdict),
            {"kept": "reason IS NULL", **value_count_conditions("reason", reasons)},
            partition_by=["verdict"],
        )
        return stage_df.where("verdict = 'kept'").drop("verdict", "reason")

    def stored(self, name: str) -> DataFrame:
        """Read all rows written by one of this run's table stages."""
        return _read_stage(self.spark, self._stages[name])

    def counts(self, name: str) -> dict[str, int]:
        """Return the row counts collected while writing one of this run's table stages."""
        return self._stages[name]["counts"]

    def csv(
        self,
        name: str,
        rows: DataFrame,
        columns: Sequence[str] = LISTING_COLUMNS,
        order: Sequence[str] = (),
    ) -> str:
        """Run a stage that writes CSV files, and return their directory."""
        return self.stage(name, lambda path: write_csv(rows, path, columns, order))[
            "path"
        ]


def _list_attempts(
    run_dir: Location, name: str, holding: str | None = None
) -> list[str]:
    return run_dir.names(f"{{{name},{name}.retry*}}", holding)


def _find_finished_stage(run_dir: Location, name: str) -> dict | None:
    finished_attempts = _list_attempts(run_dir, name, holding=_STAGE_FILE)
    return (
        json.loads((run_dir / finished_attempts[0] / _STAGE_FILE).read_text())
        if finished_attempts
        else None
    )


def _read_run_settings(run_dir: Location) -> dict:
    return json.loads((run_dir / _SETTINGS_FILE).read_text()) | {_INPUT_FILES_KEY: None}


def _open_run(job_dir: Location, settings_json: str) -> Location:
    run_names = job_dir.names("run-*")
    if run_names:
        latest_run = job_dir / run_names[-1]
        is_incomplete = (latest_run / _SETTINGS_FILE).exists() and not (
            latest_run / _REPORT_FILE
        ).exists()
        if is_incomplete and (latest_run / _SETTINGS_FILE).read_text() == settings_json:
            return latest_run
    run_number = int(run_names[-1].removeprefix("run-")) + 1 if run_names else 1
    run_dir = job_dir / f"run-{run_number:06d}"
    (run_dir / _SETTINGS_FILE).write_text(settings_json)
    return run_dir


def _read_stage(spark: SparkSession, details: dict) -> DataFrame:
    schema = StructType.fromJson(json.loads(details["schema"]))
    return spark.read.schema(schema).parquet(details["path"])


def read_latest_report(spark: SparkSession, out_dir: str, job: str) -> dict:
    """Read the report of a job's latest finished run, with its ``figures`` and ``stages``."""
    job_dir = Location(spark, out_dir) / job
    finished_runs = job_dir.names("run-*", holding=_REPORT_FILE)
    if not finished_runs:
        raise FileNotFoundError(f"no finished run of {job} in {out_dir}")
    return json.loads((job_dir / finished_runs[-1] / _REPORT_FILE).read_text())


def read_latest_table(
    spark: SparkSession, out_dir: str, job: str, stage: str
) -> DataFrame:
    """Read a table stage from a job's latest finished run."""
    return _read_stage(spark, read_latest_report(spark, out_dir, job)["stages"][stage])
