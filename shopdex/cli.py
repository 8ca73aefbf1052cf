"""Command-line interface for running a job from ``shopdex.plans``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopdex import plans
from shopdex.session import build_session
from shopdex.sources.runs import Run
from shopdex.sources.tables import TABLE_SETTING_PREFIX, Tables

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public functions of the ``shopdex.plans`` modules, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            continue
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module_info.name and not name.startswith("_"):
                jobs_by_name[name] = job
    return jobs_by_name


def run_job(
    spark: SparkSession, job: Job, data_dir: str, out_dir: str, **options: Any
) -> None:
    """Run a job. If it takes no ``out_dir``, write its output as the ``result`` stage."""
    if "out_dir" in inspect.signature(job).parameters:
        job(spark, data_dir, out_dir=out_dir, **options)
        return
    with Run(job.__name__, Tables(spark, data_dir), out_dir, **options) as run:
        run.table("result", lambda: job(spark, data_dir, **options))


def main(arguments: Sequence[str] | None = None) -> None:
    available_jobs = jobs()
    args = _build_parser(available_jobs).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shopdex").setLevel(logging.INFO)
    spark = build_session(
        args.job, {TABLE_SETTING_PREFIX + name: path for name, path in args.table}
    )
    options = {name: _parse_option_value(raw_value) for name, raw_value in args.set}
    run_job(spark, available_jobs[args.job], args.data_dir, args.out_dir, **options)


def _build_parser(known: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = [
        f"  {name:26}{job.__doc__.splitlines()[0]}" for name, job in known.items()
    ]
    parser = argparse.ArgumentParser(
        prog="shopdex",
        description="Run one job.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=known, metavar="job")
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("out_dir", help="the folder in which each job keeps its output")
    repeatable_kwargs = {"action": "append", "default": [], "type": _assignment}
    parser.add_argument(
        "--set",
        **repeatable_kwargs,
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--table", **repeatable_kwargs, metavar="NAME=PATH", help="an input's own path"
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_option_value(text: str) -> Any:
    """Import an ``@module:name`` reference or parse JSON, falling back to the raw string."""
    if text.startswith("@"):
        return pkgutil.resolve_name(text[1:])
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
