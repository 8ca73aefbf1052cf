"""Tests for the command-line interface."""

import pytest

from shopdex import cli
from shopdex.sources.runs import read_latest_report, read_latest_table
from tests.support import collect_tuples, write_tables


@pytest.fixture
def main(spark, monkeypatch):
    """Return ``cli.main`` with an isolated session so its config does not leak into other tests."""

    def build_isolated_session(_, settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    monkeypatch.setattr(cli, "build_session", build_isolated_session)
    return cli.main


def test_help_lists_every_job(main, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in cli.jobs())


def test_job_output_can_be_used_as_downstream_input(spark, main, tmp_path):
    shop = {"name": "Fern", "city": "Dell", "zip": "7304.0"}
    data_dir = write_tables(
        tmp_path, listings=[{**shop, "listing_id": n} for n in (1, 2)]
    )
    out_dir = str(tmp_path / "out")
    main(["listings_dedupe", data_dir, out_dir])
    deduped_path = read_latest_report(spark, out_dir, "listings_dedupe")["stages"][
        "result"
    ]["path"]
    main(
        [
            "listings_standardize",
            data_dir,
            out_dir,
            f"--table=listings={deduped_path}",
            "--set=state=PA",
        ]
    )
    result_df = read_latest_table(spark, out_dir, "listings_standardize", "result")
    assert collect_tuples(result_df.select("listing_id", "state", "zip")) == [
        (1, "PA", "07304")
    ]
