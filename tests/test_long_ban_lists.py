"""Website selection is the same whether ban rules are inlined in the plan or kept as a table."""

import shutil

import pytest

from shopdex.cli import jobs
from shopdex.search.candidates import query_results
from shopdex.sources.host_rules import MAX_RULES, SEARCH_BAN, HostRule, HostRules
from shopdex.sources.tables import Tables
from tests.support import (
    add_file,
    assert_matches_job_sql,
    assert_same_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def many_bans_dir(awkward_dir, tmp_path_factory):
    data_dir = shutil.copytree(awkward_dir, tmp_path_factory.mktemp("bans") / "tables")
    fragments = [
        *(f"spam{number}.example" for number in range(2 * MAX_RULES)),
        "fern",
        "1.",
    ]
    rules = [
        HostRule(1000 + n, SEARCH_BAN, text)._asdict()
        for n, text in enumerate(fragments)
    ]
    add_file(data_dir, "host_rules", rules)
    return str(data_dir)


@pytest.mark.parametrize("job", ["search_candidates", "directory_build"])
def test_job_handles_ban_list_too_large_to_inline(spark, many_bans_dir, job):
    assert (
        assert_matches_job_sql(jobs()[job](spark, many_bans_dir), many_bans_dir, job)
        > 0
    )


def test_inline_matching_raises_for_table_backed_bans(spark, many_bans_dir):
    rules = Tables(spark, many_bans_dir).rules
    assert rules.fragments("directory")
    for match_fn in (
        lambda: rules.match("host", SEARCH_BAN),
        lambda: rules.match_any("host"),
    ):
        with pytest.raises(ValueError, match=SEARCH_BAN):
            match_fn()


def test_empty_fragment_bans_every_host_inline_or_table_backed(spark, awkward_dir):
    hits = Tables(spark, awkward_dir)["search_hits"]
    inline_rules = HostRules([HostRule(1, SEARCH_BAN, "")])
    table_rules = HostRules([], spark.sql("SELECT '' AS fragment"))
    results = (query_results(hits, rules) for rules in (inline_rules, table_rules))
    columns = "query_key", "string(bans)", "best"
    assert_same_rows(*(collect_tuples(df.selectExpr(*columns)) for df in results))
