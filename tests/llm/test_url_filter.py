"""Tests for URL filtering, using brute-force matching of every rule as the reference."""

import random
import re

import pytest

from shopdex.llm import queries
from shopdex.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    keeps_clashing_columns,
    sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, settings, collect_tuples

RULES_SCHEMA = "action string, host string, path string"


def test_sample_pages_match_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(
        collect_tuples(verdicts_df), sql_rows(sample_dir, queries.URL_VERDICTS_SQL)
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian|html", plan
    )


def test_edge_case_urls(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://examplenet/", "examplenet", "/", None, "allow"),
        ("://net/", "net", "/", "net/", "block"),
        ("://net/", "net", "/", "net/", "block"),
        (
            "HTTP://É.Example.NET/en/x#y",
            "É.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/\n", "example.net", "/EN/\n", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        (
            "x?u=a://example.com/de/?b://org/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (f"a://{'b.' * 9999}org/fr/", f"{'b.' * 9999}org", "/fr/", "org/fr/", "allow"),
    ]
    urls_df = table(spark, "url string, rule long", [(row[0], 1) for row in expected])
    input_df = with_conflicting_columns(urls_df)
    verdicts_df = apply_url_rules(input_df, create_rule_table(spark, queries.URL_RULES))
    assert_same_rows(
        collect_tuples(verdicts_df.select("url", "host", "path", "rule", "verdict")),
        expected,
    )
    assert all(map(keeps_clashing_columns, collect_dicts(verdicts_df)))


def test_rule_precedence_matches_brute_force(spark):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(80)
    ]
    expected = []
    for host, path in [random_host_and_path() for _ in range(400)]:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), action, rule_host + rule_path)
            for action, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("allow", None, None),
        ("allow", "", ""),
    ]
    urls_df = table(spark, "url string", [row[:1] for row in expected])
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual = collect_tuples(
            apply_url_rules(
                urls_df,
                table(spark, RULES_SCHEMA, rules + invalid_rules),
                default="block",
            )
        )
    assert_same_rows(actual, expected)


def test_empty_inputs_and_invalid_default(spark):
    urls_df = table(spark, "url string", [("a://net/",)])
    empty_rules_df = table(spark, RULES_SCHEMA, [])
    assert collect_tuples(apply_url_rules(urls_df, empty_rules_df)) == [
        ("a://net/", "net", "/", None, "allow")
    ]
    assert apply_url_rules(
        urls_df.limit(0), create_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
    with pytest.raises(ValueError, match="default"):
        apply_url_rules(urls_df, empty_rules_df, default="maybe")
