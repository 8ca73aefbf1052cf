"""Tests for column expressions on fixed inputs, and against Python's parsers on random inputs.

All phone numbers, addresses and pages are synthetic.
"""

import csv
import io
import json
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopdex.functions import (
    addresses,
    arrays,
    dates,
    markup,
    phones,
    records,
    text,
    urls,
)
from tests.support import day


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``value`` gives each expected output."""

    def assert_expression(expression, cases, data_type="string"):
        pairs = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = spark.createDataFrame(
            [(value,) for value, _ in pairs], f"value {data_type}"
        )
        results = input_df.select(expression).toArrow().column(0).to_pylist()
        assert [(value, result) for (value, _), result in zip(pairs, results)] == pairs

    return assert_expression


def random_texts(tokens, count=3000, longest=14):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(longest))) for _ in range(count)
    ]


def test_clean_trims_unicode_whitespace_and_converts_placeholders_to_null(check):
    check(
        text.clean("value"),
        {
            "\t Fern\xa0 Hall\u2003\r\n": "Fern\xa0 Hall",
            "two\nlines\x85": "two\nlines",
            "\u200bzero width": "\u200bzero width",
            "Nancy": "Nancy",
            "none of it": "none of it",
            " NaN\n": None,
            "NONE": None,
            "\xa0": None,
            "": None,
            None: None,
        },
    )


@pytest.mark.parametrize(
    "fragments", [[], [""], ["a.b", "]^-\\"], ["é", "🌿x", "ab"], ["&&", "b"]]
)
def test_contains_any_matches_fragments_literally(check, fragments):
    texts = random_texts(["a", "b", ".", "]^-\\", "é", "🌿", "x", "&"], 300)
    expected = {
        value: any(fragment in value for fragment in fragments) for value in texts
    }
    check(text.contains_any("value", fragments), {**expected, None: None})


def test_trigrams_count_code_points(check):
    check(
        text.trigrams("value"),
        {"": [], "ab": [], "aaaa": ["aaa"], "a🌿|é": ["a🌿|", "🌿|é"]},
    )


def test_url_normalization(check):
    url_funcs = (
        urls.canonical,
        urls.canonical_with_slash,
        urls.origin,
        urls.host,
        urls.domain,
    )
    check(
        F.concat_ws(" ", *[func("value") for func in url_funcs]),
        {
            "a.ex/": "https://a.ex/ https://a.ex/ https://a.ex a.ex a.ex",
            "https://a.ex/x/;p?q#f": "https://a.ex/x https://a.ex/x/ https://a.ex a.ex a.ex",
            "HTTP://WWW.A?/x": "http://WWW.A http://WWW.A http://WWW.A www.a a",
            "u@a:8/b;c/d": "https://u@a:8/b;c/d https://u@a:8/b;c/d https://u@a:8 u@a:8 u@a:8",
        },
    )


def test_standard_phone(check):
    check(
        phones.standard_phone("value"),
        {
            "+1 (201) 055-0100": "(201) 055-0100",
            "1201055010": "(120) 105-5010",
            "22010550100": None,
            "201-055-0100 x12": None,
            "": None,
        },
    )


def test_extract_raw_phones_matches_reference_regex(check):
    pattern = re.compile(
        r"(?:\+?1[\s\-.)]*)?\(?[0-9]{3}\)?[\s\-.)]*[0-9]{3}[\s\-.)]*[0-9]{4}"
    )
    texts = random_texts(
        ["201", "0550", "1", "+", "(", ")", " ", "\xa0", "\n", "-", "x", "🌿"]
    )
    check(
        phones.extract_raw_phones("value"),
        {value: pattern.findall(value) for value in texts},
    )


def test_joined_phone_digests_preserve_first_phone_of_full_text(check):
    texts = random_texts(
        ["201", "0550", "1", "(", ") ", "-", "word", "|", "|"], longest=20
    )
    digests = F.array_join(
        F.transform(F.split("value", r"\|"), phones.phone_digest), " "
    )
    expected_phone = phones.extract_first_raw_phone(F.translate("value", "|", " "))
    check(
        phones.extract_first_raw_phone(digests).eqNullSafe(expected_phone),
        dict.fromkeys(texts, True),
    )


def test_parse_address(check):
    check(
        F.array(*addresses.parse_address("value").values()),
        {
            "6 Elmway, Suite 15, Ashmere, NJ 07094": [
                "6 Elmway, Suite 15",
                "Ashmere",
                "NJ",
                "07094",
            ],
            "6 Elmway , Mt. Dell ,NJ, USA": ["6 Elmway", "Mt. Dell", "NJ", None],
            "6 Elmway, São Vale, NJ": [None] * 4,
        },
    )


def test_is_address_line_uses_state_parameter(check):
    cases = {
        "6 Elmway, Ashmere, PA": True,
        "Ashmere PA 17094,": True,
        "Ashmere, NJ": False,
    }
    check(addresses.is_address_line(F.col("value"), "PA"), cases)


def test_strict_address_requires_digit_after_first_character(check):
    cases = {
        "12 Main St, Ash, NJ": True,
        "1 Main St, Ash, NJ": False,
        "12 Main, Ash, NJ, US": False,
    }
    check(addresses.is_strict_address(F.col("value")), cases)


def test_normalize_zip(check):
    cases = {
        "7304.0": "07304",
        "07304": "07304",
        "730": None,
        "07304-1234": None,
        "7304\n": None,
    }
    check(addresses.normalize_zip("value"), cases)


def test_visible_text(check):
    check(
        markup.visible_text("value"),
        {
            "<title>A</title><!-- <p>b --><SCRIPT>c<p></script >d": "A d",
            "1 < 2 &amp;lt; &eacute;&nbsp; <b>x": "1 < 2 &lt; &eacute; x",
            "shown<style>never closed": "shown",
            "<scripted>shown": "shown",
        },
    )


def test_links(check):
    check(
        markup.links("value"),
        {
            "<A data-href=x\nHREF = '/a?b&amp;c' href=/second><a href=/bare id=1>": [
                "/a?b&c",
                "/bare",
            ],
            '<a href=" "><a href="/open><abbr href="/x"><!--<a href="/y">-->': [],
            None: None,
        },
    )


def test_extract_text_lines(check):
    cases = {
        "<h1>Fern\nHall</h1>12 <b>El</b>m<BR/> <p>&nbsp;</p>end": [
            "Fern Hall",
            "12 Elm",
            "end",
        ]
    }
    check(markup.extract_text_lines("value"), cases)


def test_first_phone_prefers_tel_links_and_matches_across_tags(check):
    check(
        markup.first_phone("value"),
        {
            '201-055-0100 <a href="tel:055">x</a><a href="tel:+12010550101">': "(201) 055-0101",
            "<i id=2010550102>(201)</i>&nbsp;055<h1>0103": "(201) 055-0103",
            "<script>2010550104</script>": None,
        },
    )


def test_very_long_pages_are_parsed_without_truncation(check):
    fillers = (
        "<p class=a>1 x</p>",
        "<!-- - -->",
        "<a href=/x>",
        "< ",
        "<script><</script>",
        " ",
    )
    pages = {
        filler * 100_000 + "201-055-0100": "(201) 055-0100 0100 0100"
        for filler in fillers
    }
    text_cols = markup.visible_text("value"), F.element_at(
        markup.extract_text_lines("value"), -1
    )
    phone = markup.first_phone(F.concat("value", F.lit("tel:")))
    check(
        F.concat_ws(
            " ", phone, *[F.right(text_col, F.lit(4)) for text_col in text_cols]
        ),
        pages,
    )


def test_csv_parsing_round_trips_csv_module_output(check):
    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(table)
        return buffer.getvalue()

    values = iter(
        random_texts(["a", ",", '"', "\n", "\r\n", "\\", " ", "é"], longest=5)
    )
    tables = [[[next(values) for _ in range(3)] for _ in range(3)] for _ in range(300)]
    parsed = F.transform(records.split_csv_records("value"), records.csv_values)
    check(parsed, {**{to_csv(table): table for table in tables}, 'a\n"cut': None})


def test_json_parsing_preserves_literal_text_of_scalars(check):
    def extract_values(record):
        return F.transform(
            records.parse_json_fields(record)["value"], records.json_scalar
        )

    check(
        F.transform(records.parse_json_records("value"), extract_values),
        {
            '[{"a": 7304.0, "b": 1E3, "c": true, "d": null}, {}]': [
                ["7304.0", "1E3", "true", None],
                [],
            ],
            json.dumps([{"a": "[1]", "b": [1], "c": 'é"\\'}]): [["[1]", None, 'é"\\']],
            "[]": [],
            **dict.fromkeys(
                [
                    '[{"a": 1}',
                    "[{}] x",
                    "[1]",
                    "[null]",
                    "{}",
                    "[{'a': 1}]",
                    '["{}"]',
                    "",
                ]
            ),
        },
    )


def test_array_functions_match_python_reference(check):
    rng = random.Random(1)
    inputs = [
        [rng.choice([0, 0, 1, None]) for _ in range(size % 7)] for size in range(200)
    ]

    def split_after_matches(items):
        bounds = [
            0,
            *(index + 1 for index, item in enumerate(items) if item),
            len(items),
        ]
        return [
            items[start:end] for start, end in zip(bounds, bounds[1:]) if end > start
        ]

    def find_previous_matches(items):
        return [
            max((n for n in range(index) if items[n]), default=-1)
            for index in range(len(items))
        ]

    for array_func, reference_func in (
        (arrays.cut_after, split_after_matches),
        (arrays.nearest_earlier, find_previous_matches),
    ):
        cases = [(items, reference_func(items)) for items in inputs]
        check(array_func("value", lambda item: item == 1), cases, "array<int>")


def test_date_truncation_uses_utc(check):
    periods = F.array(
        dates.utc_date("value"), dates.utc_week("value"), dates.utc_month("value")
    )
    check(
        periods,
        {day(31): [date(2025, 2, 1), date(2025, 1, 27), date(2025, 2, 1)]},
        "timestamp",
    )
