"""Test jobs against hand-computed results. All shops, addresses and numbers are fictional."""

import json
from datetime import date

import pytest

from shopdex.cli import jobs
from tests.awkward_tables import host_rules
from tests.support import assert_same_rows, day, numbered, collect_tuples, write_tables

PHONE = "(201) 055-0100"
OTHER_PHONE = "(201) 055-0199"


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name, **tables):
        return collect_tuples(
            jobs()[job_name](
                spark, write_tables(tmp_path, host_rules=host_rules(), **tables)
            )
        )

    return run_job


def listings(columns, *rows):
    return numbered("listing_id", columns, rows)


def make_curated_rows(columns, *rows):
    return numbered("curated_id", columns, rows)


def saved(columns, *rows):
    return numbered(
        "row_id", f"source saved_at {columns}", [(s, day(d), *r) for s, d, *r in rows]
    )


def fetches(*pages):
    """Build site_fetches rows from (url, HTML body) or (url, HTTP error status) pairs."""
    rows = [
        (
            f"https://{url}",
            day(n),
            *((200, body) if isinstance(body, str) else (body, PHONE)),
        )
        for n, (url, body) in enumerate(pages)
    ]
    return numbered("fetch_id", "url fetched_at status html", rows)


def pulls(*rows):
    pull_rows = [
        (feed, day(day_offset), 200, json.dumps(records))
        for feed, day_offset, records in rows
    ]
    return numbered("pull_id", "feed pulled_at json_status json_body", pull_rows)


def links(*urls):
    return "".join(f'<a href="{url}">' for url in urls)


def test_directory_hops(result):
    a, b, c, d, e, f = (
        f"https://guide.example/{path}" for path in ("a", "a?x", *"cdef")
    )
    ignored_links = links(
        "/home", "https://friends.example/x", "https://carts.example/x"
    )
    actual = result(
        "directory_hops",
        listings=listings("website", *zip([a, f" {a}", b, c, d, e, f, "fern.example"])),
        site_fetches=fetches(
            ("guide.example/a", links("https://fern.example") + PHONE),
            ("guide.example/c", ignored_links),
            (
                "guide.example/d",
                ignored_links + links("https://fern.example/?ad", "https://x.example"),
            ),
            ("guide.example/e", links("https://gone.example/shop/")),
            ("guide.example/f", PHONE),
            ("guide.example/f", 503),
            ("fern.example", ""),
            ("fern.example/about", OTHER_PHONE),
        ),
    )
    expected = [
        (a, "directory_phone", None, a, PHONE),
        (b, "unreachable", None, b, None),
        (c, "no_brand", None, c, None),
        (d, "hopped", "https://fern.example/", "https://fern.example", OTHER_PHONE),
        (e, "hopped", "https://gone.example/shop", "https://gone.example/shop", None),
        (f, "unreachable", None, f, None),
    ]
    assert_same_rows(actual, expected)


def test_panel_contacts(result):
    ignored_links = links(
        "HTTP://loud.example", "https://x.example/?via=FRIENDS.example"
    )
    panels_by_card = [
        [
            f"website {OTHER_PHONE}",
            f"Website {ignored_links}{links('http://a.example')}",
            None,
        ]
        + [f"Directions {OTHER_PHONE} {links('http://b.example', 'tel:2010550100')}"],
        [None] * 19 + [f"Website {PHONE}"],
        [""] * 20 + [f"Website {PHONE}"],
    ]
    panels = [
        {
            "capture_id": 1,
            "frame_no": 0,
            "marker_pos": pos,
            "panel_no": 2 * n,
            "html": html,
        }
        for pos, card_panels in enumerate(panels_by_card)
        for n, html in enumerate(card_panels)
    ]
    expected = [
        (1, 0, 0, "http://a.example", 2, PHONE, 6),
        (1, 0, 1, None, None, PHONE, 38),
        (1, 0, 2, None, None, None, None),
    ]
    assert_same_rows(result("panel_contacts", detail_panels=panels * 2), expected)


def test_detect_menu_platforms(result):
    websites = [
        "guide.example/x",
        "a.example/lost",
        "b.example/menu",
        "c.example",
        "nan",
    ]
    actual = result(
        "detect_menu_platforms",
        listings=listings("website", *zip(websites)),
        site_fetches=fetches(
            ("guide.example/x", links("https://carts.example")),
            ("a.example/lost", 404),
            ("a.example", '<script src="HTTPS://Guide.Example/x">'),
            ("b.example", links("https://guide.example")),
            ("b.example/menu", links("https://guide.example", "https://carts.example")),
            ("c.example", "carts.example <!-- https://guide.example -->"),
        ),
    )
    expected = [
        (0, websites[0], "Guide", "website"),
        (1, websites[1], "Guide", "page"),
        (2, websites[2], "Carts", "page"),
        (3, websites[3], None, None),
        (4, None, None, None),
    ]
    assert_same_rows(actual, expected)


def test_phone_conflicts(result):
    conflicting_phone = "201.055.0142"
    listing_rows = [
        ("a.example", phone)
        for phone in (
            conflicting_phone,
            conflicting_phone,
            "+1 201 055 0199",
            "12345",
            None,
        )
    ]
    listing_rows += [
        (site, conflicting_phone)
        for site in ("guide.example", "silent.example", "down.example")
    ]
    actual = result(
        "phone_conflicts",
        listings=listings("website phone", *listing_rows),
        site_fetches=fetches(
            ("a.example", ""),
            ("a.example/contact", f"{OTHER_PHONE} {links('tel:2010550100')}"),
            ("guide.example", PHONE),
            ("silent.example", ""),
            ("down.example", 500),
        ),
    )
    assert_same_rows(actual, [(n, "(201) 055-0142", PHONE, 1) for n in (0, 1)])


def test_contact_path_yield(result):
    actual = result(
        "contact_path_yield",
        listings=listings("website", *zip(f"{site}.example" for site in "abcd")),
        site_fetches=fetches(
            ("a.example", PHONE),
            *[(f"b.example{path}", "") for path in ("", "/contact", "/about")],
            ("b.example/contact-us", PHONE),
            *[(f"c.example{path}", "") for path in ("", "/about-us")],
            ("c.example/contact", 404),
            ("d.example/contact", PHONE),
        ),
    )
    assert [row[2:] for row in sorted(actual)] == (
        [(2, 1, 0, 0.0), (2, 1, 1, 0.5)] + [(1, 0, 0, 0.0)] * 6 + [(1, 1, 0, 0.0)]
    )


def test_snapshot_diff(result):
    current_rows = [
        ("Fern", "x"),
        (" FERN ", "a"),
        ("Moss", "B"),
        ("Pine Co", None),
        ("Oak", None),
    ]
    previous_rows = [("Fern", "a"), ("Moss", "b"), ("Pine", "c"), ("Oak", "nan")]
    rows = [("s", 3, *row) for row in current_rows] + [
        ("s", 2, *row) for row in previous_rows
    ]
    rows += [("s", 1, "Ash", None), ("s", 4, None, "x"), ("lone", 1, "Elm", None)]
    expected = [
        ("s", "moss||", "changed", "b", "B", None, None),
        ("s", "pine||", "removed", "c", None, None, None),
        ("s", "pine co||", "added", None, None, None, None),
    ]
    assert_same_rows(
        result("snapshot_diff", saved_listings=saved("name website", *rows)), expected
    )


def test_feed_schema_drift(result):
    actual = result(
        "feed_schema_drift",
        feed_pulls=pulls(
            ("f", 3, [{"NAME": "Fern"}, {"tel": None}]),
            ("f", 2, []),
            ("f", 1, [{"phone": "1", "name": "Fern"}]),
            ("g", 2, [{"town": "Dell"}]),
        ),
    )
    expected = [
        (0, "tel", "f", 2, "added", False),
        (0, "phone", "f", 2, "removed", True),
    ]
    assert_same_rows(actual, expected)


def test_merged_directory(result):
    feed_record = {
        "name": "fern",
        "town": "dell",
        "url": "feed.example",
        "phone": "2010550100",
    }
    actual = result(
        "merged_directory",
        curated_listings=make_curated_rows(
            "name city zip", ("Fern", "Dell", None), ("FERN", "Dell", "7304")
        ),
        feed_pulls=pulls(
            ("f", 1, [{"name": "Old", "town": "A"}]),
            ("f", 2, [feed_record]),
            ("f", 3, []),
        ),
        listings=listings(
            "name city website",
            ("Fern", "Dell", "own.example"),
            ("Moss", "Ash"),
            ("Nowhere",),
        ),
    )
    expected = [
        (
            "fern||dell",
            "Fern",
            None,
            "Dell",
            "NJ",
            "07304",
            "feed.example",
            PHONE,
            *[True] * 3,
        ),
        ("moss||ash", "Moss", None, "Ash", "NJ", None, None, None, False, False, True),
    ]
    assert_same_rows(actual, expected)


def test_repair_names(result):
    listing_rows = [
        ("Typo", "1 A"),
        ("WEBSITE", "1 a"),
        ("nan", "2 B"),
        ("Directions", "3 C"),
        (),
    ]
    curated_rows = [
        (None, "1 A"),
        ("Fern", "1 A"),
        ("FERN", "1 A"),
        ("Moss", "2 B"),
        ("Oak", "2 B"),
    ]
    actual = result(
        "repair_names",
        listings=listings(
            "city name street", *[("Dell", *row) for row in listing_rows]
        ),
        curated_listings=make_curated_rows(
            "city name street", *[("dell", *r) for r in curated_rows + [("Ash",)]]
        ),
    )
    expected = [
        (0, "Typo", "Typo", "kept"),
        (1, "WEBSITE", "Fern", "repaired"),
        (2, None, None, "ambiguous"),
        (3, "Directions", "Directions", "unknown"),
        (4, None, None, "unknown"),
    ]
    assert_same_rows(actual, expected)


def test_resume_websites(result):
    listing_rows = [("Fern", "own"), ("fern ", None), ("Moss", "own"), ("Oak", "own")]
    actual = result(
        "resume_websites",
        listings=listings("name website", *listing_rows),
        saved_listings=saved(
            "name website",
            *[
                ("s", 2, "Fern", "tied"),
                ("t", 2, "FERN", "newest"),
                ("s", 1, "Fern", "older"),
            ],
            *[
                ("s", 1, "Moss", "older"),
                ("s", 2, "Moss", "None"),
                ("s", 2, "Unlisted", "x"),
            ],
        ),
    )
    expected = [
        (0, True, "newest", "own"),
        (1, True, "newest", "newest"),
        (2, True, None, "own"),
        (3, False, "own", "own"),
    ]
    assert_same_rows(actual, expected)


def test_chain_sites(result):
    chain_rows = [
        ("Moss", "1 A", "Dell", "HTTP://www.Chain.example/a"),
        ("Fern", "1 a", "DELL", "chain.example"),
        (None, "2 B", "Dell", "chain.example/b"),
        ("Moss", None, "Ash", "chain.example"),
    ]
    non_chain_rows = [
        ("X", street, "Dell", site)
        for street in "12"
        for site in ("friends.example", "tbd")
    ]
    listing_rows = listings(
        "name street city website",
        *chain_rows,
        *non_chain_rows,
        ("X", "1", "A", "one.example"),
    )
    assert result("chain_sites", listings=listing_rows) == [
        ("chain.example", 3, 2, 1, "fern")
    ]


def test_website_host_classes(result):
    expected = [
        ("nj.guide.example", 2, "directory", "directory"),
        ("friends.example", 2, "social", "social"),
        ("quiz.example.com", 2, "social", "brand"),
        ("menus.fern.example", 2, "banned", "banned"),
        ("my.menus.example", 2, "banned", "brand"),
        ("fern.example", 2, "brand", "brand"),
    ]
    websites = [
        site for host, *_ in expected for site in (host.upper(), f"http://{host}/x")
    ]
    actual = result(
        "website_host_classes", listings=listings("website", *zip(websites))
    )
    assert_same_rows(actual, expected)


def test_coverage_rollup(result):
    listing_rows = [
        ("Fern", "Dell", None, "w"),
        ("fern", "DELL", None, None, "p"),
        ("Moss", "Dell"),
    ]
    curated_rows = [
        ("Fern", "Dell", " r "),
        ("Fern", "Dell", "M"),
        ("Moss", "Dell", "M"),
    ] * 2
    actual = result(
        "coverage_rollup",
        listings=listings(
            "name city street website phone",
            *listing_rows,
            ("Oak", None, "1", "w", "p"),
        ),
        curated_listings=make_curated_rows("name city shop_type", *curated_rows),
    )
    expected = [
        ("dell", "RM", 1, 1, 0, 1.0, 0.0),
        ("dell", "M", 1, 0, 0, 0.0, 0.0),
        ("dell", "ALL", 2, 1, 0, 0.5, 0.0),
        ("", "unknown", 1, 1, 1, 1.0, 1.0),
        ("", "ALL", 1, 1, 1, 1.0, 1.0),
        ("ALL", "ALL", 3, 2, 1, 2 / 3, 1 / 3),
    ]
    assert_same_rows(actual, expected)


def test_platform_adoption(result):
    listing_rows = [
        ("A", "Dell", "guide.example"),
        ("a", "dell", "carts.example"),
        ("B", "Dell"),
    ]
    listing_rows += [
        ("C", "Dell"),
        ("D", "DELL", "carts.example"),
        ("E", "Ash", "carts.example"),
    ]
    expected = [
        ("dell", "Guide", 1, 0.25, 1),
        ("dell", "Carts", 1, 0.25, 1),
        ("dell", "undetected", 2, 0.5, None),
        ("ash", "Carts", 1, 1.0, 1),
        ("ALL", "Carts", 2, 0.4, 1),
        ("ALL", "Guide", 1, 0.2, 2),
        ("ALL", "undetected", 2, 0.4, None),
    ]
    actual = result(
        "platform_adoption", listings=listings("name city website", *listing_rows)
    )
    assert_same_rows(actual, expected)


def test_regional_growth(result):
    names_by_day = {30.99: "Fern Moss Oak", 31: "Fern Ash", 70: "Fern Moss"}
    rows = [
        ("s", day_offset, name, "Dell")
        for day_offset, names in names_by_day.items()
        for name in names.split()
    ]
    expected = [
        ("dell", date(2025, 1, 1), 3, 0, 3),
        ("dell", date(2025, 2, 1), 1, 1, 3),
        ("dell", date(2025, 3, 1), 0, 1, 2),
        ("", date(2025, 1, 1), 1, 0, 1),
    ]
    actual = result(
        "regional_growth", saved_listings=saved("name city", *rows, ("t", 1, "Elm"))
    )
    assert_same_rows(actual, expected)


def test_ban_list_candidates(result):
    common_urls = [
        "https://www.news.example/a",
        "https://news.example/b",
        "https://friends.example",
    ]
    urls_by_query = {
        f"shop{n} NJ": [f"https://shop{n}.example", *common_urls] for n in range(4)
    }
    urls_by_query |= {"new NJ": common_urls, "news stand": common_urls}
    hits = [
        {"search_id": n, "query_text": query, "searched_at": day(1), "layout": "new"}
        | {"pos": pos, "href": href}
        for n, (query, urls) in enumerate(urls_by_query.items())
        for pos, href in enumerate(urls, start=1)
    ]
    assert result("ban_list_candidates", search_hits=hits) == [
        ("news.example", 6, 5, 1)
    ]


def test_harvest_accuracy(result):
    cards = [
        ("Fern", "11 Elm St"),
        ("Open daily", "12 Elm St"),
        ("Stranger", "19 Elm St"),
    ]
    lines = [
        line
        for name, street in cards
        for line in (name, f"{street}, Dell, NJ", "Get Directions")
    ]
    curated_rows = [
        ("FERN", "11 elm st", "m"),
        ("Moss", "12 Elm St", "R"),
        ("Oak", "11 Elm St", "R"),
    ]
    elements, curated_rows = [(1, 0, "a", line) for line in lines], [
        ("Dell", *r) for r in curated_rows * 2
    ]
    actual = result(
        "harvest_accuracy",
        finder_captures=[{"capture_id": 1, "url": "finder", "captured_at": day(1)}],
        finder_elements=numbered("pos", "capture_id frame_no tag line", elements),
        curated_listings=make_curated_rows("city name street shop_type", *curated_rows),
    )
    expected = [
        ("harvest_cards", 3, 1, 1, 1, 3, 1, 1 / 3),
        ("harvest_strict_lines", 3, 1, 1, 1, 3, 1, 1 / 3),
        ("harvest_best_frame", 3, 0, 0, 3, 0, 0, 0.0),
        ("harvest_medicinal_cards", 1, 0, 0, 1, 0, 0, 0.0),
        ("harvest_medicinal_lines", 1, 0, 0, 1, 0, 0, 0.0),
    ]
    assert_same_rows(actual, expected)
