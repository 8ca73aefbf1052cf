"""Tests for the crawl jobs on hand-built sites. All addresses and phone numbers are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from shopdex.crawl.sites import CONTACT_PATHS, get_brand_sites, get_crawl_responses
from shopdex.plans import crawl, enrich
from shopdex.sources.tables import Tables
from tests.awkward_tables import host_rules
from tests.support import assert_same_rows, day, numbered, collect_tuples, write_tables


@pytest.fixture
def web(tmp_path):
    """Return a factory that writes one listing per website and a fetch log in the given order."""

    def write_crawl_tables(websites, *fetches):
        return write_tables(
            tmp_path,
            listings=[
                {"listing_id": n, "website": site} for n, site in enumerate(websites)
            ],
            site_fetches=[
                {"fetch_id": n, "fetched_at": day(n), **fetch}
                for n, fetch in enumerate(fetches)
            ],
            host_rules=host_rules(),
        )

    return write_crawl_tables


def page(url, html="", status=200, moved_to=None):
    return {
        "url": f"https://{url}",
        "html": html,
        "status": status,
        "final_url": moved_to,
    }


def test_frontier_returns_first_unfetched_url_per_site(spark, web):
    data_dir = web(
        [
            "new.example/x",
            "lost.example/x",
            "dead.example",
            "half.example",
            "done.example",
        ],
        page("lost.example/x", status=404),
        page("dead.example", status=None),
        *[page(f"half.example{path}") for path in ("", "/contact", "/contactus")],
        *[page(f"done.example{path}") for path in ("", *CONTACT_PATHS)],
    )
    assert_same_rows(
        collect_tuples(crawl.crawl_frontier(spark, data_dir).select("page_key")),
        [
            ("https://new.example/x",),
            ("https://lost.example",),
            ("https://half.example/contact-us",),
        ],
    )


def test_phone_enrichment_uses_original_host_and_site_enrichment_uses_redirect_target(
    spark, web
):
    data_dir = web(
        ["old.example"],
        page("old.example/", moved_to="https://new.example/home/?from=old"),
        page("old.example/about", "201-055-0100"),
        page("old.example/deep/contact", "201-055-0198"),
        page("new.example/store", "201-055-0199"),
        page("new.example/about-us", "201-055-0101"),
    )
    assert collect_tuples(
        enrich.enrich_phones(spark, data_dir).select("website", "phone")
    ) == [("https://new.example/home", "(201) 055-0100")]
    assert collect_tuples(
        enrich.enrich_from_sites(spark, data_dir).select("website", "phone")
    ) == [("https://new.example/home/?from=old", "(201) 055-0101")]


def test_website_status(spark, web):
    statuses = ["live", "moved", "parked", "down", "unfetched"]
    data_dir = web(
        [f"{status}.example" for status in statuses],
        page("live.example", moved_to="http://www.live.example/home"),
        page("moved.example", moved_to="https://elsewhere.example"),
        *[page(f"parked{n}.example", "For sale") for n in ("", 1, 2, 3, 4)],
        page("down.example"),
        page("down.example", status=503),
    )
    actual_df = crawl.website_status(spark, data_dir).select("listing_id", "status")
    assert_same_rows(collect_tuples(actual_df), enumerate(statuses))


def test_parked_detection_ignores_redirects_and_allows_domain_name_in_page(spark, web):
    shop_html = "Flowers for sale"
    old_domains = [f"old{n}.example" for n in range(5)]
    data_dir = web(
        ["fern.example", old_domains[0], "www.lapsed.example"],
        page("fern.example", shop_html),
        *[
            page(domain, shop_html, moved_to="https://fern.example")
            for domain in old_domains
        ],
        page("www.lapsed.example", "<b>Lapsed.example</b> is for sale!"),
    )
    actual_df = crawl.website_status(spark, data_dir).select("listing_id", "status")
    assert_same_rows(collect_tuples(actual_df), enumerate(["live", "moved", "parked"]))


def test_unlisted_branches_exclude_already_listed_buildings(spark, tmp_path):
    lines = [
        *("201-055-0100", "Visit us at 12 Elm St, Dell, NJ 07304"),
        *("12 Elm Street, Dell, NJ", "12 Elm St., Suite 4, Dell, NJ"),
        *("Address: 9 Bay Rd, Dell, NJ 07304", "9 Bay Road #2, Dell, NJ"),
        *("Open 9 to 5 at 100 Route 9 North,", "Ash Park, NJ 08001"),
        *("Since 2019", "Proudly serving Dell, NJ"),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=numbered("listing_id", "street city", [("12 ELM ST", "Dell")]),
        site_fetches=[{"fetch_id": 1, **page("fern.example", "<br>".join(lines))}],
    )
    actual_df = crawl.unlisted_branches(spark, data_dir).select("street", "city", "zip")
    expected = [
        ("9 Bay Rd", "Dell", "07304"),
        ("100 Route 9 North", "Ash Park", "08001"),
    ]
    assert_same_rows(collect_tuples(actual_df), expected)


@pytest.mark.parametrize(
    "base", ["https://fern.example", "http://fern.example/a/b/c?d=/e#f"]
)
def test_iframe_url_resolution_matches_urljoin(spark, web, base):
    sources = [
        "//menus.example/e",
        "menu.html",
        "HTTPS://m.example/e",
        "/x",
        "?q",
        "#top",
        "..",
    ]
    sources += ["./m/../n?p=/../", "../../../up", ".hidden/./x", "about:blank"]
    html = "".join(f'<iframe src="{source}">' for source in sources)
    actual_df = crawl.embedded_frames(
        spark, web([], page("fern.example", html, moved_to=base))
    )
    expected = [(s, urljoin(base, s.lower()), "//m" in s) for s in sources[:-1]]
    actual_df = actual_df.select("src", "address", "is_external")
    assert_same_rows(
        collect_tuples(actual_df), [*expected, ("about:blank", None, None)]
    )


def test_superseded_and_out_of_scope_bodies_are_never_parsed(spark, web):
    data_dir = web(
        ["a.example", "b.example"],
        *[
            page(url, "poison")
            for url in ("a.example", "a.example/blog", "unlisted.example")
        ],
        page("a.example/", "new"),
    )
    tables = Tables(spark, data_dir)
    brands_df = get_brand_sites(tables["listings"], tables.rules)
    body = F.when(F.col("html") == "poison", F.raise_error("parsed")).otherwise(
        F.col("html")
    )
    parsed_df = get_crawl_responses(brands_df, tables["site_fetches"], body=body).where(
        "body IS NOT NULL"
    )
    assert collect_tuples(parsed_df.select("page_key", "body")) == [
        ("https://a.example", "new")
    ]


def test_detects_outages_within_and_across_hour_boundaries(spark, tmp_path):
    statuses = [
        500,
        200,
        404,
        None,
        200,
        503,
        503,
        503,
        503,
        503,
        503,
        503,
        503,
        200,
        200,
        410,
    ]
    fetches = [
        {
            "fetch_id": n,
            "url": "https://a.example",
            "fetched_at": day(n / 144),
            "status": status,
        }
        for n, status in enumerate(statuses)
    ]
    actual_df = crawl.site_outages(
        spark, write_tables(tmp_path, site_fetches=fetches * 2)
    )
    assert_same_rows(
        collect_tuples(actual_df.drop("page_key", "started_at")),
        [
            (0, 1, 500, day(1 / 144), False),
            (2, 2, None, day(4 / 144), True),
            (5, 8, 503, day(13 / 144), True),
            (15, 1, 410, None, True),
        ],
    )
