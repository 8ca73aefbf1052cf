"""Tests for harvest jobs on hand-built pages, especially cards and lookbacks that span chunks."""

import pytest

from shopdex.plans import harvest
from tests.awkward_tables import host_rules
from tests.support import assert_same_rows, collect_tuples, write_tables

MARKER = {"tag": "button", "line": "Get Directions"}


@pytest.fixture(
    params=[1, 3000, 1 << 40], ids=["one chunk", "small chunks", "a chunk each"]
)
def page(request, tmp_path):
    """Return a factory that writes elements or text lines as one frame, evenly spaced by ``pos``."""

    def write_page(*elements):
        rows = [
            {"capture_id": 1, "frame_no": 0, "pos": index * request.param, "tag": "p"}
            | (element if isinstance(element, dict) else {"line": element})
            for index, element in enumerate(elements)
        ]
        capture = {"capture_id": 1, "url": "finder", "captured_at": 0}
        return write_tables(
            tmp_path,
            finder_elements=rows * 2,
            finder_captures=[capture],
            host_rules=host_rules(),
        )

    return write_page


def link(href):
    return {"tag": "a", "href": href}


def test_card_contacts_use_first_website_and_last_tel_link_or_text_phone(spark, page):
    data_dir = page(
        *(
            "Website",
            "Fern Hall",
            "12 Elm St, Ashmere, NJ",
            "Call (201)",
            None,
            "-",
            "055",
            "0100 now",
        ),
        *(
            link("https://friends.example/f"),
            link("https://fern.example"),
            link("https://b.example"),
        ),
        MARKER,
        *(
            "Moss",
            "9 Bay Rd, Dell, NJ",
            link("tel:1"),
            "201-055-0101",
            link("TEL:+1 (2)"),
            MARKER,
        ),
        *("Unclosed", "3 Oak St, Dell, NJ"),
    )
    actual_df = harvest.card_contacts(spark, data_dir).select(
        "name", "website", "phone"
    )
    expected = [
        ("Fern Hall", "https://fern.example", "(201) - 055 0100"),
        ("Moss", None, "+12"),
    ]
    assert_same_rows(collect_tuples(actual_df), expected)


def test_line_records_use_unbounded_name_lookback_and_three_line_website_window(
    spark, page
):
    data_dir = page(
        *(
            link("https://www.far.example/x"),
            link("https://near.example/"),
            "Fern Hall at far.example",
        ),
        *["Dispensary"] * 9,
        *("12 Elm St, Ashmere, NJ", None, "a", " ", "b", "NEAR.example", "far.example"),
    )
    actual_df = harvest.line_records(spark, data_dir).select(
        "name", "street", "website"
    )
    assert collect_tuples(actual_df) == [
        ("Fern Hall at far.example", "12 Elm St", "https://near.example/")
    ]


def test_strict_lines_limit_name_lookback_to_three_lines(spark, page):
    addresses = [f"1{n} Elm St, Ashmere, NJ" for n in range(4)]
    data_dir = page(
        link("https://a.example"), "Fern Hall", *addresses, link("https://FERN.example")
    )
    actual_df = harvest.harvest_strict_lines(spark, data_dir).select(
        "street", "website"
    )
    assert_same_rows(
        collect_tuples(actual_df),
        [(f"1{n} Elm St", "https://FERN.example") for n in range(3)],
    )


def test_long_sparse_list_drops_no_shops_at_chunk_boundaries(spark, tmp_path):
    shops = [
        (f"Shop {n}", f"{n} Elm St", f"https://s{n}x.example") for n in range(10, 2510)
    ]
    elements = [
        element
        for name, street, site in shops
        for element in (
            {"line": name},
            {"line": f"{street}, Dell, NJ"},
            {**link(site), "line": site},
            {"line": "Open daily"},
            MARKER,
        )
    ]
    rows = [
        {"capture_id": 1, "frame_no": 0, "pos": index << 20, "tag": "p", **element}
        for index, element in enumerate(elements)
    ]
    capture = {"capture_id": 1, "url": "finder", "captured_at": 0}
    data_dir = write_tables(
        tmp_path, finder_elements=rows * 2, finder_captures=[capture]
    )
    for job in (harvest.harvest_cards, harvest.line_records):
        assert_same_rows(
            collect_tuples(job(spark, data_dir).select("name", "street", "website")),
            shops,
        )
    links_df = harvest.external_links(spark, data_dir).select("link_no", "href")
    assert_same_rows(
        collect_tuples(links_df), [(n, site) for n, (_, _, site) in enumerate(shops, 1)]
    )


def test_raw_html_card_is_nearest_block_enclosing_directions_link(spark, tmp_path):
    directions_link = (
        "<a href='https://gov.example/map'><span>Get</span> Directions</a>"
    )
    pages = [
        f"""<section><h1>All shops</h1>
        <DIV><div><h3>Fern &amp; Co.</h3></div><p>12 Elm St, Ashmere, NJ 07304</p>
          <a href="https://fern.example">Website</a><!-- </div> -->{directions_link}</DIV>
        <div><h3>No control</h3><p>1 Oak St, Dell, NJ</p>Get Directions</div>
        <ul><li>Moss<br>9 Bay Rd, Dell<br>201-055-0100{directions_link}
            <li>Pine<br>3 Fir Ln, Dell, NJ{directions_link}</ul></section>""",
        f"<h2>Bare</h2><p>4 Ash St, Dell</p>{directions_link}",
        f"<h2>BARE</h2><p>4 Ash St, Dell</p><p>201-055-0199</p>{directions_link}",
        f"<script><div>Hidden<br>5 Elm St, Dell, NJ{directions_link}</div></script><div>{directions_link}",
        None,
    ]
    panels = [
        {
            "capture_id": 1,
            "frame_no": 0,
            "marker_pos": 1,
            "panel_no": panel_no,
            "html": html,
        }
        for panel_no, html in enumerate(pages)
    ]
    data_dir = write_tables(tmp_path, detail_panels=panels * 2, host_rules=host_rules())
    actual_df = harvest.cards_from_raw_html(spark, data_dir)
    assert_same_rows(
        collect_tuples(
            actual_df.select("name", "street", "city", "zip", "website", "phone")
        ),
        [
            (
                "Fern & Co.",
                "12 Elm St",
                "Ashmere",
                "07304",
                "https://fern.example",
                None,
            ),
            ("Moss", "9 Bay Rd", "Dell", None, None, "(201) 055-0100"),
            ("Pine", "3 Fir Ln", "Dell", None, None, None),
            ("Bare", "4 Ash St", "Dell", None, None, None),
        ],
    )
