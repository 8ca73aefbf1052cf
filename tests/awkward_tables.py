"""Small input tables in which nearly every row is an edge case.

All shops, addresses, numbers and pages are synthetic, and much of the text is deliberately
corrupted. Values come from small pools to produce key collisions, overlapping ids and ties.
The data is also skewed: one frame, page and source each hold a large share of their table.
"""

import csv
import io
import json
import random

from tests.support import day

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
BLANKS = (None, "", " ", "nan", "NaN", "None", "\xa0", "\t\n")
PADDING = ("", "", "", " ", "\t", "\xa0", "\N{EM SPACE}", "\r\n")
SHOP_NAMES = (
    "Fern Hall; Fern Hill; Fern Hills; Fren Hall; Café Moss; Cafe Moss; Moss’s; Moss's; Oakwick; "
    'Oakwick Dispensary; ab; 🌿 Leaf; 🌱 Leaf; a|b; Pine, "the" Shop; back\\slash; two\nlines; '
    "Get Directions; view website; 12 Elm St, Ashmere,\xa0NJ; &&&"
).split("; ")
STREETS = (
    "12 Elm St; 12 Elm Ct; 21 Elm St; 1 Main St; 7 Bay Rd, Suite 2; 9 Río Way; b".split(
        "; "
    )
)
CITIES = ("Ashmere", "Ashmere", "Ashmere", "Mt. Dell", "O'Hare", "São Vale", "all")
ZIPS = "07304 7304 7304.0 07304.0 07304-1234 730 7304.00 ０７３０４".split()
PHONES = (
    "(201) 055-0100; 201.055.0100; +1 201 055 0101; 1-201-055-0102; 12010550103; 201\xa0055 0104; "
    "201-055-0105 x12; 055-0106; 000-000-0000; 220105501079; +1(201)055-0108; 1201055010"
).split("; ")
HOSTS = (
    "fernhall.example.com www.fernhall.example.com Fernhall.example.com fernhill.example.org "
    "oakwick.example.net cafemoss.example.com cafmoss.example.org fuzz.example.com localhost "
    "moss.example:8080 user@moss.example guide.example www.guide.example shop.carts.example "
    "friends.example menus.moss.example gov.example"
).split() + [""]
PATHS = (
    "/ / // /shop /shop/ /shop;id=1 /a;b/c/;d /shop?tab=1 ?q=/x #top /;x /contact /contact/ "
    "/contact-us /store /about /about-us /Contact /shop/contact"
).split() + [""] * 3
RULES = {
    "search_ban": (
        "friends.example",
        "z.example.com",
        "menus.",
        "guide.example",
        "gov.example",
    ),
    "crawl_ban": ("friends.example", "z.example.com", "gov.example"),
    "directory": ("guide.example", "carts.example", "guide.example"),
    "social": ("friends.example", "z.example.com"),
    "panel_ban": ("friends.example", "gov.example"),
    "card_ban": ("friends.example", "z.example.com", "/about"),
    "line_ban": ("friends.example", "gov.example", "?tab="),
    "frame_ban": ("friends.example",),
    "platform": ("shop.carts", "guide.example", "carts.example"),
}

# Maps each feed field name to the listing column that supplies its value.
FEED_FIELDS = {
    "name": "name",
    "NAME": "street",
    "Business_Name": "name",
    "address": "street",
    "site_address": "street",
    "Town": "city",
    "city": "city",
    "st": "state",
    "postal_code": "zip",
    "telephone": "phone",
    "URL": "website",
    "permit": "zip",
    "": "zip",
}

ANCHORS = (
    '<a href="{}">',
    "<A class=x HREF = '{}'>",
    "<a\nhref={} id=1>",
    '<a data-href="/x" title="href=/y" href=" {}&nbsp;" href="/z">',
    '<a/href="{}"/>',
    '<a href="{}>',
    '<abbr href="{}">',
    '<!-- <a href="{}"> -->',
    """<script>'<a href="{}"><p>'</script >""",
    '<p title="<a href={}>">',
    '<iframe src="{}">',
    "<IFRAME SRC={}>",
)
MARKUP = (
    '<a href="">|<a href>|</a>|<p>|</P>|<br/>|<pre>|<b>|<b id=é>|<h7>|<!DOCTYPE x>|<scripted>|<é>|'
    "Website|Get Directions| |\n|\xa0|1 < 2 > 0|&amp;lt;|&nbsp;|&copy;&middot;&quot;&#39;|&eacute;|"
    "&am<b>p;|201<b>055</b>&nbsp;0199|<STYLE a>2010550198</style>"
).split("|")


def host_rules() -> list[dict]:
    entries = [
        (name, fragment) for name, fragments in RULES.items() for fragment in fragments
    ]
    return [
        {
            "rule_id": 100 - index,
            "list_name": name,
            "fragment": fragment,
            "platform": (
                fragment.partition(".")[0].title() if name == "platform" else None
            ),
        }
        for index, (name, fragment) in enumerate(entries)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    elements = rng.finder_elements()
    listing_ids = rng.ids(400)
    tables = {
        "listings": [{"listing_id": n, **rng.shop()} for n in listing_ids],
        "saved_listings": [rng.saved_row(n) for n in rng.ids(900)],
        "curated_listings": [rng.curated_row(n) for n in rng.ids(120)],
        "reviewed_pairs": [rng.reviewed_pair(n, listing_ids) for n in rng.ids(200)],
        "listing_files": [rng.listing_file(n) for n in rng.ids(40)],
        "feed_pulls": [rng.feed_pull(n) for n in rng.ids(60)],
        "finder_captures": [rng.capture(n) for n in range(1, 28)],
        "finder_elements": rng.with_repeats(elements),
        "detail_panels": rng.with_repeats(rng.detail_panels(elements)),
        "search_hits": rng.with_repeats(
            [hit for n in rng.ids(300) for hit in rng.search(n)]
        ),
        "site_fetches": rng.with_repeats([rng.fetch(n) for n in rng.ids(900)]),
        "host_rules": host_rules(),
        "pages": [{"page_id": n, "html": rng.html()} for n in rng.ids(200)],
        "documents": [{"doc_id": n, "text": rng.html()} for n in rng.ids(200)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class RandomDataGenerator(random.Random):
    """Generate random edge-case values and rows."""

    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.82 else self.choice(alternatives)

    def ids(self, count: int) -> list[int]:
        """Return increasing ids that start at or below zero, with gaps of widely varying size."""
        ids = [-self.randrange(40)]
        while len(ids) < count:
            ids.append(ids[-1] + self.mostly(1, self.mostly(3, 5000, 5000, 1 << 40)))
        return ids

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)

    def dirty(self, text: str, blank_rate: float = 0.1) -> str | None:
        if self.random() < blank_rate:
            return self.choice(BLANKS)
        cased_text = self.mostly(text, text.upper(), text.lower())
        return self.choice(PADDING) + cased_text + self.choice(PADDING)

    def url(self) -> str:
        scheme = self.mostly("https://", "http://", "HTTP://", "", "httpx")
        return scheme + self.choice(HOSTS) + self.choice(PATHS)

    def link(self) -> str:
        tel = self.mostly("tel:", "TEL:") + self.one(*PHONES, "", "call")
        return self.one(
            self.url(), self.url(), tel, self.choice(PATHS), "//moss.example"
        )

    def shop(self) -> dict:
        return {
            "name": self.dirty(self.choice(SHOP_NAMES)),
            "street": self.dirty(self.choice(STREETS)),
            "city": self.dirty(self.choice(CITIES)),
            "state": self.dirty(self.one("NJ", "PA"), 0.3),
            "zip": self.dirty(self.mostly(self.choice(ZIPS), "08001", *ZIPS[:2]), 0.2),
            "website": self.dirty(self.url(), 0.4),
            "phone": self.dirty(self.choice(PHONES), 0.6),
            "source": self.dirty("https://gov.example/finder"),
        }

    def saved_row(self, row_id: int) -> dict:
        row = self.shop()
        if self.random() < 0.3:
            row.update(
                name=self.choice(SHOP_NAMES[:6]), street="b", city="all", website=None
            )
            row.update(phone=self.mostly("1", ""))
        source = self.one(
            "big", "big", "big", "Big", " big", "nan", f"small{row_id % 9}"
        )
        saved_at = day(self.one(0, 30.99, 31, 70, 71, 150))
        return {**row, "row_id": row_id, "saved_at": saved_at, "source": source}

    def curated_row(self, curated_id: int) -> dict:
        shop_type = self.dirty(self.one("R", "M", "RM"))
        return {**self.shop(), "curated_id": curated_id, "shop_type": shop_type}

    def reviewed_pair(self, pair_id: int, listing_ids: list[int]) -> dict:
        pair = {
            "left_id": self.choice(listing_ids),
            "right_id": self.mostly(self.choice(listing_ids), 77_777),
        }
        return {"pair_id": pair_id, **pair, "same_shop": self.one(True, False, None)}

    def csv_text(self, header: list[str], records: list[list]) -> str:
        buffer = io.StringIO()
        line_end = self.one("\n", "\r\n")
        quoting = self.one(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        buffer.write(self.mostly("", BYTE_ORDER_MARK))
        writer.writerow(header)
        for record in records:
            writer.writerow(self.one(record, record, record[:2], [*record, "surplus"]))
            buffer.write(
                self.one("", "", "", line_end, f'a "b" c,,d{line_end}', f" {line_end}")
            )
        content = buffer.getvalue()
        return self.one(
            content, content, content.rstrip("\r\n"), content[: len(content) // 2]
        )

    def listing_file(self, file_id: int) -> dict:
        header = self.choices(
            [*self.shop(), " Name ", "ZIP", "", "type"], k=self.randint(1, 10)
        )
        shops = [self.shop() for _ in range(self.randrange(8))]
        records = [
            [shop.get(name.strip().lower()) for name in header] for shop in shops
        ]
        body = self.mostly(self.csv_text(header, records), None, "", BYTE_ORDER_MARK)
        return {
            "file_id": file_id,
            "file_name": "shops.csv",
            "landed_at": day(1),
            "body": body,
        }

    def feed_record(self, fields: list[str]) -> dict:
        shop = self.shop()
        edge_case_values = (
            7304,
            7304.0,
            True,
            {"a": 1},
            [1, "x"],
            "[closed]",
            "{}",
            "=1",
            'q"\\',
        )
        record = {
            field: self.mostly(shop[FEED_FIELDS[field]], *edge_case_values)
            for field in fields
            if self.random() < 0.9
        }
        if self.random() < 0.3:
            nested = {
                "address": shop["street"],
                "city": "Nested",
                "zip": 7304,
                "STATE": "PA",
            }
            record[self.one("location", "Location")] = self.one(
                nested, "near", {"state": "DE"}
            )
        return record

    def feed_pull(self, pull_id: int) -> dict:
        fields = self.sample(list(FEED_FIELDS), self.randint(4, 10))
        records = [self.feed_record(fields) for _ in range(self.randrange(9))]
        body = json.dumps(
            records, ensure_ascii=self.one(True, False), indent=self.one(None, 1)
        )
        malformed_bodies = (
            body[:-2],
            "<html>",
            '{"name": "x"}',
            "[1]",
            "[{}, null]",
            f"{body} x",
            None,
        )
        return {
            "pull_id": pull_id,
            "feed": self.one(
                "portal a", "portal a", "portal b", f"portal {pull_id % 7}"
            ),
            "pulled_at": day(self.randrange(9)),
            "json_status": self.one(200, 200, 200, 403, None),
            "json_body": self.one(
                body, body, body, "[{}]", self.choice(malformed_bodies)
            ),
            "csv_status": self.one(200, 200, 500, None),
            "csv_body": self.csv_text(
                fields, [list(map(r.get, fields)) for r in records]
            ),
        }

    def switch(self) -> dict | None:
        captions = (
            "Medicinal",
            " ATCs",
            "watch",
            "Adult-Use",
            "recreational or medical",
            None,
        )
        switch = {
            "caption": self.choice(captions),
            "pressed": self.one(True, True, False, None),
        }
        return self.mostly(switch, None)

    def capture(self, capture_id: int) -> dict:
        return {
            "capture_id": capture_id,
            "url": f"https://gov.example/finder/{capture_id % 5}",
            "captured_at": day(self.randrange(4)),
            "switches": self.mostly(
                [self.switch() for _ in range(self.randrange(4))], None
            ),
        }

    def address_line(self) -> str:
        street = self.choice(STREETS)
        city = self.choice(CITIES)
        well_formed = f"{street}, {city}, NJ" + self.one(
            " 07304", "", " 07304, USA", "07304", " 073049"
        )
        malformed = (
            f"{street}, {city} NJ 07304",
            f"{street} ,\t{city} ,\xa0NJ",
            f"x\n{well_formed}",
            ", , NJ",
        )
        return self.mostly(well_formed, *malformed)

    def card(self, host: str) -> list[dict]:
        name = self.one(*SHOP_NAMES, f"The {host.partition('.')[0]} Room")
        elements = [
            {"tag": "h3", "line": self.dirty(name)},
            {"tag": "p", "line": self.dirty(self.address_line(), 0.02)},
            *(
                {"tag": "p", "line": part}
                for part in self.one(*PHONES, "Open").split("-")
            ),
            {
                "tag": "a",
                "line": self.one("Directions", None),
                "href": self.dirty(self.link()),
            },
            {
                "tag": "a",
                "line": self.dirty(self.one(host, "Website")),
                "href": f"https://{host}/",
            },
            {
                "tag": self.one("a", "button", "a", "p"),
                "line": self.dirty("Get Directions", 0),
            },
        ]
        return [element for element in elements if self.random() < 0.85]

    def finder_elements(self) -> list[dict]:
        """Generate two long frames and many short ones. Only odd capture ids have position gaps."""
        cards_per_frame = {(1, 1): 400, (2, 0): 330}
        for _ in range(60):
            cards_per_frame[self.randint(3, 30), self.randrange(3)] = self.randint(
                1, 25
            )
        rows = []
        for (capture_id, frame_no), card_count in cards_per_frame.items():
            hosts = [f"shop{n}.example{'.com' * (n % 3)}" for n in range(card_count)]
            elements = [element for host in hosts for element in self.card(host)]
            positions = (
                self.ids(len(elements)) if capture_id % 2 else range(len(elements))
            )
            for pos, element in zip(positions, elements):
                rows.append(
                    {
                        "capture_id": capture_id,
                        "frame_no": frame_no,
                        "pos": pos,
                        **element,
                    }
                )
        return rows

    def detail_panels(self, elements: list[dict]) -> list[dict]:
        """Generate panels. Some cards start with many empty ones, so the last positions matter."""
        rows = []
        for element in elements:
            if "Directions" in (element["line"] or "") and self.random() < 0.3:
                pages = [None] * self.mostly(0, 18) + [
                    self.html() for _ in range(self.one(1, 4))
                ]
                card = {**element, "marker_pos": element["pos"]}
                rows += [
                    {**card, "panel_no": 2 * n, "html": html}
                    for n, html in enumerate(pages)
                ]
        return rows

    def search(self, search_id: int) -> list[dict]:
        suffix = self.one("NJ dispensary", "New Jersey cannabis")
        terms = filter(None, (self.choice(SHOP_NAMES), self.one(*CITIES, None), suffix))
        search = {
            "search_id": search_id,
            "query_text": self.dirty(" ".join(terms), 0),
            "searched_at": day(self.one(1, 40, 40, 90)),
        }
        return [
            {**search, "layout": layout, "pos": rank**3, "href": self.search_link()}
            for layout in ("new", "classic")
            for rank in self.sample(range(1, 40), self.one(0, 1, 2, 4, 30))
        ]

    def search_link(self) -> str | None:
        return self.one(self.url(), self.dirty(self.link(), 0.3))

    def html(self) -> str | None:
        fragments = (
            *MARKUP,
            *(anchor.format(self.link()) for anchor in ANCHORS),
            self.choice(PHONES),
            f"<p>{self.address_line()}</p>",
            f"<li>{self.choice(STREETS)}<br>{self.one('Farport', *CITIES)}, NJ<br>",
            self.one("<!--", "<script>", "<a href=/x", "<", "", "", ""),
        )
        return "".join(self.choices(fragments, k=self.randrange(14))) or self.one(
            None, ""
        )

    def fetch(self, fetch_id: int) -> dict:
        moved_url = f"https://moved{self.randrange(25)}.example"
        url = self.one(
            "https://fernhall.example.com/", moved_url, *(self.url() for _ in range(5))
        )
        redirect_url = (
            f"https://moved{self.randrange(28)}.example/"
            if url == moved_url
            else self.url()
        )
        return {
            "fetch_id": fetch_id,
            "url": self.mostly(url, url, f" {url}", f"{url} "),
            "host": self.dirty(self.choice(HOSTS[:4]), 0),
            "fetched_at": day(self.randrange(40) / 2 - 1e-9),
            "status": self.mostly(self.mostly(200, 301, 399, 400), 403, 429, 500, None),
            "final_url": self.one(url, self.dirty(redirect_url, 0.2), redirect_url),
            "elapsed_ms": self.one(
                self.randrange(13_000), self.randrange(500), 12_000, None
            ),
            "html": self.mostly(self.html(), "<h1>For sale</h1>", self.html()),
        }
