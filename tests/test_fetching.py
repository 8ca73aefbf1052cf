"""Tests for HTTP fetching against fake sites, with no network access."""

import io
import urllib.request
from email import message_from_string
from urllib.response import addinfourl

from shopdex.plans import crawl
from shopdex.sources.tables import TABLE_SETTING_PREFIX
from shopdex.sources.web import MAX_BODY_BYTES, NO_RESPONSE, http_get, build_http_opener
from tests.support import collect_dicts, collect_tuples, write_tables

FAKE_RESPONSES = {
    "/old": (301, "Location: /caf%C3%A9", b""),
    "/caf%C3%A9": (200, "Content-Type: text/html; charset=latin-1", b"caf\xe9"),
    "/gone": (404, "Content-Type: text/html; charset=unheard-of", b"sorry"),
    "/huge": (200, "Content-Type: video/mp4", bytes(MAX_BODY_BYTES + 1)),
    "/loop": (302, "Location: /loop", b""),
    "/trap": (302, "Location: file:///etc/hostname", b""),
}


class FakeSiteHandler(urllib.request.BaseHandler):
    def http_open(self, request):
        if request.selector not in FAKE_RESPONSES:
            raise TimeoutError
        status, header, body = FAKE_RESPONSES[request.selector]
        response = addinfourl(
            io.BytesIO(body), message_from_string(header), request.full_url, status
        )
        response.msg = "made up"
        return response


def test_http_get_handles_redirects_encodings_and_failures():
    def get(url, timeout=5.0):
        return http_get(url, timeout, build_http_opener(FakeSiteHandler()))

    expected = (200, "http://a.example/caf%C3%A9", "café")
    assert get("http://a.example/old") == get("http://a.example/café") == expected
    assert get("http://a.example/gone") == (404, "http://a.example/gone", "sorry")
    assert get("http://a.example/huge") == (200, "http://a.example/huge", None)
    assert get("http://a.example/loop")[0] == get("http://a.example/trap")[0] == 302
    assert (
        get("http://a.example/silent")
        == get("http://a.example/old", timeout=-1)
        == NO_RESPONSE
    )
    assert get("file:///etc/hostname") == get("http://[broken") == NO_RESPONSE


def test_fetch_is_rate_limited_per_host_and_resumes_across_runs(spark, tmp_path):
    def fake_get(url, timeout):
        return 200, url, "201-055-0100" if url.endswith("/contact") else "Welcome"

    websites = [*(f"chain.example/{n}" for n in range(4)), "a.example", None]
    listings = [
        {"listing_id": n, "website": website} for n, website in enumerate(websites)
    ]
    data_dir = write_tables(tmp_path, listings=listings)
    log_dir = str(tmp_path / "log")
    options = {"log_dir": log_dir, "pause": 0.2, "slots": 3, "get": fake_get}
    first_run, second_run, third_run = (
        collect_dicts(crawl.polite_site_fetch(spark, data_dir, **options))
        for _ in range(3)
    )
    log_session = spark.newSession()
    log_session.conf.set(f"{TABLE_SETTING_PREFIX}site_fetches", log_dir)
    found_at = collect_tuples(
        crawl.site_crawl(log_session, data_dir).select("found_at")
    )

    times = sorted(
        fetch["fetched_at"] for fetch in first_run if fetch["host"] == "chain.example"
    )
    assert len(times) == 4
    assert (
        min(
            (later - earlier).total_seconds()
            for earlier, later in zip(times, times[1:])
        )
        >= 0.2
    )
    assert sorted(
        fetch["fetch_id"] for fetch in first_run + second_run + third_run
    ) == list(range(1, 8))
    assert found_at == [("/contact",)] * 5
