"""Jobs that parse fetched pages, crawl shop sites, and schedule and monitor fetches."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.crawl import (
    audit,
    domains,
    fetching,
    frontier,
    links,
    monitoring,
    pages,
    responses,
    sites,
)
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.sources.archive import append_to_archive, read_archive
from shopdex.sources.files import Location
from shopdex.sources.runs import Run, job_folder
from shopdex.sources.tables import Tables
from shopdex.sources.web import http_get
from shopdex.sources.workspace import materialize

MAX_REPORTED_HUBS = 20


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch of each page, which all crawl decisions are based on.

    One row per ``page_key``, the URL without trailing slashes. A page whose latest fetch failed
    counts as failed, even if earlier fetches succeeded.
    """
    return responses.latest_responses(Tables(spark, data_dir)["site_fetches"])


def page_text(
    spark: SparkSession, data_dir: str, all_references: bool = False
) -> DataFrame:
    """Extract the visible text from each response body.

    One row per fetch with a body. Scripts, styles and comments are stripped because they often
    contain digits that look like phone numbers. Common HTML character references are decoded by
    default; ``all_references`` decodes every named and numeric one.
    """
    return pages.extract_page_text(
        Tables(spark, data_dir).spread("site_fetches"), all_references
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from each fetched page.

    One row per link, numbered in page order. Duplicates are kept and relative links are not resolved.
    """
    return pages.extract_page_links(Tables(spark, data_dir).spread("site_fetches"))


def page_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the phone numbers from each fetched page.

    One row per fetch and number. Numbers in ``tel:`` links rank first, since sites only link their
    preferred contact number.
    """
    return pages.page_phones(Tables(spark, data_dir).spread("site_fetches"))


def embedded_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the frames embedded in the latest version of each page.

    A shop list, map or menu is usually served in a cross-domain frame and must be captured from
    the frame's URL. One row per page and frame, in page order.
    """
    return links.embedded_frames(Tables(spark, data_dir).spread("site_fetches"))


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw pages into lines of text at block-level tags, as a browser would.

    One row per non-empty line, numbered in page order.
    """
    return pages.extract_page_lines(Tables(spark, data_dir).spread("pages"))


def document_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract phone numbers from plain text.

    One row per document and normalized number, with its occurrence count and the raw text of its
    first occurrence.
    """
    return pages.extract_document_phones(Tables(spark, data_dir).spread("documents"))


def site_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each brand's site for a phone number.

    One row per distinct canonical website. The listed page is checked first, falling back to the
    origin, followed by the contact pages in order. ``found_at`` records which page had the number.
    """
    return _crawl_brand_sites(Tables(spark, data_dir)).drop("walk")


def directory_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve directory pages to the shops they list.

    One row per listed website hosted on a directory. A phone number on that page is used as is;
    otherwise the page's first link to a brand site is crawled. ``outcome`` records the result.
    """
    tables = Tables(spark, data_dir)
    fetches = tables.spread("site_fetches")
    rules = tables.rules
    directory_urls = sites.get_distinct_websites(tables["listings"]).where(
        sites.is_directory("website", rules)
    )
    latest_pages = sites.followed_pages(directory_urls, fetches, rules)
    return sites.resolve_websites(directory_urls, materialize(latest_pages), rules)


def phone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed phone numbers that do not appear on the shop's own site.

    Enrichment never overwrites a phone number, so an incorrect one would otherwise persist. One
    row per conflicting listing, with the site's number and the fetch it came from.
    """
    tables = Tables(spark, data_dir)
    return audit.phone_conflicts(
        tables["listings"], tables.spread("site_fetches"), tables.rules
    )


def website_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed website as live, moved, parked, down or not yet fetched.

    One row per listing with a website. A parked domain responds like a live one, but shows a
    broker's phone number. It is detected by a page that offers the domain for sale, or by sale
    wording shared with many other domains.
    """
    tables = Tables(spark, data_dir)
    latest_pages = responses.latest_responses(
        tables["site_fetches"], **audit.parking_columns()
    )
    return audit.get_website_status(tables["listings"], materialize(latest_pages))


def link_hubs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = domains.HITS_ITERATIONS,
) -> DataFrame:
    """Discover unlisted directories with HITS: domains that link to many authoritative domains.

    One row per domain in the link graph, with its hub and authority scores. The ``hubs`` stage
    ranks them all, and the report lists the top known directories and unlisted hubs.
    """
    tables = Tables(spark, data_dir)
    edges = domains.domain_links(tables.spread("site_fetches"), tables.rules)

    def collect_top_hubs(hubs: DataFrame) -> list[dict]:
        return [row.asDict() for row in hubs.orderBy("rank").take(MAX_REPORTED_HUBS)]

    with Run("link_hubs", tables, out_dir, rounds=rounds) as run:
        scores = run.table(
            "scores", lambda: domains.score_domains(edges, tables.rules, rounds)
        )
        hubs = run.table("hubs", lambda: domains.rank_hubs(scores))
        run.report(
            known_directories=collect_top_hubs(hubs.where("known_directory")),
            unlisted_hubs=collect_top_hubs(
                hubs.where(~tables.rules.match_any("domain"))
            ),
        )
    return scores


def registrable_domains(
    spark: SparkSession,
    data_dir: str,
    branches: int = domains.MIN_SHARED_SUFFIX_BRANCHES,
) -> DataFrame:
    """Group hosts into sites, keeping shared-hosting tenants separate and a brand's hosts together.

    One row per host. A suffix counts as shared if at least ``branches`` distinct labels precede
    it, so no public suffix list is needed.
    """
    tables = Tables(spark, data_dir)
    hosts = domains.get_known_hosts(
        tables["listings"], tables["search_hits"], tables["site_fetches"]
    )
    return domains.group_hosts_by_site(hosts, branches)


def unlisted_branches(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Find addresses that appear on shops' own sites but are missing from the listing.

    One row per domain and address, with a page that shows it. These are either new branches or
    listings with a mistyped address. Differences such as a suite number or a spelled-out "Street"
    do not count as a new branch.
    """
    tables = Tables(spark, data_dir)
    latest_pages = responses.latest_responses(
        tables.spread("site_fetches"), **audit.address_columns(state)
    )
    return audit.find_unlisted_branches(
        tables["listings"], latest_pages, tables.rules, state
    )


def contact_path_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hit rate of each contact path to show which are worth requesting.

    One row per path, with the number of crawls that tried it, received a response, and found a
    phone number there.
    """
    return frontier.compute_contact_path_stats(
        _crawl_brand_sites(Tables(spark, data_dir))
    )


def crawl_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the queue of pages to fetch next.

    For each site without a phone number, the first unfetched URL in its crawl order is enqueued.
    One row per page, with its position in the per-host queue.
    """
    tables = Tables(spark, data_dir)
    with Run("crawl_frontier", tables, out_dir) as run:
        metrics = {"hosts": "host_slot = 1"}
        return run.table(
            "queue", lambda: frontier.plan_fetches(_crawl_brand_sites(tables)), metrics
        )


def polite_site_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    timeout: float = monitoring.TIMEOUT_SECONDS,
    pause: float = fetching.REQUEST_DELAY_SECONDS,
    slots: int = fetching.SLOTS_PER_WAVE,
    get: fetching.FetchFunction = http_get,
) -> DataFrame:
    """Fetch the queued pages with a timeout and a per-host delay, and return the new log rows.

    The rows are appended to the archive at ``log_dir``, which defaults to a path in the job's
    directory and may also be the ``site_fetches`` table itself. Planning includes that archive, so
    each call advances the crawl by one step. A restarted run skips completed waves.
    """
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, "polite_site_fetch", out_dir)
    log_dir = log_dir or f"{job_dir}/log"

    def build_queue() -> DataFrame:
        fetch_log = tables.spread("site_fetches")
        if log_dir != tables.path("site_fetches") and Location(spark, log_dir).exists():
            fetch_log = fetch_log.unionByName(
                read_archive(spark, log_dir).drop("fetch_date")
            )
        max_fetch_id = fetch_log.agg(F.max("fetch_id")).first()[0] or 0
        return fetching.assign_fetch_waves(
            frontier.plan_fetches(_crawl_brand_sites(tables, fetch_log)),
            max_fetch_id,
            slots,
        )

    with Run("waves", tables, job_dir, slots=slots) as run:
        queue = run.table("queue", build_queue, partition_by=["wave"])
        wave_results = []
        for wave_number in range((queue.agg(F.max("wave")).first()[0] or 0) + 1):
            wave = queue.where(F.col("wave") == wave_number)
            fetch_wave = partial(fetching.fetch_pages, wave, get, timeout, pause)
            wave_results.append(
                run.table(
                    f"wave{wave_number}", fetch_wave, {"no_answer": "status IS NULL"}
                )
            )
        new_fetches = reduce(DataFrame.unionByName, wave_results)
        append_to_archive(new_fetches, log_dir)
    return new_fetches


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outages, defined as periods of consecutive failed fetches of a page.

    One row per outage. ``recovered_at`` is null while the outage is ongoing, and ``was_up``
    distinguishes a page that went down from one that was never available.
    """
    return monitoring.find_outages(Tables(spark, data_dir)["site_fetches"])


def page_phone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fetches at which a page's phone number changed.

    Listings enriched from such a page are stale. Failed fetches and fetches without a number are
    ignored.
    """
    return monitoring.find_phone_changes(Tables(spark, data_dir).spread("site_fetches"))


def approx_fetch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch latency to help tune the timeout.

    One row per UTC week and outcome, with exact counts and approximate percentiles.
    """
    return monitoring.compute_response_time_stats(
        Tables(spark, data_dir)["site_fetches"]
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the full redirect chain of each moved site.

    One row per origin that redirects to another, with its final destination and hop count, or an
    indication of a redirect loop.
    """
    return links.resolve_redirect_chains(Tables(spark, data_dir)["site_fetches"])


def phone_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link distance from each page to a phone number on the same site.

    This finds numbers on pages that no contact path covers. One row per successfully fetched page;
    ``hops`` and ``phone`` are null if no number is reachable.
    """
    return links.compute_hops_to_phone(Tables(spark, data_dir).spread("site_fetches"))


def _crawl_brand_sites(tables: Tables, fetches: DataFrame | None = None) -> DataFrame:
    fetches = tables.spread("site_fetches") if fetches is None else fetches
    brand_sites = sites.get_brand_sites(tables["listings"], tables.rules)
    return sites.crawl_sites(
        brand_sites,
        sites.get_crawl_responses(brand_sites, fetches, **responses.phone_columns()),
    )
