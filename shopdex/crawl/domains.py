"""Infer from the data which domains are directories and which are shared hosting suffixes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.responses import latest_responses
from shopdex.functions import markup, urls
from shopdex.functions.text import SPACE, strip
from shopdex.listings.websites import with_website
from shopdex.operators.hubs import compute_hits_scores
from shopdex.operators.keyed import skew_aware_join
from shopdex.operators.ordered import add_global_row_number
from shopdex.search.candidates import is_link
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

HITS_ITERATIONS = 20
# A brand has only a few subdomains, so a suffix with this many indicates a hosting provider.
MIN_SHARED_SUFFIX_BRANCHES = 10

# Matches userinfo, a port, whitespace, an empty label, or a numeric last label (an IP address).
_INVALID_HOSTNAME_PATTERN = rf"[:@{SPACE}]|^\.|\.\.|\.[0-9]*+\z"


def domain_links(fetches: DataFrame, rules: HostRules) -> DataFrame:
    """Return cross-domain links in the latest responses as ``source`` and ``target`` edges."""

    def is_crawlable(href: Column) -> Column:
        return urls.is_http(href) & ~rules.match(urls.host(href), "crawl_ban")

    targets = F.array_distinct(
        F.transform(F.filter(markup.links("html"), is_crawlable), urls.domain)
    )
    pages = latest_responses(fetches, targets=targets)
    adjacency_lists = pages.select(
        urls.domain(strip("final_url")).alias("source"), "targets"
    )
    links = adjacency_lists.select("source", F.explode("targets").alias("target"))
    return links.where("source != '' AND target != '' AND source != target")


def score_domains(
    links: DataFrame, rules: HostRules, iterations: int = HITS_ITERATIONS
) -> DataFrame:
    """Compute HITS hub and authority scores per linked ``domain`` and flag known directories."""
    scores = compute_hits_scores(links, iterations).withColumnRenamed("node", "domain")
    return scores.withColumn("known_directory", rules.match("domain", "directory"))


def rank_hubs(scores: DataFrame) -> DataFrame:
    """Rank known directories and domains with outbound links by descending hub score, from 1."""
    hubs = scores.where("links_out > 0 OR known_directory").withColumn(
        "_behind", -F.col("hub")
    )
    ranked = add_global_row_number(hubs, ["_behind", "domain"], "rank")
    return ranked.select("rank", "domain", "hub", "links_out", "known_directory")


def get_known_hosts(
    listing: DataFrame, hits: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the ``host`` of every listed website, search hit, requested URL and final URL."""
    url_sources = [
        with_website(listing.select("website")),
        hits.where(is_link()).select("href"),
        fetches.select(F.explode(F.array("url", "final_url"))),
    ]
    return reduce(DataFrame.union, url_sources).select(
        urls.host(strip("website")).alias("host")
    )


def group_hosts_by_site(
    hosts: DataFrame, branches: int = MIN_SHARED_SUFFIX_BRANCHES
) -> DataFrame:
    """Return each distinct hostname with its ``shared_suffix``, ``site_domain`` and ``site_hosts``.

    The hostnames' labels, read right to left, form a trie that is stored as an edge table. A suffix
    is shared if it is a single label or has at least ``branches`` children. A host's site domain
    is its longest shared suffix plus one more label.
    """
    host = F.col("host")
    hostnames = (
        hosts.select(host)
        .distinct()
        .where(host.contains(".") & ~host.rlike(_INVALID_HOSTNAME_PATTERN))
    )
    hostnames = materialize(
        hostnames.withColumn("labels", F.size(F.split(host, r"\.")))
    )
    trie_edges = (
        hostnames.where("labels > 2")
        .selectExpr("host", "explode(sequence(2, labels - 1)) AS depth")
        .withColumns(
            {"suffix": _last_labels("depth"), "child": _last_labels("depth + 1")}
        )
    )
    child_counts = (
        trie_edges.select("suffix", "child").distinct().groupBy("suffix").count()
    )
    shared_suffixes = child_counts.where(F.col("count") >= branches).select("suffix")
    suffixes_by_host = skew_aware_join(
        trie_edges.drop("child"), shared_suffixes, ["suffix"], "semi"
    ).groupBy("host")
    suffix_depths = hostnames.join(
        suffixes_by_host.agg(F.max("depth").alias("depth")), "host", "left"
    ).fillna(1)
    sites = materialize(
        suffix_depths.select(
            "host",
            _last_labels("depth").alias("shared_suffix"),
            _last_labels("depth + 1").alias("site_domain"),
        )
    )
    host_counts = sites.groupBy("site_domain").agg(F.count("*").alias("site_hosts"))
    return skew_aware_join(sites, host_counts, ["site_domain"])


def _last_labels(count_expr: str) -> Column:
    return F.expr(f"substring_index(host, '.', -({count_expr}))")
