"""Jobs that process the web search log."""

from pyspark.sql import DataFrame, SparkSession

from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.listings.cleaning import distinct_shops
from shopdex.listings.merging import carry_over_websites
from shopdex.search import (
    candidates,
    directory,
    ownership,
    quality,
    screening,
    websites,
)
from shopdex.sources.runs import Run, value_count_conditions
from shopdex.sources.tables import Tables


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate websites from the latest search for each query.

    Returns one row per distinct canonical URL in the top ten links. ``is_best`` marks the first
    unbanned URL, or the first URL if all are banned.
    """
    tables = Tables(spark, data_dir)
    return candidates.explode_candidates(
        candidates.query_results(tables["search_hits"], tables.rules)
    )


def search_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Write the next search queries to run for shops that still have no website.

    Returns those listings with their ``next_query``, which is null when no queries remain.
    """
    tables = Tables(spark, data_dir)
    resumed = carry_over_websites(tables["listings"], tables.get("saved_listings"))
    searched = candidates.searched_queries(tables["search_hits"])
    pending = websites.pending_searches(resumed, searched, state)
    columns = ["listing_id", *websites.query_suffixes(), "next_query"]
    with Run("search_worklist", tables, out_dir, state=state) as run:
        worklist = run.table("worklist", lambda: pending.select(*columns))
        run.table(
            "next_queries", lambda: worklist.select("next_query").dropna().distinct()
        )
    return worklist


def search_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the selected search results against the curated websites.

    Returns one row per curated shop. ``verdict`` separates selection errors from search misses.
    """
    tables = Tables(spark, data_dir)
    hits = tables["search_hits"]
    curated = tables["curated_listings"]
    with Run("search_accuracy", tables, out_dir) as run:
        results = run.table(
            "query_results", lambda: candidates.query_results(hits, tables.rules)
        )
        metrics = value_count_conditions("verdict", quality.VERDICTS)
        return run.table(
            "verdicts", lambda: quality.evaluate_picks(curated, results), metrics
        )


def ban_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest domains for the search ban list.

    Returns one row per unbanned domain that appears for many shops whose names it does not contain,
    with the number of times it was incorrectly selected.
    """
    return quality.find_unrelated_domains(search_candidates(spark, data_dir))


def approx_host_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct queries and URLs for each host in the search results.

    Returns one row per host and month, plus an ``ALL`` total for each host.
    """
    return quality.estimate_host_reach(Tables(spark, data_dir).spread("search_hits"))


def directory_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged query against the shop directory.

    A shop matches if the query contains every word of its name and city. Returns up to five rows
    per query, ranked by the number of matched words.
    """
    tables = Tables(spark, data_dir)
    shops = distinct_shops(tables["listings"], ["name", "city"])
    return directory.answer_queries(tables["search_hits"], shops)


def host_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match search result hosts against all host rules and all curated shop domains.

    Returns one row per host and rule whose fragment it contains. Curated domains form the
    ``claimed`` list. Rules are kept in a DataFrame, so there is no limit on their number.
    """
    tables = Tables(spark, data_dir)
    claimed_rules = screening.build_claimed_domain_rules(tables["curated_listings"])
    rules = tables["host_rules"].select(*claimed_rules.columns).union(claimed_rules)
    matches = screening.match_host_rules(
        screening.count_hits_by_host(tables["search_hits"]), rules
    )
    return matches.select("host", "list_name", "fragment", "strict", "hits")


def unclaimed_websites(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Select websites from search results, excluding domains owned by other shops.

    Returns one row per named listing that has search results but no website. ``website`` prefers
    the domain of a curated shop with the same name (``standing`` is ``own``), falls back to an
    unclaimed domain (``free``), and is null if all results are banned or owned by other shops
    (``rival_links``). ``top_result`` is the URL that the ban list alone would select.
    """
    tables = Tables(spark, data_dir)
    results = candidates.query_results(tables["search_hits"], tables.rules)
    links = ownership.get_listing_candidates(tables["listings"], results, state)
    return ownership.pick_unclaimed_links(
        ownership.with_ownership_status(links, tables["curated_listings"])
    )
