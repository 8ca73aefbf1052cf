"""Extract candidate websites from the latest search for each query."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions import urls
from shopdex.functions.text import strip
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.fragment_join import find_contained_fragments
from shopdex.operators.keyed import skew_aware_join, top_n_per_key
from shopdex.operators.ordered import position_chunk
from shopdex.sources.host_rules import SEARCH_BAN, HostRules
from shopdex.sources.workspace import materialize

LINKS_PER_SEARCH = 10

# The two result page layouts. The second is a fallback for when the first has too few links.
MAIN_LAYOUT, SPARE_LAYOUT = "new", "classic"
MIN_MAIN_LINKS = 2
MAIN_TIER, SPARE_TIER, NO_LINK = range(3)

SEARCH_COLUMNS = ("query_key", "searched_at", "search_id")


def query_key() -> Column:
    return F.lower(strip("query_text"))


def is_link() -> Column:
    return F.col("href").startswith("http")


def key_hits_by_query(hits: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Add ``query_key`` and a ``tier`` that ranks main links, fallback links, then other hits."""
    layout = F.when(is_link(), F.col("layout"))
    tier = F.when(layout == MAIN_LAYOUT, MAIN_TIER).when(
        layout == SPARE_LAYOUT, SPARE_TIER
    )
    keyed = hits.withColumns(
        {"query_key": query_key(), "tier": tier.otherwise(NO_LINK)}
    )
    return keyed.select(*SEARCH_COLUMNS, "tier", "pos", "href", *extra_columns)


def get_latest_top_hits(keyed_hits: DataFrame) -> DataFrame:
    """Return one row per query, with its latest search and that search's top ``hits`` in order.

    Hits are pre-aggregated by position chunk, which deduplicates them and bounds the group size for
    any search length. Results for subsets of the log can be merged to get those for the full log.
    """

    def take_top_hits(hits: Column) -> Column:
        return F.slice(F.sort_array(hits), 1, LINKS_PER_SEARCH).alias("hits")

    hit = F.struct(
        *[column for column in keyed_hits.columns if column not in SEARCH_COLUMNS]
    )
    chunks = keyed_hits.groupBy(
        *reversed(SEARCH_COLUMNS), "tier", position_chunk("pos").alias("run")
    ).agg(take_top_hits(F.collect_set(hit)))
    order = [F.desc("searched_at"), F.desc("search_id"), "tier", "run"]
    search_key = F.struct("searched_at", "search_id")
    latest_search_key = F.first(search_key).over(
        Window.partitionBy("query_key").orderBy(*order)
    )
    return (
        top_n_per_key(chunks, ["query_key"], order, LINKS_PER_SEARCH, "place")
        .withColumn("is_latest", search_key == latest_search_key)
        .where("is_latest")
        .groupBy(*SEARCH_COLUMNS)
        .agg(take_top_hits(F.flatten(F.collect_list("hits"))))
    )


def hit_address(hit: Column) -> Column:
    return urls.canonical(strip(hit["href"]))


def with_candidates(top_hits: DataFrame, rules: HostRules) -> DataFrame:
    """Add each query's distinct canonical ``urls``, their ``bans`` flags, and the ``best`` URL.

    ``best`` is the first unbanned URL, or the first if all are banned. Supports any ban list size.
    """
    main_links = F.filter("hits", lambda hit: hit["tier"] == MAIN_TIER)
    all_links = F.filter("hits", lambda hit: hit["tier"] != NO_LINK)
    links = F.when(F.size(main_links) >= MIN_MAIN_LINKS, main_links).otherwise(
        all_links
    )
    candidates = with_columns_evaluated_once(
        top_hits, urls=F.array_distinct(F.transform(links, hit_address))
    )
    if rules.long_bans is None:
        bans = F.transform("urls", lambda url: rules.match(urls.host(url), SEARCH_BAN))
        flagged = with_columns_evaluated_once(candidates, bans=bans)
    else:
        flagged = _with_bans_from_table(materialize(candidates), rules.long_bans)
    best_position = F.greatest(F.array_position("bans", False), F.lit(1)).cast("int")
    return flagged.withColumn("best", F.try_element_at("urls", best_position))


def _with_bans_from_table(candidates: DataFrame, fragments: DataFrame) -> DataFrame:
    """Match each distinct host once. As with literal rules, an empty fragment bans every host."""
    hosts = candidates.select(
        "query_key", F.explode(F.transform("urls", urls.host)).alias("text")
    )
    banned_hosts = materialize(
        find_contained_fragments(hosts, fragments).select("text").distinct()
    )
    by_query = skew_aware_join(hosts, banned_hosts, ["text"], "semi").groupBy(
        "query_key"
    )
    flagged = skew_aware_join(
        candidates, by_query.agg(F.collect_set("text").alias("caught")), ["query_key"]
    )
    has_empty_fragment = not fragments.where("fragment = ''").isEmpty()

    def is_banned(url: Column) -> Column:
        return (
            F.array_contains("caught", urls.host(url)).eqNullSafe(True)
            | has_empty_fragment
        )

    return with_columns_evaluated_once(
        flagged, bans=F.transform("urls", is_banned)
    ).drop("caught")


def query_results(hits: DataFrame, rules: HostRules) -> DataFrame:
    """Return one row per logged query, with the candidates from its latest search."""
    results = with_candidates(get_latest_top_hits(key_hits_by_query(hits)), rules)
    return results.select("query_key", "urls", "bans", "best")


def explode_candidates(results: DataFrame) -> DataFrame:
    """Return one row per candidate, with ``candidate_no``, ``url``, ``banned`` and ``is_best``."""
    exploded = results.select("*", F.posexplode("urls").alias("place", "url"))
    return exploded.select(
        *[
            column
            for column in results.columns
            if column not in ("urls", "bans", "best")
        ],
        (F.col("place") + 1).alias("candidate_no"),
        "url",
        F.get("bans", "place").alias("banned"),
        (F.col("url") == F.col("best")).alias("is_best"),
    )


def searched_queries(hits: DataFrame) -> DataFrame:
    """Return one row per logged query, with a ``has_links`` flag for its latest search."""
    has_links = (F.col("tier") != NO_LINK).alias("has_links")
    latest = F.max(F.struct("searched_at", "search_id", has_links))
    return (
        key_hits_by_query(hits)
        .groupBy("query_key")
        .agg(latest["has_links"].alias("has_links"))
    )
