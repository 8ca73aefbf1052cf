"""Fill in missing listing websites from search results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions.addresses import DEFAULT_STATE, STATE_NAMES
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import skew_aware_join


def query_suffixes(state: str = DEFAULT_STATE) -> dict[str, str]:
    """Return the suffixes appended to a shop's name and city; the second is the fallback."""
    state_name = STATE_NAMES.get(state, state)
    return {
        "first_query": f"{state} dispensary",
        "second_query": f"{state_name} cannabis",
    }


def query_texts(state: str = DEFAULT_STATE) -> dict[str, Column]:
    """Return the search query expressions for a cleaned listing row."""
    return {
        query_name: F.concat_ws(" ", "name", "city", F.lit(suffix))
        for query_name, suffix in query_suffixes(state).items()
    }


def with_search_results(
    listing: DataFrame, results: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Add the results of both queries as ``first_result`` and ``second_result``.

    A result is null if the query was never searched.
    """
    result_struct = F.struct(
        *[column for column in results.columns if column != "query_key"]
    )
    for result_col, query_text in zip(
        ("first_result", "second_result"), query_texts(state).values()
    ):
        lookup = results.select("query_key", result_struct.alias(result_col))
        keyed_listing = listing.withColumn("query_key", F.lower(query_text))
        listing = skew_aware_join(keyed_listing, lookup, ["query_key"]).drop(
            "query_key"
        )
    return listing


def _needs_search() -> Column:
    return F.isnull("website") & F.isnotnull("name")


def fill_from_search(
    listing: DataFrame, results: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Fill missing websites in the output of ``carry_over_websites`` with the best search result.

    ``found_by`` records the source of each website. Rows that need no search bypass the joins.
    """
    # Both branches filter on the flag on top of the same plan, so they reuse its shuffles.
    flagged = with_columns_evaluated_once(
        listing.drop("website_fill_only"), needs_search=_needs_search()
    )
    website_source = F.when(F.col("matched"), "saved").otherwise("listing")
    passthrough = flagged.where("NOT needs_search").withColumn(
        "found_by", F.when(F.isnotnull("website"), website_source)
    )

    first_url = F.col("first_result.best")
    second_url = F.col("second_result.best")
    source_query = F.when(first_url.isNotNull(), "first_query").when(
        second_url.isNotNull(), "second_query"
    )
    best_results = results.select("query_key", "best").dropna()
    filled = with_search_results(
        flagged.where("needs_search"), best_results, state
    ).withColumns(
        {"website": F.coalesce(first_url, second_url), "found_by": source_query}
    )
    return passthrough.union(filled.select(*passthrough.columns)).drop(
        "matched", "needs_search"
    )


def pending_searches(
    listing: DataFrame, search_status: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return rows that need a website, with both queries and the untried ``next_query``.

    ``search_status`` records whether the latest search for each ``query_key`` ``has_links``.
    """
    pending = with_search_results(listing.where(_needs_search()), search_status, state)
    pending = pending.withColumns(query_texts(state))
    needs_fallback = ~F.col("first_result.has_links") & F.isnull("second_result")
    next_query = F.when(F.isnull("first_result"), F.col("first_query")).when(
        needs_fallback, F.col("second_query")
    )
    return pending.withColumn("next_query", next_query).drop(
        "first_result", "second_result"
    )
