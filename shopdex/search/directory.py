"""Match search queries against the shop directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions.text import words
from shopdex.operators.keyed import skew_aware_join, top_n_per_key
from shopdex.operators.set_join import set_containment_join
from shopdex.search.candidates import query_key
from shopdex.sources.workspace import materialize

RESULTS_PER_QUERY = 5


def answer_queries(
    hits: DataFrame, shops: DataFrame, limit: int = RESULTS_PER_QUERY
) -> DataFrame:
    """Return the top shops for each logged query that contains all their name and city tokens.

    Shops are ranked by descending token count, with ties broken by ``listing_id``.
    """
    token_key = F.array_join(F.sort_array(words(F.concat_ws(" ", "name", "city"))), " ")
    tokenized = shops.where(F.size(words("name")) > 0).select(
        "listing_id", token_key.alias("text")
    )
    # Shops with the same tokens match the same queries, so only the first `limit` can be returned.
    candidates = materialize(
        top_n_per_key(tokenized, ["text"], ["listing_id"], limit, "place")
    )
    matches = set_containment_join(
        candidates, hits.select(query_key().alias("text")), words
    )
    results = skew_aware_join(
        matches.toDF("text", "query_key"), candidates, ["text"]
    ).withColumn("matched_words", F.size(F.split("text", " ")))
    order = [F.desc("matched_words"), "listing_id"]
    top_results = top_n_per_key(results, ["query_key"], order, limit, "result_no")
    return top_results.select("query_key", "result_no", "listing_id", "matched_words")
