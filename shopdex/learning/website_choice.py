"""Select each shop's own website from search results, using a model trained on curated websites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName, urls
from shopdex.functions.text import literal_pattern, words
from shopdex.learning.cross_fit import score_out_of_fold, assemble_features, assign_fold
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import last_per_key, skew_aware_join
from shopdex.search import candidates as search
from shopdex.search.quality import get_curated_websites
from shopdex.search.websites import query_suffixes, query_texts
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize


def choose_websites(hits: DataFrame, curated: DataFrame, rules: HostRules) -> DataFrame:
    """Return the model's predicted ``website`` and its ``score`` for each query.

    For queries whose candidates include a curated website, ``model_right`` and ``rule_right``
    indicate whether the model and the rule-based baseline selected it.
    """
    candidates = materialize(_build_candidates(hits, rules))
    query_key = F.explode(F.array(*map(F.lower, query_texts().values()))).alias(
        "query_key"
    )
    labels = get_curated_websites(curated).select(query_key, "domain").distinct()
    domain_counts = candidates.groupBy("domain").agg(F.count("*").alias("reach"))
    labelled_queries = (
        labels.select("query_key").distinct().withColumn("labelled", F.lit(True))
    )
    examples = skew_aware_join(
        skew_aware_join(candidates, domain_counts, ["domain"]),
        labelled_queries,
        ["query_key"],
    )
    examples = skew_aware_join(
        examples, labels.withColumn("correct", F.lit(True)), ["query_key", "domain"]
    )
    scored = score_out_of_fold(
        examples.select(
            "query_key",
            "url",
            "is_best",
            (-F.col("candidate_no")).alias("earliness"),
            F.when(F.col("labelled"), F.isnotnull("correct")).alias("truth"),
            assign_fold("shop"),
            assemble_features(_feature_columns()),
        )
    )
    predictions = last_per_key(
        scored,
        ["query_key"],
        ["score", "is_best", "earliness"],
        answerable=F.bool_or("truth"),
        found_by_rule=F.bool_or(F.expr("truth AND is_best")),
    )
    return predictions.select(
        "query_key",
        F.col("url").alias("website"),
        "score",
        F.when(F.col("answerable"), F.col("truth")).alias("model_right"),
        F.when(F.col("answerable"), F.col("found_by_rule")).alias("rule_right"),
    )


def _build_candidates(hits: DataFrame, rules: HostRules) -> DataFrame:
    """Return candidates with their ``title`` and ``domain``, and their query's ``shop`` and ``terms``."""
    suffix_pattern = "|".join(
        literal_pattern(suffix.lower()) for suffix in query_suffixes().values()
    )
    shop = F.regexp_replace("query_key", rf" (?:{suffix_pattern})\z", "")
    top_hits = search.get_latest_top_hits(search.key_hits_by_query(hits, ["title"]))
    results = with_columns_evaluated_once(
        search.with_candidates(top_hits, rules),
        shop=shop,
        terms=F.filter(words(shop), lambda word: F.length(word) > 3),
        addresses=F.transform("hits", search.hit_address),
    )
    hit_position = F.array_position("addresses", F.col("url")).cast("int")
    candidates = search.explode_candidates(results).withColumns(
        {
            "title": F.element_at("hits", hit_position)["title"],
            "domain": urls.domain("url"),
        }
    )
    same_domain_count = F.count("*").over(Window.partitionBy("query_key", "domain"))
    return candidates.drop("addresses", "hits").withColumn(
        "siblings", same_domain_count
    )


def _feature_columns() -> dict[str, Column]:
    def query_coverage(text: ColumnOrName) -> Column:
        matched_terms = F.filter("terms", lambda word: F.contains(text, word))
        return F.length(F.array_join(matched_terms, "")) / F.greatest(
            F.length("shop"), F.lit(1)
        )

    domain_has_first_term = F.contains("domain", F.get("terms", 0))
    return {
        "rank": 1 / F.col("candidate_no"),
        "banned": F.col("banned"),
        "picked by the rule": F.col("is_best"),
        "domain holds the first word": domain_has_first_term,
        "domain holds the second word": F.contains("domain", F.get("terms", 1)),
        "query found in the domain": query_coverage("domain"),
        "query found in the address": query_coverage(F.lower("url")),
        "query found in the title": query_coverage(F.lower("title")),
        "home page": F.col("url").rlike(rf"{urls.ORIGIN_PATTERN}/?\z"),
        "path depth": F.regexp_count("url", F.lit("/")),
        "results on the domain": F.col("siblings"),
        "reach of the domain": F.log("reach"),
        "reach of an unrelated domain": F.when(~domain_has_first_term, F.log("reach")),
    }
