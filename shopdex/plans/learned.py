"""Model scoring jobs. All evaluation metrics in their reports are computed on held-out rows."""

from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.crawl import responses, sites
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.learning import (
    address_split,
    bad_names,
    extraction,
    menu_platform,
    pair_match,
    website_choice,
)
from shopdex.learning import similar_shops as similarity
from shopdex.listings.cleaning import distinct_shops
from shopdex.operators.keyed import skew_aware_join
from shopdex.search.candidates import key_hits_by_query, get_latest_top_hits
from shopdex.sources.runs import Run
from shopdex.sources.tables import Tables
from shopdex.sources.workspace import materialize, materialize_counted


def learned_website_choice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select a website from the search results using a model trained on curated websites.

    One row per query. The report compares the model's accuracy with the rule-based baseline.
    """
    tables = Tables(spark, data_dir)
    inputs = tables["search_hits"], tables["curated_listings"], tables.rules
    with Run("learned_website_choice", tables, out_dir) as run:
        metrics = {
            "checkable": "model_right IS NOT NULL",
            "model_right": "model_right",
            "rule_right": "rule_right",
        }
        choices = run.table(
            "choices", lambda: website_choice.choose_websites(*inputs), metrics
        )
        counts = run.counts("choices")
        run.report(
            model_accuracy=_safe_ratio(counts["model_right"], counts["checkable"]),
            rule_accuracy=_safe_ratio(counts["rule_right"], counts["checkable"]),
        )
    return choices.select("query_key", "website", "score")


def learned_address_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Split addresses into street and city with a model that handles missing commas and accents.

    One row per line that starts with a digit and has two or more words before the state code. The
    report compares the model's accuracy with the fixed pattern's, with and without commas.
    """
    tables = Tables(spark, data_dir)
    labels = address_split.build_address_labels(tables["curated_listings"])
    lines = address_split.find_candidate_address_lines(tables["finder_elements"], state)

    def split_addresses() -> DataFrame:
        materialized_lines = materialize(lines)
        parts = address_split.with_accuracy_flags(
            address_split.split_address_lines(materialized_lines, model, state),
            labels,
            state,
        )
        return skew_aware_join(
            materialized_lines, materialize(parts), ["line"], "inner"
        )

    with Run("learned_address_split", tables, out_dir, state=state) as run:
        model = run.table("model", lambda: address_split.train(labels))
        addresses = run.table(
            "addresses", split_addresses, address_split.ACCURACY_CONDITIONS
        )
        run.report(accuracy=address_split.compute_accuracies(run.counts("addresses")))
    return addresses.select(*lines.columns, "street", "city", "zip")


def learned_pair_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score candidate duplicate pairs with a model trained on the labeled pairs.

    One row per pair, labeled or not, so that the most likely duplicates can be reviewed first. The
    report includes precision and recall.
    """
    tables = Tables(spark, data_dir)
    pairs = tables["reviewed_pairs"]
    listings = tables["listings"]
    with Run("learned_pair_match", tables, out_dir) as run:
        metrics = {
            "same": "truth",
            "claimed": "predicted AND truth IS NOT NULL",
            "found": "predicted AND truth",
        }
        scores = run.table(
            "scores", lambda: pair_match.score_pairs(pairs, listings), metrics
        )
        counts = run.counts("scores")
        run.report(
            precision=_safe_ratio(counts["found"], counts["claimed"]),
            recall=_safe_ratio(counts["found"], counts["same"]),
        )
    return scores.select("pair_id", "score", "predicted")


def learned_bad_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how likely each name is to be a UI label, opening hours or an address.

    One row per named listing. ``known_bad`` is the ground truth from the curated listings, where
    they include the address.
    """
    tables = Tables(spark, data_dir)
    listings = tables.spread("listings")
    curated = tables["curated_listings"]
    with Run("learned_bad_names", tables, out_dir) as run:
        metrics = {"known_bad": "truth", "known_good": "NOT truth"}
        scores = run.table(
            "scores", lambda: bad_names.score_names(listings, curated), metrics
        )
        if all(run.counts("scores").values()):
            labeled = scores.dropna().withColumn("label", F.col("truth").cast("double"))
            evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
            run.report(area_under_roc=evaluator.evaluate(labeled))
    return scores.selectExpr("listing_id", "truth AS known_bad", "score")


def learned_menu_platform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a page's menu platform from its markup, for cases where no URL identifies it.

    The model is trained on pages that do reference their platform's host. One row per successfully
    fetched page on a shop's own domain; the report includes per-platform accuracy.
    """
    tables = Tables(spark, data_dir)
    fetches = tables.spread("site_fetches")
    rules = tables.rules
    with Run("learned_menu_platform", tables, out_dir) as run:
        predictions = run.table(
            "predictions", lambda: menu_platform.predict_platforms(fetches, rules)
        )
        is_correct = F.expr("predicted_platform <=> known_platform").cast("double")
        by_platform = predictions.dropna(subset="known_platform").groupBy(
            "known_platform"
        )
        run.report(accuracy=dict(by_platform.agg(F.avg(is_correct)).collect()))
    return predictions


def similar_shops(
    spark: SparkSession, data_dir: str, count: int = similarity.NUM_NEIGHBOURS
) -> DataFrame:
    """Find each shop's ``count`` nearest neighbours by city, name and site text.

    ``similarity`` is the cosine similarity over all features of both shops, with rare features
    weighted higher. ``shared_traits`` lists the features they have in common.
    """
    tables = Tables(spark, data_dir)
    columns = ["name", "city", "website"]
    deduplicated = distinct_shops(tables["listings"], columns).select(
        "listing_id", *columns
    )
    shops, shop_count = materialize_counted(deduplicated)
    fetches = tables.spread("site_fetches")
    websites = sites.get_distinct_websites(shops)
    pages = responses.get_site_responses(
        fetches, websites, **similarity.terms_columns()
    )
    return similarity.find_nearest_shops(
        similarity.build_shop_profiles(shops, pages, shop_count), count
    )


def model_contact_extraction(
    spark: SparkSession,
    data_dir: str,
    model: extraction.Model,
    out_dir: str | None = None,
) -> DataFrame:
    """Use a language model to suggest missing websites, and phones that the site crawl missed.

    Returns the listings sent to the model, with the suggestions that are grounded in the evidence.
    Model responses are checkpointed before use, so a restart does not incur their cost again.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", "search_hits", "site_fetches")

    def build_prompts() -> DataFrame:
        page_columns = {**responses.phone_columns(), **responses.text_columns()}
        pages = materialize(
            responses.latest_responses(tables.spread("site_fetches"), **page_columns)
        )
        listings = materialize(
            sites.enrich_from_home_pages(tables["listings"], pages.drop("text"))
        )
        top_hits = materialize(
            get_latest_top_hits(key_hits_by_query(tables["search_hits"], ["title"]))
        )
        phone_prompts = extraction.build_phone_prompts(listings, pages)
        return extraction.build_website_prompts(listings, top_hits).unionByName(
            phone_prompts
        )

    with Run("model_contact_extraction", tables, out_dir) as run:
        prompts = run.table("questions", build_prompts)
        completions = run.table("answers", partial(extraction.ask, prompts, model))
        return run.table(
            "contacts",
            partial(extraction.grounded_contacts, prompts, completions),
            {"websites": "website IS NOT NULL", "phones": "phone IS NOT NULL"},
        )


def _safe_ratio(numerator: int, denominator: int) -> float | None:
    return numerator / denominator if denominator else None
