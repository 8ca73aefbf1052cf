"""Predict a menu's platform from its embedding markup, for shops that hide the platform's host."""

from functools import reduce

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.platforms import platform_columns
from shopdex.crawl.responses import latest_responses
from shopdex.functions import urls
from shopdex.functions.text import SPACE
from shopdex.learning.cross_fit import SCORE_DIGITS, cross_fit, assign_fold
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

_NUM_FEATURES = 1 << 14
_URL_PATTERN = rf"""(?i)https?://[^"'<>{SPACE}]*+"""


def extract_markup_terms(html_col: str) -> Column:
    """Extract a page's class and id names, both whole and tokenized, after stripping all URLs.

    Labels are derived from the URLs, so keeping them would cause label leakage.
    """
    stripped_html = F.lower(F.regexp_replace(html_col, _URL_PATTERN, ""))
    attribute_pattern = (
        rf"""{SPACE}(?:class|id){SPACE}*+={SPACE}*+("[^">]*+|'[^'>]*+|[^{SPACE}>]*+)"""
    )
    values = F.array_join(
        F.regexp_extract_all(stripped_html, F.lit(attribute_pattern), 1), " "
    )
    names = F.regexp_extract_all(values, F.lit("[a-z][a-z0-9_-]*+"), 0)
    terms = F.transform(
        names, lambda name: F.array_append(F.split(name, "[-_]+"), name)
    )
    return F.sort_array(F.array_distinct(F.flatten(terms)))


def predict_platforms(fetches: DataFrame, rules: HostRules) -> DataFrame:
    """Return the ``known_platform``, prediction and score for each page on a shop's own domain.

    Pages on one domain share markup, so they get the same fold and are deduplicated for training.
    """
    derived_columns = {
        **platform_columns(rules),
        "terms": F.when(F.col("html") != "", extract_markup_terms("html")),
    }
    is_own_host = ~rules.match(urls.host("final_url"), "platform")
    platform = F.col("platform_rule.platform").alias("known_platform")
    pages = materialize(
        latest_responses(fetches, **derived_columns)
        .where(F.isnotnull("terms") & is_own_host)
        .withColumn("domain", urls.domain("final_url"))
        .select("page_key", "domain", "terms", platform, assign_fold("domain"))
    )
    labelled = materialize(
        pages.where("known_platform IS NOT NULL").drop("page_key").distinct()
    )
    # Safe to collect: at most one row per fold and platform rule.
    fold_platforms = labelled.select("fold", "known_platform").distinct().collect()

    def get_platforms(held_out_fold: int | None = None) -> Column:
        names = sorted(
            {platform for fold, platform in fold_platforms if fold != held_out_fold}
        )
        return F.lit(names).cast("array<string>")

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    label = F.array_position(get_platforms(), F.col("known_platform")) - 1.0
    training = hashing_tf.transform(labelled).withColumn("label", label)
    models = cross_fit(training, NaiveBayes(weightCol="weight", smoothing=0.1))
    predictions = [
        _predict(
            hashing_tf.transform(pages.where(F.col("fold") == fold)),
            model,
            get_platforms(fold),
        )
        for fold, model in enumerate(models)
    ]
    return reduce(DataFrame.unionByName, predictions)


def _predict(
    pages: DataFrame, model: NaiveBayesModel | None, classes: Column
) -> DataFrame:
    """Predict each page's platform from ``classes``, the platforms in the training data.

    ``model`` is None when there are fewer than two classes.
    """
    if model is None:
        probabilities = F.when(F.size(classes) == 1, F.array(F.lit(1.0)))
    else:
        pages = model.transform(pages)
        probabilities = vector_to_array("probability")
    argmax = F.array_position("beliefs", F.array_max("beliefs")).cast("int")
    return pages.withColumn("beliefs", probabilities).select(
        "page_key",
        "known_platform",
        F.try_element_at(classes, argmax).alias("predicted_platform"),
        F.round(F.array_max("beliefs"), SCORE_DIGITS).alias("score"),
    )
