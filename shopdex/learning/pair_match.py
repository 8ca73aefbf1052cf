"""Predict whether two listings are the same shop, using manually labelled pairs for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import urls
from shopdex.functions.addresses import is_address_line, normalize_zip
from shopdex.functions.phones import standard_phone
from shopdex.functions.text import trigrams
from shopdex.learning.cross_fit import (
    NEUTRAL_SCORE,
    score_out_of_fold,
    assemble_features,
    assign_fold,
)
from shopdex.listings.cleaning import is_button_label, clean_listing_with_key
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import skew_aware_join


def score_pairs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``score``, ``predicted`` and the ``truth`` label for each pair of known listings."""
    profiles = _build_profiles(listings)
    for side in ("left", "right"):
        pairs = skew_aware_join(
            pairs, profiles.toDF(f"{side}_id", side), [f"{side}_id"], "inner"
        )
    with_similarities = with_columns_evaluated_once(
        pairs,
        **{field: _edit_similarity(field) for field in ("name", "street", "city")},
    )
    # Pairs with the same two match keys share a fold, regardless of left/right order.
    fold = assign_fold(F.sort_array(F.array("left.match_key", "right.match_key")))
    truth = F.col("same_shop").alias("truth")
    examples = with_similarities.select(
        "pair_id", truth, fold, assemble_features(_feature_columns())
    )
    return score_out_of_fold(examples).withColumn(
        "predicted", F.col("score") >= NEUTRAL_SCORE
    )


def _build_profiles(listings: DataFrame) -> DataFrame:
    """Build each listing's comparison fields, nulling names that are button labels or addresses."""
    is_valid_name = ~is_button_label("name") & ~is_address_line(F.col("name"))
    fields = {
        "match_key": F.col("match_key"),
        "name": F.when(is_valid_name, F.lower("name")),
        "street": F.lower("street"),
        "city": F.lower("city"),
        "house": F.regexp_substr("street", F.lit("[0-9]+")),
        "zip": normalize_zip("zip"),
        "phone": standard_phone("phone"),
        "domain": urls.domain("website"),
    }
    profile = F.struct(*[value.alias(name) for name, value in fields.items()])
    return clean_listing_with_key(listings).select("listing_id", profile)


def _edit_similarity(field: str) -> Column:
    """Return one minus the Levenshtein distance normalized by the longer string's length."""
    left, right = f"left.{field}", f"right.{field}"
    return 1 - F.levenshtein(left, right) / F.greatest(F.length(left), F.length(right))


def _trigram_overlap(field: str) -> Column:
    """Return the fraction of the shorter string's trigrams that also occur in the longer one.

    Extra text in the longer string is not penalized.
    """
    left = trigrams(f"left.{field}")
    right = trigrams(f"right.{field}")
    min_length = F.least(F.length(f"left.{field}"), F.length(f"right.{field}"))
    return F.array_size(F.array_intersect(left, right)) / F.greatest(
        min_length - 2, F.lit(1)
    )


def _feature_columns() -> dict[str, Column]:
    name_similarity = F.col("name")
    street_similarity = F.col("street")
    exact_matches = {
        field: F.col(f"left.{field}") == F.col(f"right.{field}")
        for field in ("house", "zip", "phone", "domain")
    }
    return {
        "name": name_similarity,
        "street": street_similarity,
        "city": F.col("city"),
        "name and street": name_similarity * street_similarity,
        "name overlap": _trigram_overlap("name"),
        "street overlap": _trigram_overlap("street"),
        "name unknown": name_similarity.isNull(),
        "street unknown": street_similarity.isNull(),
        "street, name unknown": F.when(name_similarity.isNull(), street_similarity),
        "name, street unknown": F.when(street_similarity.isNull(), name_similarity),
        **{f"same {field}": is_match for field, is_match in exact_matches.items()},
        **{f"other {field}": ~is_match for field, is_match in exact_matches.items()},
    }
