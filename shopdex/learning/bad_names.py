"""Detect harvested names that are actually UI labels, opening hours or addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import urls
from shopdex.functions.addresses import is_address_line
from shopdex.functions.text import words
from shopdex.learning.cross_fit import score_out_of_fold, assemble_features, assign_fold
from shopdex.listings.cleaning import is_button_label
from shopdex.listings.merging import ADDRESS_KEY, with_address_key
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize

_NAME_ADDRESS_KEY = ("name_key", *ADDRESS_KEY)


def score_names(listings: DataFrame, curated: DataFrame) -> DataFrame:
    """Return a ``score`` for how likely each listing's name is wrong, and ``truth`` where known.

    Listings without a name are skipped. A name is labelled wrong if the curated sheet has only
    other names at the same address.
    """
    named_listings = materialize(
        _prepare_named_rows(listings).select(
            "listing_id", "name", "website", *_NAME_ADDRESS_KEY
        )
    )
    curated_keys = _prepare_named_rows(curated).select(*_NAME_ADDRESS_KEY).dropna()
    curated_names = curated_keys.distinct().withColumn("confirmed", F.lit(True))
    curated_addresses = (
        curated_keys.select(*ADDRESS_KEY).distinct().withColumn("covered", F.lit(True))
    )
    joined = skew_aware_join(
        skew_aware_join(
            _with_frequency_counts(named_listings), curated_names, _NAME_ADDRESS_KEY
        ),
        curated_addresses,
        ADDRESS_KEY,
    )
    truth = F.when(F.col("covered"), F.isnull("confirmed")).alias("truth")
    return score_out_of_fold(
        joined.select(
            "listing_id",
            truth,
            assign_fold(*ADDRESS_KEY),
            assemble_features(_feature_columns()),
        )
    )


def _prepare_named_rows(df: DataFrame) -> DataFrame:
    return (
        with_address_key(df)
        .where("name IS NOT NULL")
        .withColumn("name_key", F.lower("name"))
    )


def _with_frequency_counts(listings: DataFrame) -> DataFrame:
    """Add counts of the listings that share each row's name, last word of the name, and address."""
    df = listings.withColumn("last_word", F.substring_index("name_key", " ", -1))
    grouping_keys = {
        "same_name": ["name_key"],
        "same_ending": ["last_word"],
        "same_address": ADDRESS_KEY,
    }
    with_counts = df
    for count_col, keys in grouping_keys.items():
        with_counts = skew_aware_join(
            with_counts, df.groupBy(*keys).agg(F.count("*").alias(count_col)), keys
        )
    return with_counts


def _feature_columns() -> dict[str, Column]:
    name, length = F.col("name"), F.length("name")
    host = urls.host("website")
    name_in_host = F.exists(
        words("name"), lambda word: (F.length(word) > 3) & host.contains(word)
    )
    return {
        "button label": is_button_label(name),
        "address": is_address_line(name),
        "holds its street": F.contains("name_key", "street_key"),
        "holds its city": F.contains("name_key", "city_key"),
        "time of day": name.rlike(r"(?i)[0-9] ?[ap]m\b|[0-9]:[0-9]{2}"),
        "starts with a digit": name.rlike("^[0-9]"),
        "colon": name.contains(":"),
        "word in lower case": name.rlike(r"(?:^| )\p{Ll}{3}"),
        "capital inside a word": name.rlike(r"\p{Ll}\p{Lu}"),
        "all capitals": name == F.upper(name),
        "digits": F.regexp_count(name, F.lit("[0-9]")) / length,
        "length": F.log(length),
        "very long": length > 60,
        "one word": ~name.contains(" "),
        "in its website": name_in_host,
        "not in its website": ~name_in_host,
        "listings of the name": F.log("same_name"),
        "listings of the last word": F.log("same_ending"),
        "last word only in this name": F.col("same_name") / F.col("same_ending"),
        "listings at the address": F.log("same_address"),
    }
