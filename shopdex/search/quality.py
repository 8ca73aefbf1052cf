"""Quality metrics for search result selection, and the hosts that degrade it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import urls
from shopdex.functions.dates import utc_month
from shopdex.functions.text import extract_long_words, strip
from shopdex.listings.cleaning import clean_listing
from shopdex.search.candidates import is_link, query_key
from shopdex.search.websites import with_search_results

VERDICTS = ("right", "passed_over", "not_found", "no_results")

# A domain returned for this many unrelated shops is assumed not to belong to any shop.
MIN_UNRELATED_QUERIES = 5

# HLL sketches use 2**14 registers, which keeps the standard error below 1%.
HLL_PRECISION_BITS = 14


def get_curated_websites(curated: DataFrame) -> DataFrame:
    """Return curated rows that have a name and a website, adding the website's ``domain``."""
    cleaned = clean_listing(curated, ["name", "city", "website"]).dropna(
        subset=["name", "website"]
    )
    return cleaned.withColumn("domain", urls.domain("website"))


def evaluate_picks(curated: DataFrame, results: DataFrame) -> DataFrame:
    """Return the selected URL, correct result's rank and verdict for each curated website."""
    valid_results = results.where("best IS NOT NULL").select(
        "query_key", "urls", "best"
    )
    joined = with_search_results(get_curated_websites(curated), valid_results).select(
        "curated_id",
        "domain",
        F.coalesce("first_result", "second_result").alias("result"),
    )
    correct_rank = F.array_position(
        F.transform("result.urls", urls.domain), F.col("domain")
    )
    verdict = (
        F.when(F.isnull("picked"), "no_results")
        .when(urls.domain("picked") == F.col("domain"), "right")
        .when(F.isnotnull("right_no"), "passed_over")
        .otherwise("not_found")
    )
    ranked = joined.withColumns(
        {
            "picked": F.col("result.best"),
            "right_no": F.nullifzero(correct_rank).cast("int"),
        }
    )
    return ranked.select("curated_id", "picked", "right_no", verdict.alias("verdict"))


def domain_matches_query() -> Column:
    """Return whether ``domain`` contains any long word from ``query_key``."""
    return F.exists(
        extract_long_words("query_key"), lambda word: F.contains("domain", word)
    )


def find_unrelated_domains(candidates: DataFrame) -> DataFrame:
    """Find unbanned domains that are candidates for many queries whose words they don't contain."""
    per_query = (
        candidates.where("NOT banned")
        .groupBy("query_key", urls.domain("url").alias("domain"))
        .agg(F.bool_or("is_best").alias("picked"))
        .withColumn("unrelated", ~domain_matches_query())
    )
    per_domain = per_query.groupBy("domain").agg(
        F.count("*").alias("queries"),
        F.count_if("unrelated").alias("unrelated_queries"),
        F.count_if(F.expr("unrelated AND picked")).alias("unrelated_picks"),
    )
    return per_domain.where(F.col("unrelated_queries") >= MIN_UNRELATED_QUERIES)


def estimate_host_reach(hits: DataFrame) -> DataFrame:
    """Estimate distinct ``queries`` and ``urls`` per host, by month and overall (``ALL``).

    The hits are scanned once; overall estimates come from merging the monthly HLL sketches.
    """
    metrics = {"queries": query_key(), "urls": F.col("href")}
    monthly_sketches = (
        hits.where(is_link())
        .groupBy(
            urls.host(strip("href")).alias("host"),
            utc_month("searched_at").alias("month"),
        )
        .agg(
            *[
                F.hll_sketch_agg(F.xxhash64(col), HLL_PRECISION_BITS).alias(name)
                for name, col in metrics.items()
            ]
        )
    )
    periods = F.array(F.left(F.col("month").cast("string"), F.lit(7)), F.lit("ALL"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("host", "period")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metrics
            ]
        )
    )
