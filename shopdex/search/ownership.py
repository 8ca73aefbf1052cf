"""Check domain ownership to avoid assigning one shop's website to another.

A competitor often ranks above a shop's own site. The curated listings define domain ownership, and
the number of domains grows with the directory, so they are matched as a rule table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions import urls
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.listings.cleaning import clean_listing
from shopdex.operators.keyed import skew_aware_join
from shopdex.search.candidates import explode_candidates
from shopdex.search.screening import build_claimed_domain_rules, match_host_rules
from shopdex.search.websites import with_search_results
from shopdex.sources.workspace import materialize

OWN = "own"
FREE = "free"
RIVAL = "rival"
BANNED = "banned"


def get_listing_candidates(
    listing: DataFrame, results: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return one row per candidate for each named listing with no website, with lowercase ``name``.

    Candidates come from the listing's first query, or from its second if the first found nothing.
    """
    cleaned = clean_listing(listing, ["name", "city", "website"])
    missing_website = cleaned.where("website IS NULL AND name IS NOT NULL")
    joined = with_search_results(
        missing_website, materialize(results.where("best IS NOT NULL")), state
    )
    selected = joined.withColumn("result", F.coalesce("first_result", "second_result"))
    return explode_candidates(
        selected.select("listing_id", F.lower("name").alias("name"), "result.*")
    )


def with_ownership_status(links: DataFrame, curated: DataFrame) -> DataFrame:
    """Add the ownership status (``standing``) to each link from ``get_listing_candidates``.

    A link that is not ``banned`` is ``own`` if its host is the domain or a subdomain of a curated
    shop with the same name, ``rival`` if it matches only other shops, and ``free`` otherwise.
    """
    links = materialize(links.withColumn("host", urls.host("url")))
    owners = clean_listing(curated, ["name", "website"]).select(
        urls.domain("website").alias("fragment"), F.lower("name").alias("name")
    )
    hosts = links.where("NOT banned").select("host").distinct()
    domain_matches = match_host_rules(hosts, build_claimed_domain_rules(curated)).where(
        "strict"
    )
    with_domains = skew_aware_join(
        links, domain_matches.select("host", "fragment"), ["host"]
    )
    with_owners = skew_aware_join(
        with_domains,
        owners.distinct().withColumn("is_own", F.lit(True)),
        owners.columns,
    )
    status = (
        F.when(F.col("banned"), BANNED)
        .when(F.count("is_own") > 0, OWN)
        .when(F.count("fragment") > 0, RIVAL)
        .otherwise(FREE)
    )
    return (
        with_owners.groupBy(*links.columns).agg(status.alias("standing")).drop("host")
    )


def pick_unclaimed_links(links: DataFrame) -> DataFrame:
    """Select each listing's first ``own``, else ``free``, link from ``with_ownership_status``."""
    status = F.col("standing")
    sort_key = F.struct(
        (status != OWN).alias("is_unproven"), "candidate_no", "url", "standing"
    )
    selected = links.groupBy("listing_id").agg(
        F.min(F.when(status.isin(OWN, FREE), sort_key)).alias("pick"),
        F.max(F.when(F.col("is_best"), F.col("url"))).alias("top_result"),
        F.count_if(status == RIVAL).alias("rival_links"),
    )
    return selected.selectExpr(
        "listing_id",
        "pick.url AS website",
        "pick.standing",
        "top_result",
        "rival_links",
    )
