"""Link analysis: redirect chains, internal links and embedded iframes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.responses import is_successful, latest_responses
from shopdex.functions import markup, urls
from shopdex.functions.text import strip
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.graphs import resolve_terminal_nodes, find_nearest_goal
from shopdex.sources.workspace import materialize


def resolve_redirect_chains(fetches: DataFrame) -> DataFrame:
    """Return the final origin and hop count of each redirected origin, flagging redirect loops."""
    home_fetches = fetches.where(F.col("url").rlike(rf"{urls.ORIGIN_PATTERN}/*\z"))
    home_pages = with_columns_evaluated_once(
        latest_responses(home_fetches).where("ok"),
        node=urls.origin(strip("page_key")),
        target=urls.origin(strip("final_url")),
    )
    return resolve_terminal_nodes(
        home_pages.where("node = page_key AND target != node")
    ).select(
        F.col("node").alias("origin"),
        F.col("target").alias("final_origin"),
        F.col("hops").cast("int"),
        F.isnull("target").alias("loops"),
    )


def compute_hops_to_phone(fetches: DataFrame) -> DataFrame:
    """Return each successful page's nearest phone number via same-domain links, and the hop count."""
    # The search terminates at a page with a phone number, so skip extracting its links.
    parsed = with_columns_evaluated_once(
        fetches, first_phone=F.when(is_successful(), markup.first_phone("html"))
    )
    links = F.when(F.isnull("first_phone"), F.array_distinct(markup.links("html")))
    pages = materialize(
        latest_responses(parsed, phone=F.col("first_phone"), links=links)
        .where("ok")
        .select(
            F.col("page_key").alias("node"),
            strip("final_url").alias("base"),
            "phone",
            "links",
        )
    )
    page_links = pages.withColumn("href", F.explode("links"))
    edges = (
        with_columns_evaluated_once(page_links, address=_resolve_link("href", "base"))
        .where(urls.domain("address") == urls.domain("base"))
        .select("node", urls.page_key(urls.canonical("address")).alias("target"))
    )
    goal_nodes = pages.where("phone IS NOT NULL").select(
        "node", F.col("phone").alias("label")
    )
    distances = pages.select("node").join(
        find_nearest_goal(edges, goal_nodes), "node", "left"
    )
    return distances.selectExpr("node AS page_key", "hops", "label AS phone")


def embedded_frames(fetches: DataFrame) -> DataFrame:
    """Return each latest response's iframes in order. ``address`` is null for a non-web ``src``."""
    has_frames = F.lower("html").contains("<iframe")
    sources = F.when(
        has_frames, markup.extract_attribute_values("html", "iframe", "src")
    )
    frames = latest_responses(fetches, sources=sources).select(
        "page_key",
        strip("final_url").alias("base"),
        F.posexplode("sources").alias("place", "src"),
    )
    return frames.withColumn(
        "address", urls.resolve(F.col("src"), F.col("base"))
    ).select(
        "page_key",
        (F.col("place") + 1).alias("frame_no"),
        "src",
        "address",
        (urls.domain("address") != urls.domain("base")).alias("is_external"),
    )


def _resolve_link(link_col: str, base_col: str) -> Column:
    """Keep absolute links, prefix root-relative links with the base origin, else return null."""
    absolute_url = F.concat(urls.origin(base_col), link_col)
    return F.when(urls.is_http(link_col), F.col(link_col)).when(
        F.col(link_col).rlike("^/(?!/)"), absolute_url
    )
