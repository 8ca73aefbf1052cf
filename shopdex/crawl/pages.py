"""Extract text, lines, links and phone numbers from pages and documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions import markup, phones, urls
from shopdex.operators.columns import with_columns_evaluated_once


def _select_bodies(fetches: DataFrame) -> DataFrame:
    return fetches.where("html IS NOT NULL").select("fetch_id", "html")


def extract_page_text(fetches: DataFrame, all_references: bool = False) -> DataFrame:
    decode = markup.decode_like_a_browser if all_references else markup.decode_entities
    text = markup.visible_text("html", decode).alias("visible_text")
    return _select_bodies(fetches).select("fetch_id", text).distinct()


def extract_page_links(fetches: DataFrame) -> DataFrame:
    pages = (
        _select_bodies(fetches)
        .select("fetch_id", markup.links("html").alias("links"))
        .distinct()
    )
    links = pages.select("fetch_id", F.posexplode_outer("links").alias("place", "href"))
    return links.where("place IS NOT NULL").select(
        "fetch_id",
        (F.col("place") + 1).alias("link_no"),
        "href",
        urls.is_http("href").alias("is_http"),
    )


def page_phones(fetches: DataFrame) -> DataFrame:
    """Return each page's distinct phone numbers, with those from ``tel:`` links numbered first."""
    parsed = with_columns_evaluated_once(
        _select_bodies(fetches),
        tel=markup.extract_tel_phones("html"),
        text=markup.extract_text_phones("html"),
    )
    pages = parsed.where("size(tel) + size(text) > 0").drop("html").distinct()
    phone_numbers = pages.select(
        "*", F.posexplode(F.array_union("tel", "text")).alias("place", "phone")
    )
    return phone_numbers.select(
        "fetch_id",
        "phone",
        (F.col("place") + 1).alias("phone_no"),
        F.array_contains("tel", F.col("phone")).alias("in_tel"),
        F.array_contains("text", F.col("phone")).alias("in_text"),
    )


def extract_page_lines(pages: DataFrame) -> DataFrame:
    lines = pages.select(
        "page_id",
        F.posexplode(markup.extract_text_lines("html")).alias("place", "line"),
    )
    return lines.select("page_id", (F.col("place") + 1).alias("line_no"), "line")


def extract_document_phones(documents: DataFrame) -> DataFrame:
    """Return each document's distinct phone numbers with their mention count and first raw match."""
    raw_phones = F.posexplode(phones.extract_raw_phones("text")).alias("place", "raw")
    return (
        documents.select("doc_id", raw_phones)
        .groupBy("doc_id", phones.standard_phone("raw").alias("phone"))
        .agg(
            F.count("*").alias("mentions"), F.min_by("raw", "place").alias("first_raw")
        )
    )
