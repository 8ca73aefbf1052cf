"""Use a language model to extract websites and phone numbers that the rules miss.

The model is any callable from a list of prompts to a list of answers. Pages are untrusted and
models hallucinate, so an answer is accepted only if it appears in the prompt's evidence.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.sites import build_crawl_urls
from shopdex.functions import markup, urls
from shopdex.functions.phones import extract_first_raw_phone, standard_phone
from shopdex.functions.text import SPACE, collapse_whitespace
from shopdex.operators.keyed import skew_aware_join
from shopdex.search.candidates import NO_LINK
from shopdex.search.websites import with_search_results

Model = Callable[[list[str]], list[str | None]]

PROMPTS_PER_CALL = 32

# Long pages are split into passages that overlap so no phone number is lost at a boundary.
PASSAGE_LENGTH, PASSAGE_OVERLAP = 6000, 200

PROMPT_INSTRUCTIONS = {
    "website": (
        "Which of the search results below is the own website of this shop, and not a directory, "
        "a news story or another shop? Answer with its address only, or NONE."
    ),
    "phone": (
        "What number does the page text below give for calling this shop? It may be spelled with "
        "words, letters or unusual separators. Answer with ten digits only, or NONE."
    ),
}

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Phone keypad letters and their corresponding digits.
KEYPAD_TRANSLATION = ("abcdefghijklmnopqrstuvwxyz", "22233344455566677778889999")


def build_website_prompts(listings: DataFrame, top_hits: DataFrame) -> DataFrame:
    """Build a prompt for each named listing without a website, from ``get_latest_top_hits``."""
    links = F.filter("hits", lambda hit: hit["tier"] != NO_LINK)
    lines = F.transform(
        links, lambda hit: collapse_whitespace(F.concat_ws(" ", hit.href, hit.title))
    )
    results = top_hits.select("query_key", F.array_join(lines, "\n").alias("evidence"))
    missing_website = listings.where("website IS NULL AND name IS NOT NULL")
    joined = with_search_results(missing_website, results.where("evidence != ''"))
    return _build_prompts(
        joined, "website", F.coalesce("first_result", "second_result")["evidence"]
    )


def build_phone_prompts(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Build prompts for each listing without a phone, covering all pages fetched in its crawl."""
    missing_phone = listings.where("phone IS NULL AND website IS NOT NULL")
    page_keys = F.array_distinct(
        F.transform(build_crawl_urls(urls.canonical("website")), urls.page_key)
    )
    pages = responses.select("page_key", "text").dropna()
    joined = skew_aware_join(
        missing_phone.withColumn("page_key", F.explode(page_keys)),
        pages,
        ["page_key"],
        "inner",
    )
    passage_pattern = (
        f"(?s)(?=(.{{1,{PASSAGE_LENGTH}}})).{{1,{PASSAGE_LENGTH - PASSAGE_OVERLAP}}}"
    )
    text = collapse_whitespace(markup.decode_entities(F.col("text")))
    passages = F.explode(F.regexp_extract_all(text, F.lit(passage_pattern), 1))
    return _build_prompts(
        joined.withColumn("passage", passages), "phone", F.col("passage")
    )


def _build_prompts(df: DataFrame, field: str, evidence: Column) -> DataFrame:
    shop = collapse_whitespace(F.concat_ws(", ", "name", "street", "city"))
    prompt = F.concat(
        F.lit(f"{PROMPT_INSTRUCTIONS[field]}\nShop: "), shop, F.lit("\n\n"), "evidence"
    )
    return (
        df.withColumn("evidence", evidence)
        .where("evidence IS NOT NULL")
        .select(
            "listing_id",
            F.lit(field).alias("field"),
            "evidence",
            prompt.alias("prompt"),
        )
        .withColumn("prompt_id", F.sha2("prompt", 256))
    )


def ask(questions: DataFrame, model: Model) -> DataFrame:
    """Return the model's ``answer`` for each distinct ``prompt_id``.

    The result is not cached, so every evaluation calls the model again.
    """

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PROMPTS_PER_CALL):
                sub_batch = batch.slice(start, PROMPTS_PER_CALL)
                answers = pa.array(model(sub_batch["prompt"].to_pylist()), pa.string())
                yield pa.record_batch(
                    [sub_batch["prompt_id"], answers], ["prompt_id", "answer"]
                )

    num_partitions = questions.sparkSession.sparkContext.defaultParallelism
    prompts = (
        questions.select("prompt_id", "prompt")
        .distinct()
        .repartition(num_partitions, "prompt_id")
    )
    return prompts.mapInArrow(run_inference, "prompt_id string, answer string")


def grounded_contacts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each queried listing's ``website`` and ``phone``, validated against the evidence."""
    answer_url = F.regexp_substr(
        "answer", F.lit(rf"""https?://[^"'<>{SPACE}]*[^"'<>{SPACE}.,]""")
    )
    evidence_urls = F.regexp_extract_all("evidence", F.lit(r"(?m)^[^ \n]+"), 0)
    is_in_evidence = F.array_contains(
        F.transform(evidence_urls, _canonical_page_key), _canonical_page_key(answer_url)
    )
    website = F.when(
        (F.col("field") == "website") & is_in_evidence, urls.canonical(answer_url)
    )

    answer_phone = standard_phone(extract_first_raw_phone("answer"))
    phone = F.when(
        (F.col("field") == "phone") & _contains_phone_number("evidence", answer_phone),
        answer_phone,
    )
    return (
        skew_aware_join(questions.drop("prompt"), answers, ["prompt_id"])
        .groupBy("listing_id")
        .agg(F.min(website).alias("website"), F.min(phone).alias("phone"))
    )


def _canonical_page_key(address: Column) -> Column:
    return urls.page_key(urls.canonical(address))


def _contains_phone_number(text_col: str, phone: Column) -> Column:
    """Check whether the text contains the phone number as digits, digit words or keypad letters."""
    normalized = F.lower(text_col)
    for digit, word in enumerate(DIGIT_WORDS):
        normalized = F.regexp_replace(normalized, rf"\b{word}\b", str(digit))
    variants = normalized, F.translate(F.lower(text_col), *KEYPAD_TRANSLATION)
    search_text = F.concat_ws(
        " ", *[F.regexp_replace(v, "[^0-9a-z]+", "") for v in variants]
    )
    return F.contains(search_text, F.regexp_replace(phone, "[^0-9]+", ""))
