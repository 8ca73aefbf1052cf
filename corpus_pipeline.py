"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the ``documents`` schema. Null text is treated as empty and passes
every filter, rows with a null id are kept, and other columns pass through unchanged. Duplicate rows
get the same filter result, and deduplication keeps one of them. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.llm.decontamination import drop_contaminated
from shopdex.llm.minhash import drop_near_duplicates
from shopdex.llm.packing import pack_documents
from shopdex.llm.pii import redact_pii
from shopdex.llm.queries import (
    END_OF_DOCUMENT_ID,
    WINDOW_TOKENS,
    read_table,
    build_toxicity_model,
)
from shopdex.llm.toxicity import drop_toxic
from shopdex.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder naming its type, and recompute ``n_chars``."""
    redacted = docs.withColumn("text", redact_pii("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and pack related documents into sequences."""
    return pack_documents(docs, WINDOW_TOKENS, END_OF_DOCUMENT_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
