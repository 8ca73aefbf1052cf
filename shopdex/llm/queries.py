"""Entry points that run each corpus operator on a table directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.llm.chat import ChatTemplate, format_conversations
from shopdex.llm.chat_audit import compute_conversation_digests
from shopdex.llm.chunk_dedup import remove_repeated_passages
from shopdex.llm.decontamination import mark_contamination
from shopdex.llm.licences import scan_licences
from shopdex.llm.minhash import cluster_near_duplicates
from shopdex.llm.periodic_runs import collapse_runs
from shopdex.llm.pii import personal_data
from shopdex.llm.pii_patterns import PATTERN_KINDS
from shopdex.llm.ranked_search import rank_documents
from shopdex.llm.secret_scan import RULES, find_secrets
from shopdex.llm.top_k import quantize_embedding, top_inner_products
from shopdex.llm.toxicity import ToxicityModel, toxicity
from shopdex.llm.toxicity_training import train_toxicity
from shopdex.llm.url_filter import apply_url_rules, create_rule_table
from shopdex.sources.tables import Tables

WINDOW_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

# Default URL filter rules, as (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing licence, its terms category and the detected notices."""
    licences_df = scan_licences(read_table(spark, data_dir, "documents"))
    return licences_df.select("doc_id", "licence", "terms", "notices")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", personal_data("text").alias("found")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(_format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th ID.

    Embeddings are quantized to steps of 1/256 before scoring.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with loss on the response text only, then compute their digests."""
    template = ChatTemplate(train_on_close=False)
    return compute_conversation_digests(format_conversations(turns, template), template)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and locate the item with the highest coverage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = mark_contamination(docs.select("doc_id", "text"), benchmark)
    return flagged_df.drop("text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages within and across documents, and report what was removed."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(
        docs.select("doc_id", "text"), within_documents=True
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    score = toxicity("text", build_toxicity_model(spark, data_dir)).score
    docs = read_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: tuple[tuple[str, str, str], ...] = URL_RULES,
) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, rules)).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(action, rule_host, rule_path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, action
    FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC
    LIMIT 1
) ON true
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the plaintext ones.

    Spans found only after decoding have their kind prefixed with ``encoded_``.
    """

    def is_plaintext(span: Column) -> Column:
        return F.size(span.encodings) == 0

    def count_plaintext(kind: str) -> Column:
        return F.size(F.filter(plaintext_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def add_encoded_prefix(span: Column) -> Column:
        prefix = F.when(is_plaintext(span), "").otherwise("encoded_")
        return span.withField("kind", F.concat(prefix, span.kind))

    docs = read_table(spark, data_dir, "documents")
    plaintext_spans = F.filter("found", is_plaintext)
    return docs.select("doc_id", find_secrets("text").alias("found")).select(
        "doc_id",
        *[count_plaintext(rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
        F.sha2(_format_spans(plaintext_spans), 256).alias("base_sha256"),
        _format_spans(F.transform("found", add_encoded_prefix)).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``summarize_runs`` to the documents table."""
    return summarize_runs(read_table(spark, data_dir, "documents"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run and digests of all runs and the collapsed text.

    Ties on length go to the first run. The longest-run columns are null if a document has no runs.
    """
    lengths = F.col("runs.length")
    longest_run = F.get(
        "runs", F.array_position(lengths, F.array_max(lengths)).cast("int") - 1
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    collapsed_df = collapse_runs(
        docs.select("doc_id", F.ifnull("text", F.lit("")).alias("text"))
    )
    return collapsed_df.withColumn("longest", longest_run).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark, k=50)


BENCHMARK_RANKINGS_SQL = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), counts AS (
    SELECT doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS total FROM counts
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * docs // total)))
           )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE item_id IS NOT NULL)
    JOIN counts USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
