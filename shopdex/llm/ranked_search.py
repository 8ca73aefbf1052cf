"""Exact BM25 ranking of a corpus against a table of queries, using 64-bit integer scores.

Queries are processed in size-limited blocks. For each block:

1. A single scan computes term frequencies per document, keeping only the block's query terms.
2. Frequencies and corpus statistics are combined into impact vectors, stored by descending norm.
3. ``norm_buckets`` searches the vectors in stages, largest norms first. Each stage reuses the score
   thresholds from earlier stages and prunes vectors whose norm is too small to reach any of them.

Document text is never shuffled, and no step collects posting lists by term or joins rows pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.llm.frames import (
    arrow_schema,
    limit_arrow_batch_size,
    to_list_array,
    use_system_memory_pool,
    materialize_with_cleanup,
)
from shopdex.llm.norm_buckets import TOLERANCE_FACTOR, Bucket, BucketSearch, TermSets
from shopdex.llm.text import lengths_to_bounds, bounds_to_group_ids
from shopdex.operators.keyed import top_n_per_key
from shopdex.operators.ordered import running_total
from shopdex.sources.workspace import materialize, materialize_measured

RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"

# Terms are delimited by ASCII control characters, spaces and punctuation.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTE_TABLE = bytes(
    n if n > 0x7F or chr(n).isalnum() else 0x20 for n in range(256)
).lower()

_COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_VECTORS_SCHEMA = "doc_id long, norm double, terms array<int>, saturations array<int>"
_HITS_SCHEMA = "query long, doc_id long, score long"

_BUCKET_SIZE = 1024
# Quantiles of the vector norm that separate the search stages.
_STAGE_QUANTILES = [15 / 16, 1 / 2]
_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 parameters, with ``k1`` in tenths and ``b`` in hundredths.

    A term's IDF weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. Its impact on a
    document is that weight times its saturation, ``tf / (tf + k1 * (1 - b + b * n / mean n))``,
    expressed in millionths.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")

    def dampings(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        # Use Python integers so the product cannot overflow, whatever the corpus size.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * documents) // terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return the top ``k`` documents per item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    The score is the sum of the impacts of the item's distinct terms. Only A-Z are lowercased.
    Ranks start at 1, zero scores are dropped, and ties are broken by ascending ``doc_id``. Query
    terms are broadcast one block at a time, and a block exceeds ``block_bytes`` by at most one
    item. The block size does not affect the result.

    Null or empty text has no terms: such documents are excluded from corpus statistics, and such
    items produce no rows. Long texts are not truncated. Rows with a null ID are dropped. ``docs``
    is not deduplicated, while rows of ``items`` that share an ID have their terms merged. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    ).dropna()
    queries_df, blocks = _assign_item_blocks(items, block_bytes)
    rankings = [
        materialize_with_cleanup(
            spark,
            partial(_rank_block, texts, queries_df.where(f"block = {block}"), k, bm25),
        )
        for block in blocks
    ]
    return reduce(
        DataFrame.union, rankings, spark.createDataFrame([], RANKING_SCHEMA).limit(0)
    )


def _assign_item_blocks(
    items: DataFrame, block_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return each item's distinct ``terms`` and assigned ``block``, plus the sorted block IDs."""
    lowercased = F.translate(
        F.make_valid_utf8("text"), ascii_uppercase, ascii_lowercase
    )
    term = F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)).alias(
        "term"
    )
    terms_df = items.select(F.col("item_id").cast("long"), term).dropna()
    queries_df = materialize(
        terms_df.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    )
    item_bytes = F.aggregate(
        "terms", F.lit(_SALT_BUCKETS), lambda acc, x: acc + F.octet_length(x) + 8
    )
    hash_bucket = F.pmod(F.hash("item_id"), F.lit(_SALT_BUCKETS))
    byte_offset = (
        running_total(queries_df, ["item_id"], hash_bucket, item_bytes) - item_bytes
    )
    assigned_df, metrics = materialize_measured(
        queries_df.withColumn("block", F.floor(byte_offset / block_bytes)),
        blocks=F.collect_set("block"),
    )
    return assigned_df, sorted(metrics["blocks"])


def _rank_block(texts: DataFrame, items: DataFrame, k: int, bm25: Bm25) -> DataFrame:
    spark = texts.sparkSession
    broadcast = texts.sparkSession.sparkContext.broadcast
    queries = items.toArrow().combine_chunks()
    query_terms, bounds = _entries(queries["terms"].chunk(0))
    encoded_terms = query_terms.dictionary_encode()
    counts_df, corpus_stats = materialize_measured(
        _count_terms(texts, broadcast(encoded_terms.dictionary)),
        documents=F.count_if(F.col("n_terms") > 0),
        terms=F.sum("n_terms"),
    )
    weights = broadcast(
        _compute_idf_weights(
            counts_df, corpus_stats["documents"], len(encoded_terms.dictionary)
        )
    )
    vectors = _build_impact_vectors(
        counts_df, weights, partial(bm25.dampings, **corpus_stats)
    )
    sort_keys = F.desc("norm"), "doc_id"
    index = materialize(
        vectors.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )

    top_hits = _search_in_stages(
        index, TermSets(encoded_terms.indices.to_numpy(), bounds), weights, k
    )
    id_lookup = pa.table(
        {"query": np.arange(len(queries)), "item_id": queries["item_id"]}
    )
    ranked_df = top_hits.join(F.broadcast(spark.createDataFrame(id_lookup)), "query")
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def _count_terms(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each document's ``n_terms`` and the IDs and frequencies of its in-vocabulary terms."""
    schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_system_memory_pool()
        for batch in batches:
            tokens, bounds = _entries(_split_terms(batch["text"]))
            doc_lengths = np.diff(
                lengths_to_bounds(pc.binary_length(tokens).to_numpy() > 0)[bounds]
            )
            term_ids = pc.index_in(tokens, vocabulary.value).fill_null(-1).to_numpy()
            keys = (bounds_to_group_ids(bounds) << 32 | term_ids)[term_ids >= 0]
            keys, counts = np.unique(keys, return_counts=True)
            doc_bounds = (keys >> 32).searchsorted(np.arange(len(batch) + 1))
            list_columns = [
                to_list_array(values.astype(np.int32), doc_bounds)
                for values in (keys, counts)
            ]
            yield pa.record_batch(
                [batch["doc_id"], doc_lengths, *list_columns], schema=schema
            )

    return texts.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _split_terms(texts: pa.Array) -> pa.Array:
    """Tokenize each text. Empty text and leading or trailing delimiters produce empty tokens."""
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_TERM_BYTE_TABLE)),
    ]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return pc.ascii_split_whitespace(normalized)


def _entries(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return list_array.flatten(), lengths_to_bounds(
        list_array.value_lengths().to_numpy()
    )


def _compute_idf_weights(
    counts_df: DataFrame, num_docs: int, vocab_size: int
) -> np.ndarray:
    """Compute the IDF weight of each vocabulary term. Each task shuffles one count per term."""
    weight = F.floor(1000 * F.ln(F.lit(2.0 * num_docs + 2) / (2 * F.count("*") + 1)))
    terms_df = counts_df.select(F.explode("terms").alias("term"))
    idf_table = terms_df.groupBy("term").agg(weight.alias("weight")).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _build_impact_vectors(
    counts_df: DataFrame, weights: Broadcast, damping_fn: partial
) -> DataFrame:
    """Return the nonzero impact vectors with their ``norm``.

    Saturations are stored instead of impacts because they are smaller.
    """
    schema = arrow_schema(_VECTORS_SCHEMA)

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, bounds = _entries(batch["terms"])
            doc_indices = bounds_to_group_ids(bounds)
            counts = batch["counts"].flatten().to_numpy().astype(np.int64)
            dampings = damping_fn(batch["n_terms"].to_numpy())
            saturations = (
                1_000_000_000 * counts // (1000 * counts + dampings[doc_indices])
            )
            impacts = (saturations * weights.value[terms.to_numpy()]).astype(np.float64)
            norms = np.sqrt(np.bincount(doc_indices, impacts**2, len(batch)))
            list_columns = batch["terms"], to_list_array(
                saturations.astype(np.int32), bounds
            )
            yield pa.record_batch(
                [batch["doc_id"], norms, *list_columns], schema=schema
            )

    return (
        counts_df.where("size(terms) > 0")
        .mapInArrow(vectorize_partition, _VECTORS_SCHEMA)
        .where("norm > 0")
    )


def _search_in_stages(
    index: DataFrame, queries: TermSets, weights: Broadcast, k: int
) -> DataFrame:
    spark, norm = index.sparkSession, F.col("norm")
    stage_bounds = sorted(
        {np.inf, *index.approxQuantile("norm", _STAGE_QUANTILES, 0.01), 0.0},
        reverse=True,
    )
    top_hits = spark.createDataFrame([], _HITS_SCHEMA).limit(0)
    thresholds = np.ones(len(queries.sizes), np.int64)
    for upper, lower in pairwise(stage_bounds):
        min_norm = float((thresholds / queries.norms).min() / TOLERANCE_FACTOR)
        stage_df = index.where((norm < upper) & (norm >= max(lower, min_norm)))
        stage_hits = _search(
            stage_df, spark.sparkContext.broadcast((queries, thresholds)), weights, k
        )
        top_hits = materialize(_top_k_hits(stage_hits.union(top_hits.drop("rank")), k))
        kth_hits = top_hits.where(F.col("rank") == k).toArrow()
        thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    return top_hits


def _search(
    vectors: DataFrame, queries_and_thresholds: Broadcast, weights: Broadcast, k: int
) -> DataFrame:
    """Return at most ``k`` hits per query from each partition."""
    schema = arrow_schema(_HITS_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = BucketSearch(*queries_and_thresholds.value, k)
        for batch in batches:
            for offset in range(0, len(batch), _BUCKET_SIZE):
                searcher.visit(
                    _bucket(batch.slice(offset, _BUCKET_SIZE), weights.value)
                )
        yield pa.record_batch(searcher.results(), schema=schema)

    return vectors.mapInArrow(search_partition, _HITS_SCHEMA)


def _bucket(vectors: pa.RecordBatch, weights: np.ndarray) -> Bucket:
    terms, bounds = _entries(vectors["terms"])
    doc_ids, norms, terms = (
        array.to_numpy() for array in (vectors["doc_id"], vectors["norm"], terms)
    )
    impacts = vectors["saturations"].flatten().to_numpy() * weights[terms]
    return Bucket(doc_ids, norms, terms, impacts, bounds)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Select the top ``k`` per query, salting first so no single task gets all of a query's hits."""
    sort_keys = [F.desc("score"), "doc_id"]
    salted_df = hits.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(_SALT_BUCKETS)))
    candidates_df = top_n_per_key(
        salted_df, ["query", "part"], sort_keys, k, "rank"
    ).select(*hits.columns)
    return top_n_per_key(candidates_df, ["query"], sort_keys, k, "rank")
