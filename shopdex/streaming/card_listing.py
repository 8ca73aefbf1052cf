"""Incrementally maintain the card listing, recomputing only the cards and shops a batch changes.

The state store holds the element chunks, so only the chunks that a batch adds to are split again.
Changes then propagate through four stored tables:

- ``ends``: each chunk's first and last segment, used to assemble cards that span chunks.
- ``cards``: each card's record. Only changed records are written, with their previous shop key.
- ``rivals``: candidate cards by shop, used to reselect a shop's first card when one changes.
- ``listing``: each shop's first card.

Each table applies a batch at most once, so the job can safely stop between any two writes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest import cards
from shopdex.harvest.captures import to_listing
from shopdex.harvest.cards import CARD_KEY, CARD_ORDER, SHOP_COLUMNS
from shopdex.harvest.frames import CHUNK_KEY, FRAME_KEY
from shopdex.listings.cleaning import is_complete
from shopdex.operators.keyed import first_per_key
from shopdex.sources.host_rules import HostRules
from shopdex.sources.keyed_table import KeyedTable
from shopdex.sources.workspace import materialize
from shopdex.streaming.arrivals import process_available_batches


def maintain_card_listing(
    elements: DataFrame,
    captures: DataFrame,
    rules: HostRules,
    job_dir: str,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Process the available batches and return the card listing for all elements so far."""
    spark = elements.sparkSession
    segments = cards.split_card_segments(
        cards.build_card_chunks(elements, rules, state)
    )
    empty_segments = spark.createDataFrame([], segments.schema)
    empty_records = spark.createDataFrame(
        [], _records(cards.assemble_cards(empty_segments), state).schema
    )

    boundaries_table = KeyedTable(
        spark,
        f"{job_dir}/ends",
        CHUNK_KEY,
        _pack_chunk_boundaries(empty_segments).schema,
        bucket_by=FRAME_KEY,
    )
    cards_table = KeyedTable(
        spark,
        f"{job_dir}/cards",
        CARD_KEY,
        _get_changed_records(empty_records, empty_records).schema,
    )
    candidates_table = KeyedTable(
        spark,
        f"{job_dir}/rivals",
        ["shop", *CARD_KEY],
        empty_records.schema,
        bucket_by=["shop"],
    )
    listing_table = KeyedTable(
        spark,
        f"{job_dir}/listing",
        ["shop"],
        to_listing(empty_records, captures).schema,
    )

    def get_changed_cards(batch_segments: DataFrame) -> DataFrame:
        boundary_segments = boundaries_table.read(matching=batch_segments).select(
            F.inline("pieces")
        )
        affected_segments = batch_segments.where(cards.is_complete_card()).unionByName(
            boundary_segments
        )
        # A stream cannot merge the chunks of a sparse frame, so each may be a single element.
        records = materialize(
            _records(
                cards.assemble_cards(affected_segments, cards.close_by_stretch), state
            )
        )
        return _get_changed_records(cards_table.read(matching=records), records)

    def build_listing_updates(candidate_updates: DataFrame) -> DataFrame:
        first_cards = first_per_key(
            candidates_table.read(matching=candidate_updates), ["shop"], CARD_ORDER
        )
        shops = (
            candidate_updates.select("shop")
            .distinct()
            .join(to_listing(first_cards, captures), "shop", "left")
        )
        return shops.withColumn("removed", F.isnull("marker_pos"))

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_segments = materialize(batch_df)
        boundaries_table.upsert(load_id, lambda: _pack_chunk_boundaries(batch_segments))
        cards_table.upsert(load_id, lambda: get_changed_cards(batch_segments))
        candidate_updates = _moves(cards_table.read_load(load_id))
        candidates_table.upsert(load_id, lambda: candidate_updates)
        listing_table.upsert(load_id, lambda: build_listing_updates(candidate_updates))

    process_available_batches(segments, job_dir, process_batch)
    return listing_table.read().drop("shop")


def _pack_chunk_boundaries(segments: DataFrame) -> DataFrame:
    """Collect boundary segments into one row per chunk, so an upsert replaces all the old ones."""
    boundary_segments = segments.where(~cards.is_complete_card())
    return boundary_segments.groupBy(*CHUNK_KEY).agg(
        F.collect_list(F.struct(*segments.columns)).alias("pieces")
    )


def _records(assembled_cards: DataFrame, state: str) -> DataFrame:
    """Run ``parse_card_records`` and add a per-capture ``shop`` key, null if incomplete."""
    records = cards.parse_card_records(assembled_cards, state)
    shop_key = F.to_json(
        F.array(F.col("capture_id").cast("string"), *map(F.lower, SHOP_COLUMNS))
    )
    return records.withColumn("shop", F.when(is_complete(), shop_key))


def _get_changed_records(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return new and updated records. There are no deletes, since markers are never removed."""
    values = F.struct(*[column for column in new_df.columns if column not in CARD_KEY])
    joined_df = new_df.join(
        old_df.select(*CARD_KEY, values.alias("old")), list(CARD_KEY), "left"
    )
    return joined_df.where(~values.eqNullSafe(F.col("old"))).select(
        *new_df.columns, F.col("old.shop").alias("former_shop")
    )


def _moves(changed_cards: DataFrame) -> DataFrame:
    """Emit an upsert for each changed card, plus a tombstone under its old shop key if it moved."""
    tombstones = changed_cards.where("NOT former_shop <=> shop").withColumn(
        "shop", F.col("former_shop")
    )
    updates = changed_cards.withColumn("removed", F.lit(False)).unionByName(
        tombstones.withColumn("removed", F.lit(True))
    )
    return updates.where("shop IS NOT NULL").drop("former_shop")
