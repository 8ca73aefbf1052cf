"""Round-trip validation: decode formatted conversations to verify their token ids and loss masks."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.llm.chat import ChatCodec, ChatTemplate
from shopdex.llm.frames import arrow_schema
from shopdex.llm.tokens import tokenizer_path

_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_DIGESTS = ("turns_sha256", "loss_sha256")
_RESULT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def compute_conversation_digests(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Decode the output of ``format_conversations`` into counts and digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256``
    hashes the text covered by the loss mask. Characters are counted in code points.
    """
    return _hash_conversations(
        _decode_parts(formatted, template, tokenizer_path(tokenizer))
    )


def _decode_parts(formatted: DataFrame, template: ChatTemplate, path: str) -> DataFrame:
    """Decode each part into a result row whose digest columns still hold the unhashed text."""
    schema_ddl = f"{_RESULT_SCHEMA}, part long, parts long"
    schema = arrow_schema(schema_ddl)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(template, path)
        for batch in batches:
            rows = batch.select(["conv_id", "part", "parts"]).to_pylist()
            for row, ids, mask in zip(rows, batch["ids"], batch["loss_mask"]):
                ids, mask = (
                    scalar.values.to_numpy(zero_copy_only=False)
                    for scalar in (ids, mask)
                )
                text = codec.render(ids)
                loss_text = codec.trained_text(ids, mask)
                turns = codec.parse(text)
                row.update(zip(_COUNTS, map(len, (turns, loss_text, text))))
                row.update(
                    zip(_DIGESTS, ("".join(f"{r}\n{t}\n" for r, t in turns), loss_text))
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return formatted.mapInArrow(decode_batches, schema_ddl)


def _hash_conversations(parts: DataFrame) -> DataFrame:
    """Hash single-part conversations before the shuffle, and the rest incrementally by part."""
    schema = arrow_schema(_RESULT_SCHEMA)

    def aggregate_parts(conv_id: int | None, rows: Iterator[dict]) -> dict:
        result = {"conv_id": conv_id, **dict.fromkeys(_COUNTS, 0)}
        hashers = {name: hashlib.sha256() for name in _DIGESTS}
        for row in rows:
            for name in _COUNTS:
                result[name] += row[name]
            for name, hasher in hashers.items():
                hasher.update(row[name].encode())
                result[name] = row[name] if row["parts"] == 1 else hasher.hexdigest()
        return result

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            aggregate_parts(*group) for group in groupby(rows, itemgetter("conv_id"))
        )
        for result_batch in batched(results, 4096):
            yield pa.RecordBatch.from_pylist(list(result_batch), schema)

    is_single_part = F.col("parts") == 1
    digest_columns = {
        c: F.when(is_single_part, F.sha2(c, 256)).otherwise(F.col(c)) for c in _DIGESTS
    }
    partitioned = parts.withColumns(digest_columns).repartition("conv_id")
    ordered = partitioned.sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(aggregate_partition, _RESULT_SCHEMA)
