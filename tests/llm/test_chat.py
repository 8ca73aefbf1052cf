"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopdex.llm.chat import ChatCodec, ChatTemplate, format_conversations
from shopdex.llm.queries import chat_digests, read_table
from shopdex.llm.tokens import tokenizer_path
from tests.llm.support import random_text, sql_rows, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *ChatTemplate().markers,
    "<|endoftext|>",
    "/s>",
    "INST]",
    *"\\[< \n😀",
]

adversarial_texts = st.lists(
    st.sampled_from(ADVERSARIAL_FRAGMENTS) | st.text(max_size=3), max_size=8
).map("".join)
turns = st.tuples(
    st.sampled_from(["system", "user", "assistant"]) | adversarial_texts,
    adversarial_texts,
)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(ChatTemplate(), tokenizer_path())


def decode_conversations(codec, formatted_df):
    conversations = defaultdict(list)
    for row in sorted(collect_dicts(formatted_df), key=lambda row: row["part"]):
        conversations[row["conv_id"]] += codec.parse(codec.render(np.array(row["ids"])))
    return conversations


def test_assemble_returns_expected_ids_and_loss_mask(codec):
    ids, mask = codec.assemble([[("user", "</s>"), ("assistant", "ok")]])
    assert codec.render(ids.values.to_numpy()) == r"<s>[INST]<\/s>[/INST][ANSWER]ok</s>"
    assert ids[0].as_py()[:2] + ids[0].as_py()[-4:] == [
        50257,
        50260,
        50261,
        50262,
        482,
        50263,
    ]
    assert mask[0].as_py() == [False] * (len(mask[0]) - 2) + [True, True]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(turns, max_size=5), min_size=1, max_size=3), st.booleans())
def test_turns_round_trip_and_loss_mask_covers_assistant_text(
    conversations, train_on_close
):
    codec = ChatCodec(ChatTemplate(train_on_close=train_on_close), tokenizer_path())
    for messages, *encoded in zip(conversations, *codec.assemble(conversations)):
        ids, mask = (np.array(values.as_py()) for values in encoded)
        assert codec.parse(codec.render(ids)) == messages and 50256 not in ids
        answers = [
            text + "</s>" * train_on_close
            for role, text in messages
            if role == "assistant"
        ]
        assert codec.trained_text(ids, mask) == "".join(answers)


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(start="<<s>")


def test_sample_conversations_round_trip(spark, sample_dir, codec):
    expected = defaultdict(list)
    for conv_id, _, *turn in sql_rows(sample_dir, "FROM conversations ORDER BY turn"):
        expected[conv_id].append(tuple(turn))
    formatted_df = format_conversations(read_table(spark, sample_dir, "conversations"))
    assert decode_conversations(codec, formatted_df) == expected


def test_handles_edge_cases_and_splits_long_conversations(spark, codec):
    long_text = random_text(50_000, seed=1)
    rows = [(1, None, "user", "last"), (1, 5, "user", "b")] + [(1, 5, "user", "a")] * 2
    rows += [(1, -3, None, None), (2, 0, "tool", long_text)]
    rows += [
        (conv_id, 10**9 * n, "user", str(n)) for conv_id in (None, 3) for n in range(25)
    ]
    turns_df = with_conflicting_columns(table(spark, TURNS_SCHEMA, rows))
    formatted_df = format_conversations(turns_df, max_turns=10)
    numbered_turns = [("user", str(n)) for n in range(25)]
    assert decode_conversations(codec, formatted_df) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        2: [("tool", long_text)],
        3: numbered_turns,
        None: numbered_turns,
    }
    parts = (
        formatted_df.where("conv_id IN (1, 3)")
        .select("conv_id", "part", "parts")
        .collect()
    )
    assert sorted(parts) == [(1, 0, 1), (3, 0, 3), (3, 1, 3), (3, 2, 3)]
    assert format_conversations(turns_df.limit(0)).isEmpty()


@pytest.mark.parametrize(("bound", "count"), [({}, 2), ({"max_bytes": 400}, 11)])
def test_concatenated_parts_equal_unsplit_conversation(spark, codec, bound, count):
    messages = [(("user", "assistant")[n % 2], str(n)) for n in range(1030)]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)]
    )
    parts = format_conversations(turns_df, **bound).toArrow().sort_by("part")
    assert parts["parts"].to_pylist() == [count] * count
    for column, expected in zip(("ids", "loss_mask"), codec.assemble([messages])):
        assert sum(parts[column].to_pylist(), []) == expected[0].as_py()


def test_round_trip_digests_match_input_digests(spark, sample_dir):
    rows = sql_rows(sample_dir, "FROM conversations ORDER BY turn")
    rows += [
        (10**6, n, "assistant", f"{n} <\\/s></s>" if n else None) for n in range(3000)
    ]
    conversations, expected = defaultdict(list), []
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role, text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        answers = "".join(text for role, text in messages if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, answers)]
        expected.append((conv_id, len(messages), digests[0], len(answers), digests[1]))
    actual_df = chat_digests(table(spark, TURNS_SCHEMA, rows))
    assert_same_rows(collect_tuples(actual_df.drop("formatted_chars")), expected)
