"""Test that chat formatting and decoding round-trip exactly. All chat turns are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siterank.llm.bpe import get_tokenizer_path
from siterank.llm.chat_format import ChatCodec, ChatTemplate, format_chats, decode_chats
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "<says>",
    "</turn>",
    "<|endoftext|>",
    "#",
    "##",
    "\\",
    "<",
    "/turn>",
    "\n",
]
CONTENT = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=8
).map("".join)
TURN = st.fixed_dictionaries({"role": st.just("assistant") | CONTENT, "text": CONTENT})
TURN_LIST_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def make_codec(template=ChatTemplate()):
    return ChatCodec(get_tokenizer_path("byte_bpe_50k.tiktoken"), template)


@pytest.fixture(scope="module")
def codec():
    return make_codec()


@settings(deadline=None)
@given(st.lists(st.lists(TURN, min_size=1, max_size=4), min_size=1, max_size=3))
def test_arbitrary_content_round_trips_without_marker_injection(codec, conversations):
    ids, mask, rendered = codec.assemble(pa.array(conversations, TURN_LIST_TYPE))
    turns, loss_texts = codec.read(ids, mask)
    assert turns.to_pylist() == conversations
    for conversation, loss_text, text in zip(
        conversations, loss_texts.to_pylist(), rendered.to_pylist()
    ):
        assert loss_text == "".join(
            turn["text"] for turn in conversation if turn["role"] == "assistant"
        )
        assert [text.count(marker) for marker in codec.template.markers] == [
            len(conversation)
        ] * 3
        assert not any(control in text for control in codec.template.other_controls)


def test_train_on_close_includes_closing_marker_in_loss_mask():
    turns = pa.array(
        [[("user", "Hello"), ("assistant", "Hello world")]], TURN_LIST_TYPE
    )
    assembled = make_codec(ChatTemplate(train_on_close=True)).assemble(turns)
    ids, mask, text = (column[0].as_py() for column in assembled)
    assert text == "<turn>user<says>Hello</turn><turn>assistant<says>Hello world</turn>"
    assert ids[:5] == [50256, 7220, 50257, 15496, 50258]
    assert [token for token, in_loss in zip(ids, mask) if in_loss] == [
        15496,
        995,
        50258,
    ]


@pytest.mark.parametrize("turns_per_row", [1_024, 5])
def test_edge_cases_and_long_conversations_round_trip(spark, codec, turns_per_row):
    long_text = "x" * 200_000 + " " * 50_000 + "word " * 20_000
    conversations = {
        1: [
            (0, None, "a"),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (None, "user", None),
        ],
        2: [
            (10**12 * n, "assistant", text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])
        ],
        None: [(7, "user", f"{n:03d}") for n in range(23)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), ["part", "turns", "count", "input_ids"]
    )
    parts = decode_chats(format_chats(turns_df, codec, turns_per_row), codec).collect()
    assert {(row["conv_id"], row["part"]): row["turns"] for row in parts} == {
        (conv_id, part): [
            (role or "", text or "")
            for _, role, text in turns[start : start + turns_per_row]
        ]
        for conv_id, turns in conversations.items()
        for part, start in enumerate(range(0, len(turns), turns_per_row))
    }


def test_handles_empty_input_and_rejects_unsafe_template(spark, codec):
    assert (
        decode_chats(
            format_chats(make_df(spark, TURNS_SCHEMA, []), codec), codec
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="backslash"):
        ChatTemplate(other_controls=("\\n",))
