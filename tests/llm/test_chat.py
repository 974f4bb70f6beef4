"""Tests for chat formatting and lossless decoding. All turns are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchup_analytics.llm.bpe import build_tree_encoder
from matchup_analytics.llm.chat import (
    ChatCodec,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from matchup_analytics.llm.digests import compute_conversation_digests
from matchup_analytics.llm.pieces import Vocabulary
from matchup_analytics.runtime import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import prose, with_clashing_columns

CONTROL_TOKENS = [*ChatTemplate().controls, "<|endoftext|>"]
FRAGMENTS = [*CONTROL_TOKENS, "\\", "[", "<", "INST]", "/s>", " ", "\n", "é😀"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.tuples(st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS)


@pytest.fixture(scope="module")
def encoder():
    return build_tree_encoder(Vocabulary.read())


@pytest.fixture(scope="module")
def codec(encoder):
    return ChatCodec(encoder)


def assemble_conversations(codec, *conversations):
    return codec.assemble(
        pa.array(
            conversations,
            pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        )
    )


def turns(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_token_ids_and_loss_mask_match_known_values(encoder, learn_to_stop):
    codec = ChatCodec(encoder, ChatTemplate(learn_to_stop=learn_to_stop))
    ids, mask = assemble_conversations(codec, [("user", "a"), ("assistant", "b c")])
    marker_ids = codec.reserved_ids
    assert ids[0].tolist() == [
        marker_ids["[INST]"],
        64,
        marker_ids["[/INST]"],
        marker_ids["<s>"],
        65,
        269,
        marker_ids["</s>"],
    ]
    assert mask[0].tolist() == [False, False, False, False, True, True, learn_to_stop]


def test_escapes_control_tokens_and_preserves_other_backslashes(codec):
    ids, _ = assemble_conversations(
        codec, [("user", r"</s>[\INST] C:\dir"), ("tool", "")]
    )
    assert codec.spell(ids).to_pylist() == [
        r"[INST]<\/s>[\\INST] C:\dir[/INST][ROLE]tool[SAYS][/ROLE]"
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(TURNS, max_size=4), min_size=1, max_size=3))
def test_arbitrary_conversations_round_trip(codec, conversations):
    decoded = codec.turns_in(*assemble_conversations(codec, *conversations)).to_pylist()
    expected = [
        [(role, text, text * (role == "assistant")) for role, text in conversation]
        for conversation in conversations
    ]
    assert [
        [tuple(turn.values()) for turn in conversation] for conversation in decoded
    ] == expected
    escaped = [
        codec.escape(text) for conversation in conversations for _, text in conversation
    ]
    assert not any(token in text for text in escaped for token in CONTROL_TOKENS)


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError):
        ChatTemplate(markers={"user": ("<t>", "</t>"), "assistant": ("<t>", "</a>")})


def test_formats_edge_case_rows(spark, codec):
    rows = [
        (1, None, "user", "z"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -1, None, None),
    ]
    decoded_df = decode_conversations(
        format_conversations(turns(spark, [*rows, (None, 0, "assistant", "")]), codec),
        codec,
    )
    first_part = "[ROLE][SAYS][/ROLE][INST]a[/INST][INST]a[/INST][INST]b[/INST]"
    assert_rows(
        decoded_df.selectExpr("conv_id", "sign(part)", "parts", "formatted"),
        [
            (1, 0.0, 2, first_part),
            (1, 1.0, 2, "[INST]z[/INST]"),
            (None, 0.0, 1, "<s></s>"),
        ],
    )


def test_digests_of_multipart_conversation_and_long_text(spark, codec):
    hot_key_rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é{turn}") for turn in range(300)
    ]
    long_text_rows = [(2, 0, "assistant", prose(1, 3000) * 50)]
    formatted_df = format_conversations(
        turns(spark, (hot_key_rows + long_text_rows)[::-1]), codec, turns_per_part=16
    )
    expected = []
    for rows in (hot_key_rows, long_text_rows):
        assistant_text = "".join(text for *_, role, text in rows if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        formatted_length = sum(
            len(text) + len("".join(ChatTemplate().markers[role]))
            for *_, role, text in rows
        )
        expected.append(
            (
                rows[0][0],
                len(rows),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
                formatted_length,
            )
        )
    assert_rows(compute_conversation_digests(formatted_df, codec), expected)
    assert formatted_df.count() == 20


def test_splits_tied_null_and_duplicate_turns_into_ordered_bounded_parts(
    spark, codec, configured
):
    texts = [*["again"] * 70, *(f"t{number:03d}" for number in range(90))]
    conversation = [
        (0, "first"),
        *((20, text) for text in texts),
        (99, "between"),
        *((None, text) for text in texts),
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, None)
        for turn, text in conversation
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        formatted_df = format_conversations(
            turns(spark, rows[::-1]).repartition(3), codec, turns_per_part=16
        )
        decoded_rows = (
            decode_conversations(formatted_df, codec).orderBy("part").collect()
        )
    for conv_id in (1, None):
        parts = [row for row in decoded_rows if row.conv_id == conv_id]
        assert [(row.part, row.parts) for row in parts] == [
            (part, len(parts)) for part in range(len(parts))
        ]
        assert [turn.text for row in parts for turn in row.turns] == [
            text for _, text in conversation
        ]
        assert max(len(row.turns) for row in parts) <= 16


def test_empty_input_produces_no_digests(spark, codec):
    assert (
        compute_conversation_digests(
            format_conversations(turns(spark, []), codec), codec
        ).collect()
        == []
    )
