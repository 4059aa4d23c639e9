"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    decode_conversations,
)
from costloom.llm.chat_template import ChatTemplate, ChatVocabulary
from costloom.llm.corpus import TABLES, get_tokenizer_path
from tests.llm import corpora

TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    *TEMPLATE.markers,
    "<",
    "[",
    "\\",
    "s>",
    "/s>",
    "INST]",
    " ",
    "\n",
    "é",
    "😀",
    "word",
]


@pytest.fixture(scope="module")
def vocabulary():
    return ChatVocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def turns(spark, rows):
    return corpora.with_conflicting_columns(
        spark.createDataFrame(rows, TABLES["conversations"])
    )


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escape_removes_all_markers_and_round_trips(content):
    escaped = TEMPLATE.escape(content)
    assert not any(marker in escaped for marker in TEMPLATE.markers)
    assert TEMPLATE.unescape(escaped) == content


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(begin="<<start>>")


def test_input_ids_and_loss_mask_for_single_exchange(spark, vocabulary):
    rows = [(1, 1, "assistant", "Use </s>"), (1, 0, "user", "Hi")]
    formatted_df = format_conversations(turns(spark, rows), vocabulary)
    user, hi, assistant, reply = map(
        vocabulary.encode, ["user", "Hi", "assistant", "Use </s>"]
    )
    begin, role_start, role_end, end = range(vocabulary.begin, vocabulary.begin + 4)
    prompt = [
        begin,
        role_start,
        *user,
        role_end,
        *hi,
        end,
        role_start,
        *assistant,
        role_end,
    ]
    mask = [False] * len(prompt) + [True] * len(reply) + [False]
    assert max(reply) < begin
    assert formatted_df.collect() == [(1, 0, True, [*prompt, *reply, end], mask)]
    rendering = r"<s>[INST]user[/INST]Hi</s>[INST]assistant[/INST]Use <\/s></s>"
    assert decode_conversations(formatted_df, vocabulary).first().rendering == rendering


def test_round_trips_nulls_ties_duplicates_and_long_texts(spark, vocabulary):
    long_text = "a" * 300_000 + " " * 1_200_000 + "b"
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 2, "assistant", None),
        (1, -1, None, "first"),
        (None, 0, "[/INST]", ""),
        (None, 1, "assistant", long_text),
    ]
    formatted_df = format_conversations(turns(spark, rows), vocabulary)
    decoded = corpora.collect_by_id(
        decode_conversations(formatted_df, vocabulary), "conv_id"
    )
    user_turns = [("user", text) for text in ("a", "a", "b", "last")]
    assert decoded[1].turns == [("", "first"), ("assistant", ""), *user_turns]
    assert decoded[None].turns == [("[/INST]", ""), ("assistant", long_text)]
    assert (decoded[1].loss_text, decoded[None].loss_text) == ("", long_text)


def test_split_conversation_matches_unsplit_output(spark, vocabulary):
    rng = random.Random(4)
    messages = [
        (
            rng.choice(["user", "assistant", "tool"]),
            "".join(rng.choices(TEXT_FRAGMENTS, k=12)),
        )
        for _ in range(400)
    ]
    turns_df = turns(
        spark,
        rng.sample([(7, n, *turn) for n, turn in enumerate(messages)], len(messages)),
    )
    [unsplit] = format_conversations(turns_df, vocabulary).collect()
    split_df = format_conversations(turns_df, vocabulary, part_bytes=1000)
    parts = sorted(split_df.collect())
    assert len(parts) > 15
    assert [part for part in parts if part.is_last] == parts[-1:]
    assert [i for part in parts for i in part.input_ids] == unsplit.input_ids
    assert [flag for part in parts for flag in part.loss_mask] == unsplit.loss_mask

    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    for formatted_df in (split_df, format_conversations(turns_df, vocabulary)):
        assert compute_conversation_digests(formatted_df, vocabulary).collect() == [
            (
                7,
                400,
                digests[0],
                len(loss_text),
                digests[1],
                len(vocabulary.render(unsplit.input_ids)),
            )
        ]


def test_empty_input_returns_no_conversations(spark, vocabulary):
    formatted_df = format_conversations(turns(spark, []), vocabulary)
    assert compute_conversation_digests(formatted_df, vocabulary).collect() == []
