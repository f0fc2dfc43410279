"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import create_df, collect_rows
from wastetrail.llm.chat import MARKERS, digest_conversations, format_conversations
from wastetrail.llm.settings import chat_template

OPEN, TEXT, CLOSE = 50257, 50258, 50259
ADVERSARIAL_FRAGMENTS = [
    *MARKERS,
    "<|endoftext|>",
    "\\",
    "<",
    "/turn>",
    "<\\",
    "\n",
    " ",
    "é",
    "🦀",
    "assistant",
]
CONTENT_STRATEGY = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map(
    "".join
)


@pytest.fixture(scope="module")
def template():
    return chat_template()


def turns(spark, rows):
    return create_df(spark, "conv_id long, turn long, role string, text string", rows)


def digest(conv_id, conversation):
    assistant_text = "".join(text for role, text in conversation if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    hashes = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return conv_id, len(conversation), hashes[0], len(assistant_text), hashes[1]


def test_segments_are_encoded_separately_and_loss_mask_covers_only_the_answer(
    spark, tokenizer
):
    rows = [(1, 1, "assistant", " ok then"), (1, 0, "user", "Hi")]
    user_ids, greeting_ids, assistant_ids, answer_ids = (
        tokenizer.encode(text).ids for text in ("user", "Hi", "assistant", " ok then")
    )
    prompt_ids = [
        OPEN,
        *user_ids,
        TEXT,
        *greeting_ids,
        CLOSE,
        OPEN,
        *assistant_ids,
        TEXT,
    ]
    loss_mask = [False] * len(prompt_ids) + [True] * len(answer_ids) + [False]
    examples_df = format_conversations(turns(spark, rows), chat_template())
    assert collect_rows(examples_df) == [
        (1, 0, 1, [*prompt_ids, *answer_ids, CLOSE], loss_mask)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.tuples(CONTENT_STRATEGY, CONTENT_STRATEGY), min_size=1, max_size=4))
def test_content_cannot_inject_control_tokens(template, conversation):
    batch = pa.array([[{"role": role, "text": text} for role, text in conversation]])
    input_ids, loss_mask = template.assemble(batch).flatten()
    ids = np.array(input_ids[0].as_py())
    assert ids[ids >= 50256].tolist() == [OPEN, TEXT, CLOSE] * len(conversation)
    rendered = template.render(ids)
    assert [rendered.count(marker) for marker in MARKERS] == [len(conversation)] * 3
    assert template.parse(rendered) == conversation
    answers = (text for role, text in conversation if role == "assistant")
    assert template.learned_texts(input_ids, loss_mask).to_pylist() == [
        "".join(answers)
    ]
    (decoded_turns,) = template.disassemble(input_ids).to_pylist()
    assert [(turn["role"], turn["text"]) for turn in decoded_turns] == conversation
    assert sum(turn["chars"] for turn in decoded_turns) == len(rendered)


@pytest.mark.parametrize("max_turns", [256, 3])
def test_digests_match_input_with_and_without_splitting(spark, max_turns):
    long_conversation = [
        (("user", "assistant")[n % 2], f"{n} é </turn> \\") for n in range(20)
    ]
    conversations = {
        None: [("user", "no id")],
        1: [("assistant", "no turn"), ("", "no role"), ("assistant", ""), ("user", "")],
        2: [("assistant", "b"), *[("user", "a")] * 7],
        3: long_conversation,
        4: [("assistant", prose(1, 40_000))],
    }
    rows = [
        (None, 0, "user", "no id"),
        (1, None, "assistant", "no turn"),
        (1, 0, None, "no role"),
    ]
    rows += [
        (1, 1, "assistant", None),
        (1, 2, "user", ""),
        (4, 0, *conversations[4][0]),
    ]
    rows += [(2, 5, *turn) for turn in conversations[2]]
    rows += [(3, n, *turn) for n, turn in enumerate(long_conversation)]
    turns_df = with_conflicting_columns(turns(spark, rows[::-1]))
    template = chat_template()
    examples_df = format_conversations(turns_df, template, max_turns)
    assert max(
        ids.count(OPEN) for (ids,) in collect_rows(examples_df, "input_ids")
    ) == min(max_turns, 20)
    num_parts = -(-len(long_conversation) // max_turns)
    part_rows = collect_rows(examples_df.where("conv_id = 3"), "part", "parts")
    assert part_rows == [(part, num_parts) for part in range(num_parts)]
    actual = [
        row[:5] for row in collect_rows(digest_conversations(examples_df, template))
    ]
    assert actual == [digest(*entry) for entry in conversations.items()]


def test_empty_input_returns_no_examples(spark):
    examples_df = format_conversations(turns(spark, []), chat_template())
    assert digest_conversations(examples_df, chat_template()).collect() == []
