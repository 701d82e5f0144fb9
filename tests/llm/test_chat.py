"""Tests for chat windowing. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_df
from tremorgrid.llm import chat
from tremorgrid.llm.chat import (
    WindowBudget,
    build_chat_windows,
    conversation_digests,
    escape,
    parse_window,
    unescape,
)
from tremorgrid.llm.tokens import BatchTokenizer
from tremorgrid.operators import sequences

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKER_INJECTION_PARTS = [
    "\\",
    "<",
    "/",
    "turn>",
    "<turn>",
    "</turn>\n",
    "</TURN>",
    "<text>",
    "\n",
    "😀",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(database=None)
@given(st.lists(st.sampled_from(MARKER_INJECTION_PARTS)).map("".join))
def test_escape_round_trips_and_leaves_no_markers(text):
    assert unescape(escape(text)) == text
    assert not any(
        marker in escape(text).lower() for marker in ("<turn>", "</turn>", "<text>")
    )


def test_spans_match_hand_computed_values():
    budget = WindowBudget(tokens=100, history_turns=2, history_tokens=35)
    spans = budget.spans([10, 40, 20, 10, 30, 200, 5, 5, 5, 80], system=0)
    assert [(repeated, list(new)) for repeated, new in spans] == [
        ([], [0, 1, 2, 3]),
        ([0, 2, 3], [4]),
        ([0], [5]),
        ([0], [6, 7, 8]),
        ([0, 7, 8], [9]),
    ]


@pytest.mark.parametrize("max_uncut_rows", [10, 10_000])
def test_long_conversation_keeps_system_turn_and_fits_budget(
    spark, monkeypatch, max_uncut_rows
):
    monkeypatch.setattr(sequences, "MAX_UNCUT_ROWS", max_uncut_rows)
    monkeypatch.setattr(chat, "SECTION_TURNS", 50)
    rng = random.Random(9)
    turns = [("system", "Be brief.")] + [
        (["user", "assistant"][i % 2], f"{i} " + "word " * rng.randrange(15))
        for i in range(299)
    ]
    turns_df = make_df(
        spark, [(1, 10 * i, *turn) for i, turn in enumerate(turns)][::-1], SCHEMA
    )
    windows = (
        build_chat_windows(turns_df, WindowBudget(200, 2, 80))
        .orderBy("first_turn")
        .collect()
    )

    counts = (
        BatchTokenizer()
        .encode(pa.array([window.text for window in windows]))
        .value_lengths()
    )
    assert [window.n_tokens for window in windows] == counts.to_pylist()
    seen, targets = [], []
    for window in windows:
        window_turns = parse_window(window.text)
        assert window.n_tokens <= 200 and window.first_turn == len(seen)
        assert window_turns[: window.repeated_turns] == seen[:1] + seen[-2:]
        seen += window_turns[window.repeated_turns :]
        targets += [window.text[start:end] for start, end in window.loss_spans]
    assert seen == turns
    assert targets == [text for role, text in turns if role == "assistant"]


def test_edge_case_conversations_round_trip(spark):
    ordered_rows = [
        (1, 0, "user", "".join(MARKER_INJECTION_PARTS)),
        (1, 1, "assistant", "".join(MARKER_INJECTION_PARTS[::-1])),
        (2, 0, None, None),
        (2, 1, "assistant", "tie a"),
        (2, 1, "assistant", "tie b"),
        (2, 1, "assistant", "tie b"),
        (2, None, "assistant", ""),
        (3, 0, "assistant", "long " * 50_000),
        (3, 1, "system", "late"),
        (3, 2, "<text>assistant", "not a target"),
        (None, 0, "assistant", "no conversation"),
    ]
    windows = build_chat_windows(
        make_df(spark, ordered_rows[::-1], SCHEMA), WindowBudget(40, 1, 20)
    )

    transcripts = defaultdict(str)
    targets = defaultdict(str)
    counts = defaultdict(int)
    for conv_id, _, role, text in ordered_rows:
        counts[conv_id] += 1
        transcripts[conv_id] += f"{role or ''}\n{text or ''}\n"
        targets[conv_id] += text if role == "assistant" else ""
    assert {row[:5] for row in conversation_digests(windows).collect()} == {
        (
            key,
            counts[key],
            sha256(transcripts[key]),
            len(targets[key]),
            sha256(targets[key]),
        )
        for key in counts
    }


def test_empty_input_produces_no_digests(spark):
    assert (
        conversation_digests(build_chat_windows(make_df(spark, [], SCHEMA))).count()
        == 0
    )
