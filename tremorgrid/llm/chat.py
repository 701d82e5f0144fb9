"""Split conversations into training windows that fit a token budget.

A window contains whole turns: the system turn, a limited amount of repeated history, and as many
new turns as fit. The loss mask covers only the assistant text in the new turns, so each response
is trained on exactly once even when windows overlap.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tremorgrid.llm.tokens import BatchTokenizer
from tremorgrid.operators.sequences import Sequences

# Maximum number of new turns collected into one row. Each section boundary starts a new window.
SECTION_TURNS = 512

_OPEN = "<turn>"
_BODY = "<text>"
_CLOSE = "</turn>\n"
_NEEDS_ESCAPE = re.compile(r"\\|<(?=/?turn>|text>)", re.IGNORECASE)
_ESCAPED = re.compile(r"\\(.)")
_ROWS_PER_BATCH = 2000
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens, and on the turns and tokens repeated as history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def spans(
        self, tokens: Sequence[int], system: int | None, start: int = 0
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the indices of each window's repeated and new turns, beginning at turn `start`."""
        token_offsets = list(accumulate(tokens, initial=0))
        while start < len(tokens):
            retained = [system] if system is not None and system < start else []
            available_tokens = self.tokens - sum(tokens[turn] for turn in retained)
            history_budget = min(self.history_tokens, available_tokens - tokens[start])
            min_history_start = max(
                start - self.history_turns, system + 1 if retained else 0
            )
            history_start = bisect_left(
                token_offsets,
                token_offsets[start] - history_budget,
                min_history_start,
                start,
            )
            end = max(
                bisect_right(
                    token_offsets, token_offsets[history_start] + available_tokens
                )
                - 1,
                start + 1,
            )
            yield [*retained, *range(history_start, start)], range(start, end)
            start = end


def build_chat_windows(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training windows.

    Returns `conv_id`, `first_turn` (zero-based index of the first new turn), `repeated_turns`
    (number of turns before it in the window), `n_tokens`, `text`, and `loss_spans` (code point
    offsets into `text`). Each turn is formatted as `<turn>role<text>text</turn>` followed by a
    newline. The first system turn is retained in every later window.

    Turns are never truncated: a turn that does not fit alongside the system turn gets a window
    whose `n_tokens` exceeds the budget. A null role or text is treated as an empty string. Rows
    are ordered by turn (nulls last), then by role and text, and duplicate rows are kept as
    separate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    if not 0 <= budget.history_turns <= SECTION_TURNS:
        raise ValueError(f"The history may have from 0 to {SECTION_TURNS} turns")
    tokenizer = BatchTokenizer(tokenizer_path)

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sections in _batch_rows(_iter_rows(batches)):
            turns = [turn for section in sections for turn in section["turns"]]
            formatted_turns = [
                f"{_header(turn['role'])}{escape(turn['text'])}{_CLOSE}"
                for turn in turns
            ]
            token_counts = (
                tokenizer.encode(pa.array(formatted_turns)).value_lengths().to_pylist()
            )
            for turn, text, count in zip(
                turns, formatted_turns, token_counts, strict=True
            ):
                turn.update(marked=text, tokens=count)
            windows = [
                window
                for section in sections
                for window in _build_section_windows(section, budget)
            ]
            yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)

    sections = _split_into_sections(conversations, budget.history_turns)
    return sections.mapInArrow(format_sections, from_arrow_schema(_WINDOW_SCHEMA))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Checksum `build_chat_windows` output to verify that no turn or target was lost or duplicated.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over role, newline, text and
    newline for each turn), `loss_chars` and `loss_sha256` (over the unescaped text in the loss
    spans), `formatted_chars` and `n_windows`. Hashing is sequential, so each conversation's
    windows are streamed in order.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        for digests in _batch_rows(
            _compute_digest(*conversation) for conversation in conversations
        ):
            yield pa.RecordBatch.from_pylist(digests, _DIGEST_SCHEMA)

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))


def escape(text: str) -> str:
    """Double each backslash, and insert one after the `<` of anything resembling a turn marker."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one (role, text) pair per turn."""
    turns = (turn.removeprefix(_OPEN).split(_BODY) for turn in text.split(_CLOSE)[:-1])
    return [(unescape(role), unescape(content)) for role, content in turns]


def _split_into_sections(conversations: DataFrame, history_turns: int) -> DataFrame:
    """Group turns into sections starting at `first_turn`, prefixed with the turns they may repeat."""
    order_cols = ["unnumbered", "turn", "role", "text"]
    turns = conversations.selectExpr(
        "named_struct('conv_id', bigint(conv_id)) AS conversation",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    system_texts = (
        turns.where("role = 'system'")
        .groupBy("conversation")
        .agg(F.min(F.struct(*order_cols))["text"].alias("system_text"))
    )
    first_section, last_section = (
        f"(place + {offset}) DIV {SECTION_TURNS}" for offset in (0, history_turns)
    )
    system_turn = "named_struct('place', -1L, 'role', 'system', 'text', system_text)"
    return (
        Sequences.of(turns, "conversation", order_cols)
        .scan(
            running_sums={"turns_so_far": "1", "systems_so_far": "int(role = 'system')"}
        )
        .to_rows()
        .selectExpr("*", "turns_so_far - 1 AS place")
        .selectExpr(
            "*", f"explode(sequence({first_section}, {last_section})) AS section"
        )
        .groupBy("conversation", "section")
        .agg(
            F.expr("sort_array(collect_list(struct(place, role, text))) AS turns"),
            F.expr("min(systems_so_far - int(role = 'system')) > 0 AS follows_system"),
        )
        .join(system_texts, "conversation", "left")
        .selectExpr(
            "conversation.conv_id",
            f"section * {SECTION_TURNS} AS first_turn",
            f"if(follows_system, array_prepend(turns, {system_turn}), turns) AS turns",
        )
    )


def _header(role: str) -> str:
    return f"{_OPEN}{escape(role)}{_BODY}"


def _build_section_windows(section: dict, budget: WindowBudget) -> Iterator[dict]:
    turns = section["turns"]
    system_index = next(
        (i for i, turn in enumerate(turns) if turn["role"] == "system"), None
    )
    num_context_turns = sum(turn["place"] < section["first_turn"] for turn in turns)
    for repeated, new in budget.spans(
        [turn["tokens"] for turn in turns], system_index, num_context_turns
    ):
        window_turns = [turns[i] for i in (*repeated, *new)]
        offsets = list(
            accumulate((len(turn["marked"]) for turn in window_turns), initial=0)
        )
        yield {
            "conv_id": section["conv_id"],
            "first_turn": turns[new.start]["place"],
            "repeated_turns": len(repeated),
            "n_tokens": sum(turn["tokens"] for turn in window_turns),
            "text": "".join(turn["marked"] for turn in window_turns),
            "loss_spans": [
                {
                    "start": offsets[i] + len(_header("assistant")),
                    "end": offsets[i + 1] - len(_CLOSE),
                }
                for i in range(len(repeated), len(window_turns))
                if window_turns[i]["role"] == "assistant"
            ],
        }


def _compute_digest(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, content in parse_window(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield batch
