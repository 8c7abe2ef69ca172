"""Format conversations as training text with a loss mask, using any chat template.

The template is treated as a black box. It renders successively longer prefixes of a conversation,
and the text appended at each step is that turn's span. If a rendering doesn't start with the
previous one, the template rewrites history, e.g. by dropping earlier reasoning or appending an
end-of-text marker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import batched, map_rows
from starmart.operators.joins import broadcast_if_small

MAX_TURNS = 512
# Two placeholders for a turn's content. Diffing their renderings locates the content span.
_PROBE_CONTENTS = ("1", "2")
_PARTS_SCHEMA = """
    conv_id bigint, part bigint, whole boolean, text string, rewrites_history boolean,
    turns array<struct<role: string, start: int, content_start: int, content_end: int, end: int>>,
    loss_spans array<struct<start: int, end: int>>
"""

Message = dict[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """A function that renders messages (``role``, ``content``), and its reserved control strings.

    Roles and contents are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string. This prevents turn injection and is reversed by ``unescape``.

    Set ``turn_by_turn`` if rendering a conversation always equals concatenating its individually
    rendered turns, which allows long conversations to be rendered in parts. This can't be detected
    by probing: a template may rewrite history only for certain contents, or only after many turns.
    """

    render: Callable[[Sequence[Message]], str]
    control_strings: tuple[str, ...] = ()
    turn_by_turn: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self.control_strings:
            if control in text:
                text = re.sub(
                    f"(?={re.escape(control)}).", r"\g<0>\\", text, flags=re.DOTALL
                )
        return text


def unescape(text: Column) -> Column:
    """Reverse ``ChatTemplate.escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


@dataclass(frozen=True)
class Markers:
    """A template that renders each turn as opening, role, divider, content and closing."""

    opening: str
    divider: str
    closing: str

    def __call__(self, messages: Sequence[Message]) -> str:
        opening = self.opening
        divider = self.divider
        closing = self.closing
        return "".join(
            [f"{opening}{m['role']}{divider}{m['content']}{closing}" for m in messages]
        )

    def read_back(self, text: Column) -> Column:
        """Parse formatted ``text`` into an array of unescaped turns (``role``, ``content``)."""
        pattern = F.lit(
            rf"(?s)\Q{self.opening}\E(.*?)\Q{self.divider}\E(.*?)\Q{self.closing}\E"
        )
        fields = (
            F.transform(F.regexp_extract_all(text, pattern, n), unescape)
            for n in (1, 2)
        )
        return F.arrays_zip(*fields).cast(
            "array<struct<role: string, content: string>>"
        )


INSTRUCTION_MARKERS = Markers("<s>[INST]", "[/INST]", "</s>")
INSTRUCTION = ChatTemplate(
    INSTRUCTION_MARKERS, ("<s>", "</s>", "[INST]", "[/INST]"), turn_by_turn=True
)
CHATML = ChatTemplate(
    Markers("<|im_start|>", "\n", "<|im_end|>\n"),
    ("<|im_start|>", "<|im_end|>"),
    turn_by_turn=True,
)
TEMPLATES = {"instruction": INSTRUCTION, "chatml": CHATML}


class TurnSpan(NamedTuple):
    """Zero-based, end-exclusive code point offsets of a turn and its content in rendered text."""

    role: str
    start: int
    content_start: int
    content_end: int
    end: int


def locate_turns(
    messages: Sequence[Message], render: Callable[[Sequence[Message]], str]
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered conversation, each turn's span, and whether history was rewritten.

    If it was, prefix offsets don't apply to the final text. Each content is then located by probing
    the full conversation, and the turn's span covers only that content (empty if it was dropped).
    """
    text, spans = "", []
    for turn, message in enumerate(messages):
        previous, text = text, render(messages[: turn + 1])
        if not text.startswith(previous):
            break
        content_span = _find_content_span(
            messages[: turn + 1], turn, text, render, known=len(previous)
        )
        spans.append(TurnSpan(message["role"], len(previous), *content_span, len(text)))
    else:
        return text, spans, False

    text = render(messages)
    content_spans = (
        _find_content_span(messages, turn, text, render)
        for turn in range(len(messages))
    )
    return (
        text,
        [TurnSpan(m["role"], a, a, b, b) for m, (a, b) in zip(messages, content_spans)],
        True,
    )


def _find_content_span(
    messages: Sequence[Message], turn: int, text: str, render: Callable, known: int = 0
) -> tuple[int, int]:
    """Return a turn's content offsets in ``text``, skipping the first ``known`` characters."""
    earlier = messages[:turn]
    later = messages[turn + 1 :]
    probes = [
        render([*earlier, {**messages[turn], "content": p}, *later])[known:]
        for p in _PROBE_CONTENTS
    ]
    actual = text[known:]
    prefix_len = min(_common_prefix_length(actual, probe) for probe in probes)
    suffix_len = min(
        _common_prefix_length(actual[prefix_len:][::-1], probe[prefix_len:][::-1])
        for probe in probes
    )
    return known + prefix_len, len(text) - suffix_len


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix, using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        if left[low:mid] == right[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, the formatted ``text``, the spans of its ``turns``, the ``loss_spans``
    covering the contents of ``trained_roles``, and ``rewrites_history``. With a ``turn_by_turn``
    template, a conversation longer than ``max_turns`` is split across tasks and returned as several
    rows with ``whole`` set to false; concatenate their texts in ``part`` order to get the full
    text. Other templates render each conversation as one row, in time quadratic in its turn count.
    Turns are never dropped and text is never truncated.

    A null role or text is treated as empty. Ties on ``turn`` are broken by role and text, a null
    ``turn`` sorts last, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    loss_roles = {template.escape(role) for role in trained_roles}

    def format_part(rows: list[dict], batch_index: int) -> dict:
        escape = template.escape
        section = rows[0]["section"]
        messages = [
            {"role": escape(row["role"]), "content": escape(row["text"])}
            for row in rows
        ]
        text, spans, rewrites_history = locate_turns(messages, template.render)
        return {
            "conv_id": rows[0]["conv_id"],
            "part": ((section or 0) << 32) + batch_index,
            "whole": section is None,
            "text": text,
            "rewrites_history": rewrites_history,
            "turns": [span._asdict() for span in spans],
            "loss_spans": [
                (s.content_start, s.content_end) for s in spans if s.role in loss_roles
            ],
        }

    def format_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for _, section_rows in groupby(rows, itemgetter("conv_id", "section")):
            batches = (
                batched(section_rows, max_turns)
                if template.turn_by_turn
                else [list(section_rows)]
            )
            for batch_index, batch in enumerate(batches):
                yield format_part(batch, batch_index)

    sorted_turns = (
        _assign_sections(turns, max_turns if template.turn_by_turn else None)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_rows(sorted_turns, format_partition, _PARTS_SCHEMA)


def _assign_sections(turns: DataFrame, max_turns: int | None) -> DataFrame:
    """Bucket long conversations into equal-width turn ranges. Others get a null section."""
    turns = turns.select(
        *(F.col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    if max_turns is None:
        return turns.withColumn("section", F.lit(None).cast("bigint"))
    turn_number = F.col("turn").cast("double")
    long_conversations = (
        turns.groupBy(F.col("conv_id").alias("long_id"))
        .agg(
            F.ceil(F.count("*") / max_turns).alias("sections"),
            F.min(turn_number).alias("first"),
            (F.max(turn_number) - F.min(turn_number) + 1).alias("extent"),
        )
        .filter(F.col("sections") > 1)
    )
    section = F.floor(
        (turn_number - F.col("first")) / F.col("extent") * F.col("sections")
    )
    return turns.join(
        broadcast_if_small(long_conversations),
        F.col("conv_id").eqNullSafe(F.col("long_id")),
        "left",
    ).select(*turns.columns, F.coalesce(section, "sections").alias("section"))
