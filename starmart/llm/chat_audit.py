"""Compute checksums of formatted conversations for reconciliation with the source data."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.chat import Markers, unescape
from starmart.llm.rows import map_rows

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, rewrites_history boolean
"""


def audit_conversations(formatted: DataFrame, markers: Markers) -> DataFrame:
    """Parse the text from ``format_conversations`` and return one audit row per conversation.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover all text in the loss spans. All three use unescaped text. Digests
    can't be merged, so the parts of a split conversation stream through one task in order; for
    unsplit conversations, only the digests are shuffled.
    """
    text = F.col("text")

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.content, F.lit("\n"))

    def extract_content(span: Column) -> Column:
        return unescape(F.substring(text, span.start + 1, span.end - span.start))

    def hash_if_whole(value: Column) -> Column:
        return F.when(F.col("whole"), F.sha2(value, 256)).otherwise(value)

    partial_audits = formatted.withColumns(
        {
            "said": markers.read_back(text),
            "trained": F.array_join(F.transform("loss_spans", extract_content), ""),
        }
    ).select(
        "conv_id",
        "part",
        "whole",
        "rewrites_history",
        F.size("said").alias("n_turns"),
        hash_if_whole(F.array_join(F.transform("said", serialize_turn), "")).alias(
            "turns_sha256"
        ),
        F.length("trained").alias("loss_chars"),
        hash_if_whole(F.col("trained")).alias("loss_sha256"),
        F.length(text).alias("formatted_chars"),
    )
    sorted_audits = partial_audits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_rows(sorted_audits, _merge_partial_audits, _AUDIT_SCHEMA)


def _merge_partial_audits(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, is_whole), parts in groupby(rows, itemgetter("conv_id", "whole")):
        if is_whole:
            yield from parts
            continue
        merged = {
            "conv_id": conv_id,
            "rewrites_history": False,
            **dict.fromkeys(_COUNT_COLUMNS, 0),
        }
        hashers = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        for part in parts:
            merged["rewrites_history"] |= part["rewrites_history"]
            for name in _COUNT_COLUMNS:
                merged[name] += part[name]
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        yield merged | {name: hasher.hexdigest() for name, hasher in hashers.items()}
