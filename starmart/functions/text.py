"""Tokenization and keyword matching.

Text is lowercased and split on ASCII whitespace. Punctuation and non-breaking spaces remain part
of a token, so ``good.`` does not match ``good``.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default keyword that marks a review as positive.
KEYWORD = "good"


def unicode_lower(text: Column) -> Column:
    """Lowercase ``text`` using Unicode rules. Plain ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokens(text: Column) -> Column:
    """Split ``text`` into tokens, matching the output of ``pyspark.ml.feature.Tokenizer``.

    Leading and interior empty tokens are kept; trailing ones are dropped. Unlike the transformer,
    this supports code generation and returns null for null text.
    """
    trimmed = F.rtrim(unicode_lower(text), F.lit(string.whitespace))
    empty_array = F.array().cast("array<string>")
    return F.when(text.rlike(r"\A\s++\z"), empty_array).otherwise(
        F.split(trimmed, r"\s")
    )


def words(text: Column) -> Column:
    """Return the non-empty tokens of ``text``."""
    return F.array_remove(F.split(unicode_lower(text), r"\s"), "")


def bare_words(text: Column) -> Column:
    """Extract lowercase words without punctuation or HTML breaks. Null text yields no words."""
    normalized = F.regexp_replace(
        unicode_lower(F.coalesce(text, F.lit(""))), r"<br ?/?>", " "
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]++(?:'\p{L}++)?"), 0)


def hash_unigrams_and_bigrams(unigrams: Column) -> Column:
    """Hash each word in the ``unigrams`` array and the bigram it forms with the previous word."""
    bigram_hashes = F.transform(
        unigrams, lambda word, i: F.hash(F.get(unigrams, i - 1), word)
    )
    return F.concat(F.transform(unigrams, lambda word: F.hash(word)), bigram_hashes)


def _whole_token_pattern(keyword: str) -> str:
    """Build a regex matching ``keyword`` as a whole token. The literal comes first for speed."""
    if not re.fullmatch(r"\S+", keyword, re.ASCII):
        raise ValueError(f"The keyword must be a single token, got {keyword!r}")
    literal = re.escape(keyword.lower())
    return rf"{literal}(?<!\S{literal})(?!\S)"


def keyword_matches(text: Column, keyword: str = KEYWORD) -> Column:
    """Return an array of the tokens in ``text`` that equal ``keyword``."""
    return F.regexp_extract_all(
        unicode_lower(text), F.lit(_whole_token_pattern(keyword)), 0
    )


def keyword_hits(text: Column, keyword: str = KEYWORD) -> Column:
    """Count the tokens in ``text`` that equal ``keyword``, returning 0 for null text."""
    return F.coalesce(F.array_size(keyword_matches(text, keyword)), F.lit(0))


def has_keyword(text: Column, keyword: str = KEYWORD) -> Column:
    """Check whether any token in ``text`` equals ``keyword``, returning false for null text."""
    return F.coalesce(
        unicode_lower(text).rlike(_whole_token_pattern(keyword)), F.lit(False)
    )
