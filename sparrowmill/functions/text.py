"""Text trimming, tokenization and cleaning. Letters, digits and whitespace follow their Unicode definitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    split,
    transform,
    trim,
)

WHITESPACE_CHARS = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
# The same characters, for use inside a regex character class.
WHITESPACE_CHAR_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Phrases and line prefixes that mark quoted text in a forum message.
QUOTE_PHRASES = ("writes in", "writes:", "wrote:", "says:", "said:")
QUOTE_PREFIXES = ("In article", "Quoted from", "|", ">")


def escaped(symbols: str) -> str:
    """Escape characters so that they match literally anywhere in a regex."""
    return "".join(rf"\x{{{ord(char):x}}}" for char in symbols)


def strip(text: Column) -> Column:
    return trim(text, lit(WHITESPACE_CHARS))


def rstrip_whitespace(text: Column) -> Column:
    return rtrim(text, lit(WHITESPACE_CHARS))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def terms(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores, excluding stop words."""
    return F.filter(
        matches(lower(text), r"[\p{L}\p{N}_]{2,}+"),
        lambda term: ~term.isin(*stop_words),
    )


def alphabetic_words(text: Column) -> Column:
    """Extract alphanumeric tokens, drop those that contain a digit, and lowercase the rest."""
    tokens = matches(text, r"(\p{L}++)(?!\p{N})|[\p{L}\p{N}]++", 1)
    return transform(array_remove(tokens, ""), lambda word: lower(word))


def tokenize(text: Column, separators: str) -> Column:
    """Lowercase the text and split it on any of the separator characters, dropping empty tokens."""
    return matches(lower(text), f"[^{escaped(separators)}]++")


def split_characters(text: Column) -> Column:
    """Split the text into code points. An empty string gives an empty array."""
    return array_remove(split(text, ""), "")


def message_body(text: Column) -> Column:
    """Strip the header, signature and quoted lines from a forum message. Never returns null."""
    return _strip_quoted_lines(
        _strip_footer(regexp_extract(coalesce(text, lit("")), r"(?s)\n\n(.*)", 1))
    )


def _strip_footer(text: Column) -> Column:
    """Truncate the text at the last line that is blank or all hyphens, unless it is the first line."""
    whitespace = f"[{WHITESPACE_CHAR_CLASS}&&[^\\n]]*+"
    body = regexp_extract(
        strip(text), rf"(?s)\A(.*)\n{whitespace}-*+{whitespace}(?:\n|\z)", 1
    )
    return coalesce(nullif(body, lit("")), text)


def _strip_quoted_lines(text: Column) -> Column:
    quote_pattern = "|".join(
        [
            *map(escaped, QUOTE_PHRASES),
            *[rf"\A{escaped(prefix)}" for prefix in QUOTE_PREFIXES],
        ]
    )
    return array_join(
        F.filter(split(text, "\n"), lambda line: ~line.rlike(quote_pattern)), "\n"
    )
