"""Vectorised tokenization and shingling of texts into 64-bit hashes. Null texts produce no words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparrowmill.llm.ragged import RaggedArray, concat_ranges

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
PREFIX_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def _build_translation_table(word_characters: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps non-word ASCII characters to spaces."""
    ascii_map = [
        character.lower() if character in word_characters else " "
        for character in map(chr, range(128))
    ]
    return "".join(ascii_map).encode() + bytes(range(128, 256))


NON_WHITESPACE_TABLE = _build_translation_table(
    "".join(set(map(chr, range(128))) - set(string.whitespace))
)
ALPHANUMERIC_TABLE = _build_translation_table(string.ascii_letters + string.digits)
ALPHABETIC_TABLE = _build_translation_table(string.ascii_letters)


@dataclass(frozen=True)
class HashedWords(RaggedArray):
    """Each text's word hashes, with every word's first eight bytes and its length in bytes."""

    heads: np.ndarray
    lengths: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case texts and replace non-ASCII symbols, whitespace and punctuation with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def to_padded_bytes(texts: pa.Array, table: bytes) -> RaggedArray:
    """Encode each text as UTF-8 with a leading space and translate by ``table``. Eight spaces follow the last text."""
    encoded = pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 7]).translate(table)
    return RaggedArray.of_sizes(
        np.frombuffer(joined, np.uint8), [len(text) + 1 for text in encoded]
    )


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash the words, with A-Z lower-cased."""
    return _hash_words(to_padded_bytes(texts, NON_WHITESPACE_TABLE))


def tokenize_alphanumeric(texts: pa.Array) -> HashedWords:
    """Split texts into alphanumeric words and hash them, ignoring case and punctuation."""
    return _hash_words(to_padded_bytes(normalise_texts(texts), ALPHANUMERIC_TABLE))


def build_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's shingles of ``width`` words, in order. A shorter text yields one, unless it has no words."""
    padded_starts = words.bounds[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[concat_ranges(padded_starts, words.sizes)] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN + padded[offset : offset + len(hashes)]
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    return RaggedArray.of_sizes(
        mix64(hashes[concat_ranges(padded_starts, counts)]), counts
    )


def _hash_words(texts: RaggedArray) -> HashedWords:
    """Hash space-delimited words, eight bytes at a time."""
    in_word = texts.values != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(texts.values) - 7, "<u8", texts.values, strides=(1,))
    prefixes = uint64_view[starts] & PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths.astype(np.uint64) * GOLDEN

    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    chunks = (
        uint64_view[starts[word_ids] + offsets]
        & PREFIX_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
    )
    np.add.at(hashes, word_ids, mix64(chunks + offsets.astype(np.uint64) * GOLDEN))
    return HashedWords(
        mix64(hashes), np.searchsorted(starts, texts.bounds), prefixes, lengths
    )
