"""Vectorized text normalization, tokenization and word hashing with NumPy."""

import re
import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sirengrid.llm.batches import counts_to_offsets, concat_ranges

SPACE = ord(" ")

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_ASCII_FOLDING = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)

# Kana and Chinese characters, which are written without spaces.
_MIN_CJK_CODE_POINT = 0x3040
_CJK_PATTERN = re.compile(
    "[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


class Words(NamedTuple):
    """Word hashes for a batch of texts. Text n maps to `hashes[offsets[n]:offsets[n + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


@cache
def _build_case_folding_table(keep_digits: bool) -> np.ndarray:
    """Build the code point lookup table that `fold` uses to normalize text."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    word_chars = np.flatnonzero(
        (np.char.isalnum if keep_digits else np.char.isalpha)(characters)
    )
    table = np.full(len(characters), SPACE, np.uint32)
    table[word_chars] = [
        ord(chr(code_point).lower()[0]) for code_point in word_chars.tolist()
    ]
    return table


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of Unicode code points to a string."""
    return code_points.tobytes().decode("utf-32-le")


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def fold(text: str, keep_digits: bool = True) -> np.ndarray:
    """Return lowercase code points, with spaces for all but letters and, optionally, digits."""
    return _build_case_folding_table(keep_digits).take(to_code_points(text))


def spaced_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    raw = texts.cast(pa.binary()).to_pylist()
    return _hash_words([(text or b"").translate(_ASCII_FOLDING) for text in raw])


def plain_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of Unicode letters and digits."""
    return _hash_words(
        [from_code_points(fold(text)).encode() for text in to_strings(texts)]
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize like `plain_words`, treating each kana or Chinese character as a separate word."""

    def pad_cjk_chars(code_points: np.ndarray) -> str:
        if code_points.max(initial=0) < _MIN_CJK_CODE_POINT:
            return from_code_points(code_points)
        return _CJK_PATTERN.sub(r" \g<0> ", from_code_points(code_points))

    return _hash_words(
        [pad_cjk_chars(fold(text)).encode() for text in to_strings(texts)]
    )


def _hash_words(texts: list[bytes]) -> Words:
    """Hash each space-delimited word in 8-byte blocks."""
    joined = b" ".join([b"", *texts, b" " * 8])
    in_word = np.frombuffer(joined, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    hashes = mix64(uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_extra = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        word_idx = np.repeat(long_idx, n_extra)
        block = uint64_view[starts[word_idx] + offsets]
        block &= _BYTE_MASKS.take(lengths[word_idx] - offsets, mode="clip")
        block = mix64(block + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_idx] += np.add.reduceat(block, counts_to_offsets(n_extra)[:-1])
    return Words(
        hashes,
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts])),
    )
