"""Vectorized word tokenization matches a pure Python reference implementation."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sirengrid.llm.shingles import build_shingle_sets
from sirengrid.llm.words import plain_words, spaced_words, to_strings

TEXTS = st.lists(
    st.none() | st.text("aAbé \t\n\0.\xa0", max_size=40), min_size=1, max_size=6
)


def split_at_spaces(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    regex_words = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    cases = {spaced_words: list(map(split_at_spaces, texts)), plain_words: regex_words}
    for tokenize, expected in cases.items():
        actual = tokenize(pa.array(texts, pa.string()))
        words = sum(expected, [])
        assert actual.counts.tolist() == list(map(len, expected))
        word_hash_pairs = set(zip(words, actual.hashes.tolist(), strict=True))
        assert (
            len(word_hash_pairs) == len(set(words)) == len(set(actual.hashes.tolist()))
        )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_and_union_sizes_match_reference(texts, shingle_size):
    expected = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(split_at_spaces, texts)
    ]
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, expected))
    assert len(set(hashes.tolist())) == len(set().union(*expected))


def test_invalid_utf8_decodes_to_replacement_characters():
    # Synthetic input with a deliberately invalid UTF-8 byte.
    invalid_utf8 = pa.array([b"a\xffb", None]).view(pa.string())
    assert to_strings(invalid_utf8) == ["a�b", ""]
