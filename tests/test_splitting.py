"""The recursive separator split: hand-made cases and properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docweave.functions.text import WHITE_SPACE_CHARS
from docweave.operators.splitting import split_recursive

CASES = [
    ("aaa bbb ccc ddd", 8, 4, ["aaa bbb", "bbb ccc", "ccc ddd"]),
    ("aaa bbb ccc ddd", 8, 0, ["aaa bbb", "ccc ddd"]),
    ("abcdefghij", 4, 1, ["abcd", "defg", "ghij"]),
    ("aa bb\n\ncc dd", 8, 0, ["aa bb", "cc dd"]),
    ("ab\n\ncccc dddd eeee", 10, 0, ["ab", "cccc dddd", "eeee"]),
    ("  \n ", 8, 0, []),
    ("\n", 8, 0, []),
    ("", 8, 0, []),
]


@pytest.mark.parametrize("text,size,overlap,expected", CASES)
def test_golden(text, size, overlap, expected):
    assert split_recursive(text, size, overlap) == expected


def test_rejects_bad_overlap():
    with pytest.raises(ValueError):
        split_recursive("abc", 4, 4)


def test_token_lengths_use_the_length_function():
    # Each word counts as 2 units: "a b c d" packs two words per chunk of size 5.
    def double(pieces):
        return [2 * len(p.split()) for p in pieces]

    assert split_recursive("a b c d", 5, 0, double) == ["a b", "c d"]


alphabet = st.sampled_from(list("ab c\n\t") + ["é", " "])


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=alphabet, max_size=120), st.integers(2, 30), st.data())
def test_properties(text, size, data):
    overlap = data.draw(st.integers(0, size - 1))
    chunks = split_recursive(text, size, overlap)
    pos = 0
    for c in chunks:
        assert c and c == c.strip(WHITE_SPACE_CHARS)
        assert len(c) <= size
        found = text.find(c, max(0, pos - size))
        assert found >= 0, "chunks are substrings"
        pos = found
    # No non-space character is lost.
    kept = "".join(chunks)
    for ch in set(text) - set(WHITE_SPACE_CHARS):
        assert ch in kept
