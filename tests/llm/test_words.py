"""Test batch word tokenization against Python's built-in split."""

from itertools import pairwise, product

from hypothesis import given, settings
from hypothesis import strategies as st

from rollkeeper.llm.words import WHITESPACE_TOKEN_TABLE, Words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAé\0 \n\x0b\x1c", max_size=40).map(str.encode)))
def test_tokenization_preserves_text_boundaries_and_hashes_consistently(texts):
    words = Words.split(texts, WHITESPACE_TOKEN_TABLE)
    tokens = [
        words.joined[start : next_start - 1]
        for start, next_start in pairwise(words.starts)
    ]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == [
        text.lower().split() for text in texts
    ]
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes())))
    )


def test_similar_words_have_no_hash_collisions():
    similar = [
        bytes(letters)
        for length in (1, 7, 8, 9, 16, 17)
        for letters in product(b"a\xe1", repeat=length)
    ]
    assert len(set(Words.split(similar, WHITESPACE_TOKEN_TABLE).hashes())) == len(
        similar
    )
