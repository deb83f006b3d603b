from __future__ import annotations

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from intentcast.llm.words import LETTERS, NON_SPACE, Words
from tests.llm.corpora import letter_words, lower, spaced_words

TEXTS = st.lists(st.text("aaaaAB1é😀\0 \n\v.-", max_size=40), max_size=6)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_tokenization_matches_regex_reference(texts):
    for alphabet, tokenize in ((NON_SPACE, spaced_words), (LETTERS, letter_words)):
        words = Words([text.encode() for text in texts], alphabet)
        tokens = [word.decode() for word in words.strings().to_pylist()]
        assert [tokens[start:end] for start, end in pairwise(words.offsets)] == [
            tokenize(lower(t)) for t in texts
        ]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = Words([text.encode() for text in texts * 2], NON_SPACE)
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = [b"a" * i + b"b" + b"a" * (99 - i) for i in range(100)]
    assert len(set(Words(variants, NON_SPACE).hashes())) == 100
