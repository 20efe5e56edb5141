"""Test batch tokenization and word hashing."""

import regex
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.words import tokenize_alphanumeric, tokenize_whitespace
from tests.llm.corpora import lower_ascii, split_ascii_whitespace

TEXTS = st.lists(st.text("aAbÉé1_’ \t\n\x0b\x00\xa0", max_size=120), max_size=5)


def assert_same_words(actual, expected):
    assert actual.counts.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            (word for words in expected for word in words),
            actual.hashes().tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS)
def test_whitespace_token_hashes_match_iff_tokens_match(texts):
    actual = tokenize_whitespace([text.encode() for text in texts], lower=True)
    assert_same_words(
        actual, [split_ascii_whitespace(lower_ascii(text)) for text in texts]
    )


@given(TEXTS)
def test_alphanumeric_tokenizer_ignores_case_and_punctuation(texts):
    actual = tokenize_alphanumeric([text.encode() for text in texts])
    assert_same_words(
        actual, [regex.findall(r"[\pL\pN]+", text.lower()) for text in texts]
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = [
        "a" * pos + "b" + "a" * (length - pos)
        for length in range(70)
        for pos in range(length + 1)
    ]
    assert_same_words(tokenize_whitespace([" ".join(words * 2).encode()]), [words * 2])
