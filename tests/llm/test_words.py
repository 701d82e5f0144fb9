import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tremorgrid.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    WordBatch,
)

TEXTS = st.lists(
    st.text("aAb7_-é É\0\t\n\x1c\xa0語", max_size=60) | st.text(), max_size=6
)


@pytest.mark.parametrize(
    "folding, word",
    [
        (WHITESPACE_SPLIT_TABLE, rb"[^ \t-\r]+"),
        (PUNCTUATION_SPLIT_TABLE, rb"[0-9a-z\x80-\xff]+"),
    ],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS, width=st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(folding, word, texts, width):
    encoded = [text.encode() for text in texts]
    tokenized = [re.findall(word, text.lower()) for text in encoded]
    batch = WordBatch(encoded, folding)

    assert batch.counts.tolist() == [len(tokens) for tokens in tokenized]
    phrases = [
        b" ".join(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens))
    ]
    assert phrases == [
        batch.phrase(i, min(width, remaining)) for i, remaining in enumerate(batch.left)
    ]
    hashes = batch.shingles(width).tolist()
    assert (
        len(set(zip(phrases, hashes, strict=True)))
        == len(set(phrases))
        == len(set(hashes))
    )
