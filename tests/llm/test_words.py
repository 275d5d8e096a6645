"""Tests for word tokenization and the ragged array helpers."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecellar.llm.arrays import concat_ranges, batch_slices
from scorecellar.llm.words import (
    WordHashes,
    TokenizedTexts,
    iter_words_for_distinct_counts,
)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("abÉé1 ,\n“数据😀", max_size=12), min_size=1, max_size=5
    )
)
def test_tokenization_matches_regex(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [
        regex.findall(r"\p{Han}|[abé1]+", (text or "").lower()) for text in texts
    ]
    flattened = [word for tokens in expected for word in tokens]
    assert [words.spell(i) for i in range(len(flattened))] == flattened
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(flattened, words.hashes)))
        == len(set(flattened))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["ab ", "É1,", "数", "  ", "😀"]), max_size=30).map(
        "".join
    )
)
def test_words_within_window_size_are_not_split(text):
    unwindowed = TokenizedTexts(pa.array([text]))
    windowed = WordHashes(pa.array([text]), window=4)
    assert (
        windowed.hashes.tolist() == unwindowed.hashes.tolist()
        and windowed.counts == unwindowed.counts
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["ab ", "AB,", "É1,", "数", "  ", "😀"]), min_size=5).map(
        "".join
    )
)
def test_deduplicates_words_in_long_text(text):
    actual = [
        word_hash
        for words in iter_words_for_distinct_counts(pa.array([text]), window=4)
        for word_hash in words.hashes
    ]
    assert actual == list(dict.fromkeys(TokenizedTexts(pa.array([text])).hashes))


def test_invalid_utf8_separates_words():
    # The input is intentionally invalid UTF-8.
    assert TokenizedTexts(pa.array([b"ab\xffcd"])).counts.tolist() == [2]


def test_batch_slices_and_concat_ranges():
    actual = [
        (batch.start, batch.stop)
        for batch in batch_slices(np.array([2, 2, 9, 1, 3, 1]), 4)
    ]
    assert actual == [(0, 2), (2, 3), (3, 5), (5, 6)]
    assert concat_ranges(np.array([5, 9, 0]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        0,
        1,
        2,
    ]
