"""Tests for spelling variant grouping and FM-index search. The typos are synthetic."""

import os
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecellar.llm import spelling
from scorecellar.llm.fm_index import LEFT, RIGHT, WordIndex
from scorecellar.llm.spelling import count_words, group_variants, word_occurrences
from scorecellar.runtime import create_local_frame
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df
from tests.support import assert_rows_equal

VOCABULARY_SCHEMA = "word string, n long"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("abé😀", min_size=1, max_size=5), min_size=1, max_size=40, unique=True
    ),
    st.sampled_from([LEFT, RIGHT]),
    st.randoms(),
)
def test_search_returns_each_one_edit_match_in_window_once(words, direction, rng):
    index = WordIndex(
        np.array(list(map(ord, "".join(words)))), np.array(list(map(len, words)))
    )
    boundaries = (range(len(word) + 1 + (direction == RIGHT)) for word in words)
    start, stop = np.array(
        [sorted(rng.sample(positions, 2)) for positions in boundaries]
    ).T
    matches = index.one_edit_away(np.arange(len(words)), start, stop, direction)
    assert sorted(
        pair for query_ids, match_ids in matches for pair in zip(query_ids, match_ids)
    ) == [
        (i, j)
        for (i, query), (j, candidate) in product(enumerate(words), repeat=2)
        if brute_force.is_one_edit_apart(query, candidate)
        and start[i] <= len(os.path.commonprefix([query, candidate])) < stop[i]
    ]


def test_variants_resolve_transitively_to_most_frequent_spelling(spark):
    counts = {
        "colour": 40,
        "color": 90,
        "colours": 20,
        "kolours": 3,
        "dolor": 46,
        "alone": 3,
    }
    counts |= {"bread": 3, "break": 6, "broad": 6}
    actual = group_variants(
        create_local_frame(spark, counts.items(), VOCABULARY_SCHEMA)
    )
    assert_rows_equal(
        actual,
        [
            ("color", None, "color", 90, 2, None),
            ("dolor", None, "dolor", 46, 1, None),
            ("colour", "color", "color", 40, 2, 90),
            ("colours", "colour", "color", 20, 2, 40),
            ("kolours", "colours", "color", 3, 1, 20),
            ("alone", None, "alone", 3, 0, None),
            ("bread", "break", "break", 3, 2, 6),
            ("break", None, "break", 6, 1, None),
            ("broad", None, "broad", 6, 1, None),
        ],
    )


def test_splits_skewed_blocks_without_losing_matches(spark, as_if_large):
    rng = random.Random(0)
    suffixes = [
        "".join(letters)
        for size in (3, 4, 5)
        for letters in product("aéz", repeat=size)
    ]
    words = (
        [f"inter{suffix}" for suffix in suffixes]
        + suffixes
        + ["a", "z", "az", "\uffff", "😀"]
    )
    counts = {word: 2 ** rng.randrange(12) for word in words}
    vocabulary = create_local_frame(spark, counts.items(), VOCABULARY_SCHEMA)
    actual = group_variants(vocabulary, shard_letters=2000, crowded_words=40)
    assert_rows_equal(actual, brute_force.find_spelling_variants(counts))
    blocks = (
        spelling._build_blocking_keys(vocabulary, 40)
        .toPandas()
        .groupby("anchor")["word"]
    )
    assert blocks.nunique().max() <= 60


def test_tokenizes_latin_letters_and_lowercases_only_ascii(spark):
    rows = [
        (1, "École, ÉCOLE; école x2y"),
        (1, "École"),
        (None, "naïve—NAIVE"),
        (2, None),
        (3, ""),
    ]
    word_counts = count_words(
        word_occurrences(create_documents_df(spark, rows)), min_length=5, min_count=1
    )
    assert_rows_equal(
        word_counts, [("École", 3), ("école", 1), ("naïve", 1), ("naive", 1)]
    )


def test_edge_case_rows_and_empty_table(spark, odd_docs, no_docs):
    vocabulary = count_words(word_occurrences(odd_docs), min_count=1)
    actual = group_variants(vocabulary).toPandas()
    assert len(actual) == vocabulary.count() and "x" * 100_000 in set(actual["word"])
    assert set(actual["root"]) == set(actual["word"][actual["form"].isna()])

    long_word = "ab" * 500
    rows = [
        (long_word, 1),
        (long_word, 1),
        (long_word[1:], 1),
        (None, 5),
        ("", 5),
        ("a", None),
        ("b", 0),
    ]
    assert_rows_equal(
        group_variants(create_local_frame(spark, rows, VOCABULARY_SCHEMA)),
        [
            (long_word, None, long_word, 2, 1, None),
            (long_word[1:], long_word, long_word, 1, 1, 2),
        ],
    )
    assert group_variants(count_words(word_occurrences(no_docs))).isEmpty()
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(vocabulary, min_ratio=1)
