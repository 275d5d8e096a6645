"""Tests for fuzzy lexicon matching and the toxicity model. The insults are synthetic."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecellar.llm import toxic_terms
from scorecellar.llm.fuzzy_trie import Term, TermTrie
from scorecellar.llm.toxicity import DEFAULT_CUE_FACTORS, fit_toxicity
from scorecellar.llm.words import TokenizedTexts
from scorecellar.runtime import create_local_frame
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TERM_STRATEGY = st.builds(
    Term, st.text("abé", min_size=3, max_size=7), st.booleans(), st.integers(0, 2)
)


def edit_distance(term: Term, word: str) -> int:
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term.text, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if term.stem else row[-1]


@settings(deadline=None)
@given(
    st.lists(TERM_STRATEGY),
    st.lists(st.text("abéc", min_size=1, max_size=8) | st.just("ab" * 20), max_size=12),
)
def test_trie_matches_reference_edit_distance(terms, spellings):
    words = TokenizedTexts(pa.array([" ".join(spellings)]))
    matches = TermTrie(terms).matches(
        words.letters(np.arange(len(spellings))), words.lengths
    )
    assert sorted(matches.T.tolist()) == [
        [word_idx, term_idx, edit_distance(term, word)]
        for word_idx, word in enumerate(spellings)
        for term_idx, term in enumerate(terms)
        if edit_distance(term, word) <= term.edits
    ]


@pytest.fixture(scope="module")
def model(spark):
    def build_text(doc_id):
        if doc_id % 5:
            return f"{generate_text(doc_id, 40)} {'dolls' if doc_id % 2 else ''}"
        insults = ["nincompoop", "dolts", f"zorg{generate_text(doc_id, 1)}"]
        return f"{generate_text(doc_id, 20)} {insults[doc_id % 3]} {generate_text(-doc_id, 20)}"

    rows = [(n, build_text(n)) for n in range(600)]
    rows += [
        (n, f"nincompoop dolts zorged picnic basket {n}") for n in range(600, 650, 5)
    ]
    labels = create_local_frame(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    return fit_toxicity(create_documents_df(spark, rows), labels)


def test_lexicon_includes_insults_but_not_cooccurring_words(model):
    learned_terms = {(term.text, term.stem) for term in model.strengths}
    assert learned_terms == {("nincompoop", False), ("dolts", False), ("zorg", True)}


def test_flags_misspelled_abuse_but_not_quotations(spark, model):
    expected = {
        "You NINCOMPOOP!": True,
        "what a n1ncomp00p or ninkompop": True,
        "such d0lts": True,
        "they are all zorgish": True,
        "such d*lts, what a n!nc*mp**p": True,
        "hello!nincompoop": True,
        "I said you are a nincompoop": True,
        "z**x and d***z and dol*** ts": False,
        'x = "a" nincompoop y = "b"': True,
        "it's nincompoop time, isn't it": True,
        "the dolls are on the shelf": False,
        "a picnic basket": False,
        'The letter read "he\'s a nincompoop, sir" in full.': False,
        "Il a lu « quel nincompoop » hier.": False,
        "the word nincompoop is old": False,
    }
    rows = model.score(create_documents_df(spark, enumerate(expected))).collect()
    assert {row.text: row.score >= 0.5 for row in rows} == expected
    (hit,) = rows[2].hits
    assert (rows[2].text[hit.start : hit.end], hit.term, hit.edits) == (
        "d0lts",
        "dolts",
        1,
    )


def test_masked_and_reported_second_person_abuse_scores_like_plain_abuse(model):
    texts = [
        "you dolts",
        "I said you dolts",
        "you d**ts",
        'He said "you dolts" and left',
    ]
    plain, prefixed, masked, quoted = model.rate(pa.array(texts))[0]
    assert prefixed == plain and masked > 0.9 * plain > 0.8 and quoted < 0.1


def test_windowed_scoring_matches_full_text(model):
    phrases = ["you dolts", 'said "a nincompoop"', "d*lts", "the word zorgish"]
    texts = pa.array(
        [" ".join(f"{generate_text(n, n % 40)} {phrases[n % 4]}" for n in range(100))]
    )
    score, _, (hits,) = model.rate(texts)
    assert len(hits) == 100 and model.rate(texts, window=333)[::2] == [score, [hits]]


def test_windowed_term_extraction_matches_full_text():
    chinese_text = "".join(random.Random(0).choices("的一是笨蛋", k=400))
    text = f"{generate_text(1, 300)} {chinese_text} {'- ' * 100}{generate_text(2, 300)}"
    batch = pa.record_batch({"doc": [7], "label": [1], "text": [text]})

    def extract_terms(window: int) -> tuple[Counter, set]:
        counts = Counter()
        for terms, _, toxic_counts, _ in toxic_terms._map_span_batches(
            toxic_terms._count_terms_by_label, batch, window
        ):
            counts.update(dict(zip(terms.tolist(), toxic_counts.tolist())))
        find_occurrences = partial(
            toxic_terms._find_term_occurrences, wanted=np.array(list(counts))
        )
        occurrences = toxic_terms._map_span_batches(find_occurrences, batch, window)
        return counts, {
            word for _, spellings, _ in occurrences for word in spellings.to_pylist()
        }

    counts, spellings = extract_terms(70)
    assert (counts, spellings) == extract_terms(len(text)) and len(spellings) > 1000


def test_learns_context_cue_factors_from_labels(spark):
    # In this training set, quoted insults are always toxic and reported speech never is.
    phrase_labels = {"": 0, "dolts": 1, '"dolts"': 1, "you dolts": 1, "said dolts": 0}
    phrases = ([""] * 20 + ["dolts", '"dolts"', "you dolts"] * 3 + ["said dolts"]) * 10
    docs = create_documents_df(
        spark,
        [(n, f"{generate_text(n, 20)} {phrase}") for n, phrase in enumerate(phrases)],
    )
    model = fit_toxicity(
        docs,
        create_local_frame(
            spark, enumerate(map(phrase_labels.get, phrases)), LABELS_SCHEMA
        ),
    )
    assert model.cue_factors[0] > 3 * DEFAULT_CUE_FACTORS[0]
    assert model.rate(pa.array(list(phrase_labels)))[0].round().tolist() == list(
        phrase_labels.values()
    )


def test_learns_short_long_and_unsegmented_terms(spark):
    def generate_chinese(seed: int) -> str:
        return "".join(
            random.Random(seed).choices("的一是在不了有和人这中大为上个国蛋鸡", k=30)
        )

    insults = ["笨蛋", " qx ", f" {'blorp' * 7} "]
    rows = [
        (
            n,
            f"{generate_chinese(n)}{'' if n % 4 else insults[n % 3]}{generate_chinese(~n)}",
        )
        for n in range(400)
    ]
    rows += [(n, f"{generate_chinese(n)}笨重 blorpblorp") for n in range(401, 600, 4)]
    labels = create_local_frame(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    model = fit_toxicity(create_documents_df(spark, rows), labels)
    assert {term.text for term in model.strengths} == {"笨蛋", "qx", ("blorp" * 7)[:24]}

    expected = {
        "你这个大笨蛋啊": 1,
        "鸡蛋很笨重": 0,
        "书里有“笨蛋”二字": 0,
        "qx!": 1,
        "blorp" * 7: 1,
    }
    scores, _, hits = model.rate(pa.array(list(expected)))
    assert scores.round().tolist() == list(expected.values())
    assert [(hit["start"], hit["end"]) for hit in hits[0]] == [(4, 6)]


def test_edge_case_rows(spark, odd_docs):
    labels = create_local_frame(
        spark, [(1, 0), (1, 1), (3, 1), (4, 0), (8, None), (None, 1)], LABELS_SCHEMA
    )
    scored_df = fit_toxicity(odd_docs, labels, seed_terms=["nincompoop"]).score(
        odd_docs
    )
    scores = [row.score for row in scored_df.select("score").collect()]
    assert len(scores) == odd_docs.count() and all(0 <= score <= 1 for score in scores)
    assert_columns_preserved(scored_df)


def test_falls_back_to_seed_terms_without_labels(spark, no_docs):
    model = fit_toxicity(
        no_docs, create_local_frame(spark, [], LABELS_SCHEMA), seed_terms=["Nincom*"]
    )
    assert model.score(no_docs).isEmpty()
    rows = model.score(
        create_documents_df(spark, enumerate(["ninkompoops", "hello", None]))
    ).collect()
    assert [row.score >= 0.5 for row in rows] == [True, False, False]
