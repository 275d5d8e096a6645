"""Tests for language identification and Viterbi decoding of language spans."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from scorecellar.llm import language_id
from scorecellar.llm.arrays import offsets
from scorecellar.llm.language_id import SWITCH_PENALTY, fit_language_model
from scorecellar.llm.viterbi import decode_spans, forward_pass
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    langs = ["en", *SYLLABLES] * 30
    return fit_language_model(
        create_documents_df(
            spark,
            [(n, generate_text(n, 80, lang), lang) for n, lang in enumerate(langs)],
        )
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 7, 40)
    scores = rng.normal(size=(3, lengths.sum()))
    start, end, label = decode_spans(scores, lengths, 0.8)
    decoded = np.repeat(label, end - start)
    for offset, length in zip(offsets(lengths), lengths):
        paths = np.array(list(product(range(3), repeat=length)), int)
        switches = (np.diff(paths) != 0).sum(axis=1)
        path_scores = (
            scores[paths, offset + np.arange(length)].sum(axis=1) - 0.8 * switches
        )
        assert (
            decoded[offset : offset + length].tolist()
            == paths[path_scores.argmax()].tolist()
        )


def test_chunked_forward_pass_matches_sequential_pass():
    # With scores this small, earlier state affects the result across many chunks.
    scores = np.random.default_rng(0).normal(0, 0.05, (3, 3000))
    state = np.zeros(3)
    expected = []
    for column in scores.T:
        state = np.maximum(state, -2) + column
        expected.append(state := state - state.max())
    assert np.array_equal(forward_pass(scores, np.array([3000]), 2).T, expected)


def test_windowed_prediction_matches_full_text_prediction(model):
    parts = [
        generate_text(n, 1 + n % 23, ["en", "de", "en", "ru", "de"][n % 5])
        for n in range(60)
    ]
    texts = pa.array([" ".join([*parts[:30], "12 " * 200, *parts[30:]])])
    lang, score, spans = model.label(texts, SWITCH_PENALTY, window=10**6)
    for window in (40, 300, 2000):
        windowed = model.label(texts, SWITCH_PENALTY, window)
        assert (windowed[0], windowed[2]) == (lang, spans) and windowed[
            1
        ] == pytest.approx(score)


def test_prediction_on_long_text_has_bounded_memory_overhead(model):
    texts = pa.array([(generate_text(1, 10_000) + " ") * 100])
    model.label(pa.array(["warm the tables up"]), SWITCH_PENALTY, 50_000)
    tracemalloc.start()
    lang, _, _ = model.label(texts, SWITCH_PENALTY, window=50_000)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert lang.to_pylist() == ["en"] and peak < 4 * texts.nbytes


def test_windowed_feature_counting_gives_same_counts_with_less_memory():
    text = (
        f"{generate_text(1, 5_000)} {'- ' * 20_000}数据 {generate_text(2, 5_000, 'ru')} "
        * 12
    )
    batch = pa.record_batch({"language": [2], "text": [text]})

    def profile_feature_counting(window: int) -> tuple[list, int]:
        language_id._count_language_features(
            pa.record_batch({"language": [0], "text": ["warm the tables up"]})
        )
        tracemalloc.start()
        counts = language_id._count_language_features(batch, window)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return [array.tolist() for array in counts], peak

    (full_counts, full_peak), (windowed_counts, windowed_peak) = (
        profile_feature_counting(len(text)),
        profile_feature_counting(15_000),
    )
    assert windowed_counts == full_counts and windowed_peak < full_peak / 4


def test_unknown_language_in_known_script_scores_low(spark, model):
    finnish = "Hyvää huomenta, tänään on kaunis päivä ja aurinko paistaa kirkkaasti järven yllä"
    mixed = f"{generate_text(1, 60, 'de')}. {finnish}"
    finnish_row, mixed_row = model.identify(
        create_documents_df(spark, [(1, finnish), (2, mixed)])
    ).collect()
    assert finnish_row.lang_pred in model.languages and finnish_row.score < 0.1
    assert [span.lang for span in mixed_row.spans] == [
        "de",
        "und",
    ] and 0.6 < mixed_row.score < 0.9


def test_per_language_features_are_independent_of_language_count(spark):
    rows = [(n, generate_text(n, 30), f"lang{n:03}") for n in range(100)]
    small_model, large_model = (
        fit_language_model(create_documents_df(spark, train_rows))
        for train_rows in (rows[:4], rows)
    )
    assert len(large_model.languages) == 100
    assert all(map(np.array_equal, small_model.seen, large_model.seen))


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        ("de", generate_text(900, 60, "de")),
        ("en", generate_text(901, 20)),
        ("ru", "пора"),
    ]
    text = "😀 " + ", 12 ".join(part for _, part in parts)
    loanword_text = f"{generate_text(902, 10)} verachtung {generate_text(903, 10)}"
    mixed_row, loanword_row = model.identify(
        create_documents_df(spark, [(1, text), (2, loanword_text)])
    ).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed_row.spans
    ] == parts
    assert mixed_row.lang_pred == "de" and 0.6 < mixed_row.score < 0.9
    assert [span.lang for span in loanword_row.spans] == ["en"]


def test_keeps_only_confidently_identified_documents(spark, model):
    texts = [
        generate_text(1, 30, "ru"),
        f"{generate_text(2, 30)} {generate_text(3, 28, 'de')}",
        "δεδομένα",
        "404",
        None,
    ]
    docs = create_documents_df(spark, enumerate(texts))
    assert [row.doc_id for row in model.keep_identified(docs).collect()] == [0]
    unknown = [(row.lang_pred, row.score) for row in model.identify(docs).collect()[2:]]
    assert unknown == [("en", 0), ("und", 0), ("und", 0)]


def test_edge_case_rows(odd_docs):
    identified = fit_language_model(odd_docs).identify(odd_docs)
    rows = identified.drop("text").collect()
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {3, 4, 5, 6}
    assert {row.lang_pred for row in rows if row.doc_id in (1, 2, 7)} == {"en"}
    assert len(rows) == odd_docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert_columns_preserved(identified)


def test_model_fit_on_empty_table_predicts_undetermined(spark, no_docs):
    empty_model = fit_language_model(no_docs)
    assert empty_model.identify(no_docs).isEmpty()
    assert (
        empty_model.identify(create_documents_df(spark, [(1, "words")]))
        .first()
        .lang_pred
        == "und"
    )
