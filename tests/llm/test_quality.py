"""Tests for the factorization machine and the quality classifier."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scorecellar.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from scorecellar.llm.quality import describe_texts, fit_quality
from scorecellar.llm.training import sample_labelled_docs
from scorecellar.runtime import create_local_frame
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 6))
    values = rng.normal(size=(3, 4))
    features = np.array([rng.permutation(6)[:4] for _ in values])
    rows = SparseRows(np.full(3, 4), features.ravel(), values.ravel())
    labels = np.array([1, 0, 1])

    def compute_logits(p):
        terms = [p[:, indices] * x for indices, x in zip(features, values)]
        interactions = [sum(a @ b for a, b in combinations(t[1:].T, 2)) for t in terms]
        return np.add([t[0].sum() for t in terms], interactions)

    def compute_loss(p):
        return np.logaddexp(0, (1 - 2 * labels) * compute_logits(p)).mean()

    model = FactorizationMachine(parameters)
    assert model.logits(rows) == pytest.approx(compute_logits(parameters))
    perturbations = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (compute_loss(parameters + delta) - compute_loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert model.gradient(rows, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_learns_word_and_metadata_interactions(spark):
    rows = [
        (n, ["apple", "lemon"][n % 2], "en", ["web", None][n // 2 % 2])
        for n in range(5200)
    ]
    labels = create_local_frame(
        spark, [(n, (n + n // 2) % 2) for n in range(5200)], LABELS_SCHEMA
    )
    model = fit_quality(create_documents_df(spark, rows), labels, metadata=["source"])
    scored = model.score(create_documents_df(spark, rows[:4])).collect()
    assert [row.score for row in scored] == pytest.approx([0, 1, 1, 0], abs=0.1)


@pytest.mark.parametrize("window", [16, 61, 500])
def test_windowed_features_match_full_text_features(window):
    text = f"{generate_text(1, 300)}\n{'So so ' * 40}{'. ' * 50}SO 数据数数据 12,5%\n\n{generate_text(2, 90, 'de')}"
    expected = [column[0].as_py() for column in describe_texts(pa.array([text, None]))]
    assert [
        column[0].as_py() for column in describe_texts(pa.array([text]), window)
    ] == expected


def test_training_sample_is_bounded(spark):
    docs = create_documents_df(spark, [(n, "text") for n in range(50)])
    labels = create_local_frame(spark, [(n, n % 2) for n in range(500)], LABELS_SCHEMA)
    assert sample_labelled_docs(docs, labels, "quality", 20).count() == 20


def test_edge_case_rows(spark, odd_docs):
    labels = create_local_frame(
        spark, [(1, 1), (1, 0), (3, 0), (7, 1), (8, None), (None, 1)], LABELS_SCHEMA
    )
    model = fit_quality(
        odd_docs, labels, metadata=["n_chars"], training=TrainingConfig(steps=5)
    )
    scored = model.score(odd_docs)
    scores = scored.select("doc_id", "score").collect()
    assert len(scores) == odd_docs.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[3] == dict(scores)[4] < dict(scores)[7]
    assert_columns_preserved(scored)


def test_model_fit_on_empty_table_returns_neutral_score(spark, no_docs):
    model = fit_quality(no_docs, create_local_frame(spark, [], LABELS_SCHEMA))
    assert model.score(no_docs).isEmpty()
    assert model.score(create_documents_df(spark, [(1, None)])).first().score == 0.5
