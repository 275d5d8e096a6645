"""Tests for nearest-neighbour search and k-NN classifiers against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from scorecellar.operators.splits import assign_stratified_folds
from scorecellar.plans.wine.neighbors import (
    wine_approx_neighbors,
    wine_knn_cross_validation,
)
from scorecellar.plans.wine.study import ALL_PREDICTORS, SEED
from scorecellar.sources.tables import read_table
from tests.brute_force import predict_knn, prepare_wine_features
from tests.support import table


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_knn_cross_validation_matches_per_fold_brute_force(
    spark, request, folder, store
):
    data_dir = request.getfixturevalue(folder)
    train_df = ALL_PREDICTORS.complete_rows(
        read_table(spark, data_dir, "wines"), "quality"
    )
    wines = assign_stratified_folds(
        train_df, "quality", "sample_id", 10, SEED
    ).toPandas()
    summary = (
        wine_knn_cross_validation(spark, data_dir, store.root).toPandas().set_index("k")
    )
    scores = store.read("fold_scores").toPandas().set_index(["k", "resample"]).accuracy

    for k in (5, 13, 25):
        for fold, test in wines.groupby("fold"):
            is_correct = predict_knn(wines[wines.fold != fold], test, k) == test.quality
            assert scores[k, fold] == pytest.approx(is_correct.mean())
    assert np.allclose(summary.accuracy, scores.groupby("k").mean())
    assert (summary.n_train == len(wines)).all()
    best_ks = summary.index[
        np.isclose(summary.accuracy, summary.accuracy.max(), rtol=1e-12)
    ]
    assert list(summary.index[summary.chosen]) == [best_ks.max()]
