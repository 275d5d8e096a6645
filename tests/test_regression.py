"""Tests for linear regression against NumPy and other regressors against a mean baseline."""

import numpy as np
import pandas as pd
import pytest
from scorecellar.plans.wine import regression
from scorecellar.plans.wine.preparation import (
    wine_bootstrap_resamples,
    wine_fitted_scaler,
    wine_learned_deskew,
)
from tests.brute_force import (
    TEN,
    TWELVE,
    predict_least_squares,
    prepare_wine_features,
    rmse,
)
from tests.support import table


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def train(data_dir) -> pd.DataFrame:
    return prepare_wine_features(table(data_dir, "wines")).dropna(
        subset=[*TEN, "quality"]
    )


@pytest.fixture
def probes(data_dir) -> pd.DataFrame:
    return prepare_wine_features(table(data_dir, "probe_wines")).sort_values(
        "sample_id"
    )


def test_saved_linear_model_scores_raw_wines(spark, data_dir, train, probes, store):
    actual = regression.wine_linear_predict(spark, data_dir, store.root).toPandas()
    expected = predict_least_squares(train, probes)
    predictions = actual.sort_values("sample_id").prediction
    assert np.allclose(predictions, expected, rtol=1e-9, equal_nan=True)
    errors = expected - probes.quality
    n_unscored = probes.quality.count() - errors.count()
    assert store.read("errors").first() == pytest.approx(
        (rmse(errors), errors.count(), n_unscored)
    )


def test_bootstrap_fits_are_evaluated_on_out_of_bag_rows(spark, data_dir, train):
    weighted = train.merge(wine_bootstrap_resamples(spark, data_dir).toPandas())
    actual = regression.wine_linear_bootstrap(spark, data_dir).collect()
    assert sorted(row.replicate for row in actual) == list(range(1, 26))
    for row in actual:
        wines = weighted[weighted.replicate == row.replicate]
        out_of_bag = wines[wines.weight == 0]
        resample = wines.loc[wines.index.repeat(wines.weight)]
        errors = predict_least_squares(resample, out_of_bag) - out_of_bag.quality
        assert (row.n_train, row.n_left_out) == (len(train), len(out_of_bag))
        assert (row.rmse, row.mae) == pytest.approx((rmse(errors), errors.abs().mean()))


def test_outlier_removal_drops_only_training_rows(spark, data_dir, train, probes):
    features = train[TEN].drop(columns="white")
    features = features.loc[:, features.nunique() > 1]
    is_inlier = (abs(features - features.mean()) <= 3 * features.std()).all(axis=1)
    variants = regression.wine_outlier_removal_effect(spark, data_dir).collect()
    actual = {row.variant: row[1:] for row in variants}
    assert not is_inlier.all()
    for variant, train_rows in (("all", train), ("trimmed", train[is_inlier])):
        errors = predict_least_squares(train_rows, probes) - probes.quality
        assert actual[variant] == pytest.approx(
            (len(train_rows), errors.count(), rmse(errors))
        )


def test_boosted_trees_outperform_mean_baseline(spark, sample_dir, store):
    wines = prepare_wine_features(table(sample_dir, "wines")).dropna(
        subset=[*TWELVE, "quality"]
    )
    predictions = regression.wine_boosted_predict(
        spark, sample_dir, store.root
    ).toPandas()
    scored = prepare_wine_features(table(sample_dir, "probe_wines")).merge(predictions)
    assert (scored.prediction.isna() == scored[TWELVE].isna().any(axis=1)).all()
    scored = scored.dropna(subset="prediction")
    expected = {
        "boosted": rmse(scored.prediction - scored.quality),
        "mean": rmse(wines.quality.mean() - scored.quality),
    }
    actual = dict(store.read("errors").select("model", "rmse").collect())
    assert actual == pytest.approx(expected)
    assert expected["boosted"] < 0.72 * expected["mean"]
