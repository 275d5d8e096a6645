"""Brute-force reference implementations of the studies' computations, in pandas and NumPy."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd

from scorecellar.plans.wine.study import (
    ALL_PREDICTORS,
    LINEAR_PREDICTORS,
    LONG_TAILED_FEATURES,
)
from scorecellar.sources.tables import MEASUREMENTS

TWELVE = ALL_PREDICTORS.names
TEN = LINEAR_PREDICTORS.names


def rmse(errors: pd.Series | np.ndarray) -> float:
    return math.sqrt(np.nanmean(np.square(errors)))


def filter_finite_ratings(ratings: pd.DataFrame) -> pd.DataFrame:
    return ratings[np.isfinite(ratings.rating)]


def is_warm(ratings: pd.DataFrame, train: pd.DataFrame) -> pd.Series:
    return ratings.user_id.isin(train.user_id) & ratings.movie_id.isin(train.movie_id)


def assign_strata(labels: pd.Series) -> np.ndarray:
    cut_points = {
        cut for cut in labels.quantile([0.25, 0.5, 0.75]) if cut > labels.min()
    }
    return np.array([1 + sum(cut < label for cut in cut_points) for label in labels])


def assert_stratified(
    labels: pd.Series,
    actual_strata: pd.Series,
    is_sampled: pd.Series,
    fraction: Fraction,
) -> None:
    assert (actual_strata == assign_strata(labels)).all()
    for _, flags in is_sampled.groupby(actual_strata):
        assert flags.sum() == math.ceil(len(flags) * fraction)


def prepare_wine_features(wines: pd.DataFrame) -> pd.DataFrame:
    """Return the wines with all of the study's predictors. Undefined values are NaN."""
    features = wines[list(MEASUREMENTS)].astype(float)
    features = features.where(np.isfinite(features))
    long_tailed = features[list(LONG_TAILED_FEATURES)]
    features[list(LONG_TAILED_FEATURES)] = np.log(
        long_tailed.where(long_tailed > 0)
    ).mask(long_tailed == 0, 0)
    is_white = wines.color.map({"red": 0.0, "white": 1.0})
    return wines.assign(
        **features, white=is_white, alcohol_density=features.alcohol * features.density
    )


def predict_least_squares(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    def build_design_matrix(wines: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(wines)), wines[TEN]])

    return (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train.quality.to_numpy(float))[0]
    )


def pairwise_distances(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Return Euclidean distances, with one row per test wine and one column per training wine."""
    train_points = train[TWELVE].to_numpy()
    return np.array(
        [
            np.linalg.norm(train_points - point, axis=1)
            for point in test[TWELVE].to_numpy()
        ]
    )


def predict_knn(train: pd.DataFrame, test: pd.DataFrame, k: int) -> np.ndarray:
    predictions = []
    for distances in pairwise_distances(train, test):
        neighbour_labels = train.quality.to_numpy()[
            distances <= np.sort(distances)[:k][-1] * (1 + 1e-9)
        ]
        labels, votes = np.unique(neighbour_labels, return_counts=True)
        predictions.append(labels[votes.argmax()])
    return np.array(predictions)
