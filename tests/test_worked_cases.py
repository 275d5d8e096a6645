"""Tests for queries on small tables with hand-computed expected results."""

import math

import pytest

from scorecellar.plans.ratings.effects import (
    effects_holdout_rmse,
    effects_lambda_tuning,
)
from scorecellar.plans.wine.exploration import wine_box_stats
from scorecellar.plans.wine.grades import grade_class_metrics
from tests.awkward_tables import write_tables
from tests.support import assert_rows_equal


def make_wine_row(sample_id: int, quality: int, acidity: float = 1.0) -> tuple:
    return sample_id, acidity, *[1.0] * 10, quality, "red"


@pytest.fixture
def two_movies(tmp_path) -> str:
    """Write a two-movie dataset and return its directory.

    The training ratings have a mean of 3 and share one user, genre and year, so only the movie
    effects are non-zero: ±2 / (1 + λ).
    """
    return write_tables(
        tmp_path,
        movies=[(1, "Up (2000)", "Drama"), (2, "Down (2000)", "Drama")],
        ratings=[(1, 7, 1, 5.0, 0), (2, 7, 2, 1.0, 0)],
        probe_ratings=[(1, 7, 1, 4.0, 0), (2, 7, 2, 2.0, 0)],
        rating_feed=[(1, 7, 1, 5.0, 0, 0)] * 2
        + [(2, 7, 2, 2.0, 0, 0), (3, 8, 1, 3.0, 0, 0)],
    )


def test_movie_effect_rmse_is_zero_at_penalty_one(spark, two_movies):
    actual_df = effects_lambda_tuning(spark, two_movies).select(
        "stage", "grid_index", "rmse", "chosen"
    )
    expected = [
        ("movie_id", i, abs(1 - 2 / (1 + 10 ** (i / 10 - 2))), i == 20)
        for i in range(41)
    ]
    expected += [
        (key, i, 1.0, i == 0) for key in ("user_id", "genre", "year") for i in range(41)
    ]
    assert_rows_equal(actual_df, expected)


def test_holdout_deduplicates_messages_and_drops_cold_start_user(spark, two_movies):
    # The model predicts 4 and 2, so the errors are 1 and 0.
    expected = (1.0, 0.01, 0.01, 0.01, 2, 1, math.sqrt(1 / 2))
    assert_rows_equal(effects_holdout_rmse(spark, two_movies), [expected])


def test_box_stats_with_one_outlier(spark, tmp_path):
    # Mean 6, variance 62.5 and quartiles 2, 3 and 4, so the Tukey fences are -1 and 7.
    wines = [
        make_wine_row(n, 5, value) for n, value in enumerate([1.0, 2.0, 3.0, 4.0, 20.0])
    ]
    box_stats_df = wine_box_stats(spark, write_tables(tmp_path, wines=wines)).where(
        "stage = 'raw'"
    )
    z_scores = [(value - 6) / math.sqrt(62.5) for value in (2, 3, 4, 1, 4)]
    assert_rows_equal(box_stats_df, [("raw", "fixed_acidity", 5, *z_scores, 0, 1)])


def test_class_metrics_for_four_graded_wines(spark, tmp_path):
    wines = [
        make_wine_row(1, 5),
        make_wine_row(2, 5),
        make_wine_row(3, 6),
        make_wine_row(4, 7),
    ]
    grades = [(n, n, "panel", grade) for n, grade in enumerate([5, 6, 6, 6], 1)]
    data_dir = write_tables(
        tmp_path, wines=wines, wine_grades=[*grades, (5, 1, "panel", 66)]
    )
    assert_rows_equal(
        grade_class_metrics(spark, data_dir),
        [
            (
                "panel",
                5,
                1,
                0,
                1,
                2,
                1 / 2,
                1.0,
                1.0,
                2 / 3,
                2 / 3,
                1 / 2,
                1 / 4,
                1 / 4,
                3 / 4,
            ),
            (
                "panel",
                6,
                1,
                2,
                0,
                1,
                1.0,
                1 / 3,
                1 / 3,
                1.0,
                1 / 2,
                1 / 4,
                1 / 4,
                3 / 4,
                2 / 3,
            ),
            (
                "panel",
                7,
                0,
                0,
                1,
                3,
                0.0,
                1.0,
                None,
                3 / 4,
                None,
                1 / 4,
                0.0,
                0.0,
                1 / 2,
            ),
        ],
    )
