"""Tests for queries with p-values or approximations against exact SQL and numerical integration."""

import math
from functools import partial

import numpy as np
import pytest
from scorecellar.plans.wine import exploration, exploration_sql, grades, grades_sql
from scorecellar.runtime import pin
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, run_sql_to_pandas


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def integrate(integrand, low: float, high: float) -> float:
    points = np.linspace(low, high, 200_001)
    return float(np.trapezoid(integrand(points), points))


def chi_density(df: int, x: np.ndarray) -> np.ndarray:
    """Return the unnormalised density of the square root of a chi-square variable."""
    return x ** (df - 1) * np.exp(-x * x / 2)


def assert_correlation_p_value(rows) -> None:
    """Assert that each row's p-value matches the result of numerical integration.

    Under the null hypothesis of zero correlation, ``arcsin(r)`` has a density proportional to
    ``cos ** (n - 3)``.
    """
    for row in rows:
        if row.r is None:
            assert row.p_value is None
            continue
        tail_area, total_area = (
            integrate(
                lambda angle, n=row.n: np.cos(angle) ** (n - 3), start, math.pi / 2
            )
            for start in (math.asin(abs(row.r)), 0)
        )
        assert row.p_value == pytest.approx(tail_area / total_area, rel=1e-4, abs=1e-12)


def binomial_upper_tail(successes: int, trials: int, rate: float) -> float:
    if rate in (0, 1):
        return float(rate == 1 or successes == 0)
    log_choose = math.lgamma(trials + 1) - np.array(
        [
            math.lgamma(k + 1) + math.lgamma(trials - k + 1)
            for k in range(successes, trials + 1)
        ]
    )
    k = np.arange(successes, trials + 1)
    return float(
        np.exp(log_choose + k * math.log(rate) + (trials - k) * math.log1p(-rate)).sum()
    )


def test_wine_correlations_by_color(spark, data_dir):
    actual_df = pin(exploration.wine_correlation_by_color(spark, data_dir))
    assert_matches_sql(
        actual_df.drop("p_value"), exploration_sql.CORRELATIONS_BY_COLOR, data_dir
    )
    assert_correlation_p_value(actual_df.collect())


def test_approximate_densities_match_exact_sql_within_tolerance(spark, data_dir):
    key_cols = ["feature", "color", "grid_index"]
    actual = exploration.wine_density_by_color(spark, data_dir).toPandas()
    actual = actual.set_index(key_cols).sort_index()
    exact = (
        run_sql_to_pandas(exploration_sql.EXACT_DENSITIES, data_dir)
        .set_index(key_cols)
        .sort_index()
    )
    assert actual.index.equals(exact.index)
    assert np.allclose(
        actual[["x", "bandwidth"]], exact[["x", "bandwidth"]], rtol=1e-9, atol=1e-12
    )
    peak_densities = exact.density.groupby(level=[0, 1]).transform("max")
    assert (abs(actual.density - exact.density) <= 1e-4 * peak_densities).all()


def test_grader_significance_matches_reference(spark, data_dir):
    actual_df = pin(grades.grade_significance_tests(spark, data_dir))
    statistics_df = actual_df.drop("ci_low", "ci_high", "accuracy_p", "symmetry_p")
    assert_matches_sql(statistics_df, grades_sql.GRADE_TEST_STATISTICS, data_dir)

    overall_metrics = run_sql_to_pandas(grades_sql.GRADE_OVERALL_METRICS, data_dir)
    no_information_rates = dict(
        zip(overall_metrics.grader, overall_metrics.no_information_rate)
    )
    for row in actual_df.collect():
        n_correct, n = row.n_correct, row.n_scored
        assert binomial_upper_tail(n_correct, n, row.ci_low) == pytest.approx(0.025)
        if n_correct < n:
            assert binomial_upper_tail(n_correct + 1, n, row.ci_high) == pytest.approx(
                0.975
            )
        else:
            assert (row.ci_high, row.symmetry_p) == (1.0, None)
        expected = binomial_upper_tail(n_correct, n, no_information_rates[row.grader])
        assert row.accuracy_p == pytest.approx(expected, abs=1e-12)
        if row.symmetry_df:
            tail_area, total_area = (
                integrate(partial(chi_density, row.symmetry_df), start, 99)
                for start in (math.sqrt(row.symmetry_stat), 0)
            )
            assert row.symmetry_p == pytest.approx(
                tail_area / total_area, rel=1e-4, abs=1e-12
            )


def test_overall_metrics_support_high_cardinality_labels(spark, tmp_path):
    wines = [(i, *[None] * 11, i, "red") for i in range(20_000)]
    grade_rows = [(i, i, "panel", i + i % 2) for i in range(20_000)]
    data_dir = write_tables(tmp_path / "data", wines=wines, wine_grades=grade_rows)
    row = grades.grade_overall_metrics(spark, data_dir).first()
    assert (row.n_scored, row.n_dropped, row.accuracy) == (19_999, 1, 10_000 / 19_999)
