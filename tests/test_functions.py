"""Tests for column expressions and tail probabilities."""

import math
from fractions import Fraction
from statistics import NormalDist

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorecellar.functions import distributions
from scorecellar.functions.numbers import (
    finite_mean,
    literal_array,
    log_keeping_zero,
    parse_decimal,
    parse_integer,
    parse_truncated,
)
from scorecellar.functions.significance import correlation_p_value
from scorecellar.functions.text import main_genre, release_year, unquote
from scorecellar.runtime import create_local_frame


def assert_column_function_results(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    input_df = create_local_frame(spark, zip(cases), f"x {input_type}").repartition(1)
    assert dict(input_df.select("x", function(F.col("x"))).collect()) == cases


def test_parse_decimal_accepts_only_finite_ascii_numbers(spark):
    valid_cases = {"3": 3.0, "-.5": -0.5, "+4.": 4.0, "1E-2": 0.01, "1e-999": 0.0}
    invalid_inputs = [
        "",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "3,5",
        "7d",
        "0x10",
        "٣",
        " 3",
        "3\n",
    ]
    assert_column_function_results(
        spark, parse_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_truncated_drops_fraction_without_precision_loss(spark):
    cases = {
        "3.7": 3,
        "-3.7": -3,
        "-.9": 0,
        "0.05e3": 50,
        "100.5": 100,
        "12345e-2": 123,
        "0e99999999999": 0,
        "5e-99999999999": 0,
        "5e99999999999": None,
        "0.99999999999999999999999": 0,
        "000000000000000000000007": 7,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "x": None,
    }
    assert_column_function_results(spark, parse_truncated, cases)


def test_parse_integer_rejects_malformed_and_out_of_range_values(spark):
    cases = {"+6": 6, "06": 6, "5.0": None, "2147483648": None, " 6": None}
    assert_column_function_results(
        spark, lambda text: parse_integer(text, "int"), cases
    )


def test_log_keeps_zero_and_returns_null_for_invalid_input(spark):
    cases = {0.0: 0.0, 1.0: 0.0, math.e: 1.0, -1.0: None, math.inf: None, None: None}
    assert_column_function_results(spark, log_keeping_zero, cases, "double")


def test_release_year_matches_only_at_end_of_title(spark):
    cases = {
        "A (1990) B (2001)": 2001,
        "A (2001) ": None,
        "A (2001)\n": None,
        "(２００９)": None,
    }
    assert_column_function_results(
        spark, release_year, cases | {"2001)": None, "(0007)": 7, None: None}
    )


def test_main_genre_returns_first_genre_verbatim(spark):
    assert_column_function_results(
        spark, main_genre, {"A|B": "A", " a": " a", "|B": None, "": None, None: None}
    )


def test_unquote_removes_one_pair_of_quotes(spark):
    assert_column_function_results(
        spark,
        unquote,
        {' "a"\t': "a", '""a""': '"a"', '"': '"', '" a"': " a", '"a': '"a'},
    )


def test_literal_array_preserves_precision(spark):
    doubles = [0.1 + 0.2, -1e-300, None, math.inf]
    longs = [2**63 - 1, -(2**63)]
    arrays = map(literal_array, (doubles, longs, []), ("double", "bigint", "int"))
    assert tuple(spark.range(1).select(*arrays).first()) == (doubles, longs, [])


@given(st.integers(1, 120), st.integers(0, 120), st.integers(0, 50))
def test_binomial_tail_matches_exact_sum(trials, successes, rate_numerator):
    successes, rate = min(successes, trials), Fraction(rate_numerator, 50)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(successes, trials + 1)
    )
    actual = distributions.binomial_upper_tail(successes, trials, float(rate))
    assert actual == pytest.approx(float(sum(terms)), rel=1e-10, abs=0)


def test_tail_probabilities_match_statistical_tables():
    assert distributions.chi_square_upper_tail(3.841459, 1) == pytest.approx(
        0.05, rel=1e-6
    )
    assert distributions.chi_square_upper_tail(23.209251, 10) == pytest.approx(
        0.01, rel=1e-6
    )
    assert distributions.chi_square_upper_tail(32.670573, 21) == pytest.approx(
        0.05, rel=1e-6
    )
    t = 2.228139
    r = t / math.hypot(t, 10**0.5)
    assert distributions.correlation_two_sided_p_value(r, 12) == pytest.approx(0.05)
    assert distributions.beta_quantile(0.025, 6, 5) == pytest.approx(
        0.2623781, rel=1e-6
    )
    assert distributions.beta_quantile(0.975, 7, 4) == pytest.approx(
        0.8784477, rel=1e-6
    )


def test_tail_probabilities_are_accurate_for_a_trillion_rows():
    n, z = 1e12, NormalDist().inv_cdf(0.975)
    lower_bound = distributions.beta_quantile(0.025, 0.6 * n, 0.4 * n + 1)
    assert 0.6 - lower_bound == pytest.approx(z * math.sqrt(0.24 / n), rel=1e-4)
    assert distributions.binomial_upper_tail(n / 2, n, 0.5) == pytest.approx(
        0.5, abs=1e-5
    )
    assert distributions.correlation_two_sided_p_value(
        z / n**0.5, n
    ) == pytest.approx(0.05, rel=1e-6)


@pytest.mark.parametrize("n", [3, 4, 12, 500, 20_000])
def test_correlation_p_value_matches_incomplete_beta_function(n):
    for r in (0.001, -0.04, 0.3, 0.9, 0.999999):
        expected = distributions.beta_cdf((1 - r) * (1 + r), (n - 2) / 2, 0.5)
        assert distributions.correlation_two_sided_p_value(r, n) == pytest.approx(
            expected, 1e-9, 1e-250
        )


def test_correlation_p_value_is_continuous_around_a_million_rows():
    below, above = (
        distributions.correlation_two_sided_p_value(0.005, 1_000_002 + d)
        for d in (0, 1e-6)
    )
    assert below == pytest.approx(above, rel=1e-8)


def test_correlation_p_value_edge_cases():
    cases = [(1.0, 5), (0.9, 1000), (0.0, 5), (0.5, 2), (None, 9)]
    assert [correlation_p_value(r, n) for r, n in cases] == [0.0, 0.0, 1.0, None, None]


@pytest.mark.parametrize(
    ("values", "mean"), [((1e308, 1.5e308), 1.25e308), ((1e-310,), 1e-310)]
)
def test_finite_mean_avoids_overflow_and_underflow(spark, values, mean):
    df = create_local_frame(spark, zip(values), "x double")
    assert df.agg(finite_mean(F.col("x"))).first()[0] == pytest.approx(
        mean, rel=1e-12, abs=0
    )
