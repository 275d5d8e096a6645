"""P-values and exact confidence intervals, for use on aggregated rows."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scorecellar.functions import distributions
from scorecellar.runtime import ship_package

NEGLIGIBLE_P_VALUE = 1e-12


def _apply_scalar_udf(
    func: Callable[..., float], *cols: Column, zero_below: float = 0.0
) -> Column:
    """Apply a scalar function as an Arrow UDF; return null if any argument is null or NaN."""
    ship_package(SparkSession.active())

    def evaluate_row(values: list[float | None]) -> float | None:
        if None in values:
            return None
        result = func(*values)
        return 0.0 if result < zero_below else result

    @F.arrow_udf("double")
    def evaluate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(evaluate_row, batch.to_pylist()), pa.float64())

    double_cols = [F.nanvl(col.cast("double"), F.lit(None)) for col in cols]
    return evaluate_batch(F.array(*double_cols))


def correlation_p_value(r: float | None, n: int) -> float | None:
    """Return the two-sided p-value of a correlation, or None for fewer than three rows."""
    if r is None or n < 3:
        return None
    p = distributions.correlation_two_sided_p_value(r, n)
    return 0.0 if p < NEGLIGIBLE_P_VALUE else p


def binomial_p_value(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at least ``successes`` in ``trials`` at the given rate."""
    return _apply_scalar_udf(
        distributions.binomial_upper_tail,
        successes,
        trials,
        rate,
        zero_below=NEGLIGIBLE_P_VALUE,
    )


def chi_square_p_value(statistic: Column, df: Column) -> Column:
    """Return the chi-square upper tail probability; null unless degrees of freedom are positive."""
    return _apply_scalar_udf(
        distributions.chi_square_upper_tail,
        statistic,
        F.when(df > 0, df),
        zero_below=NEGLIGIBLE_P_VALUE,
    )


def clopper_pearson_interval(
    successes: Column, trials: Column, confidence: float = 0.95
) -> tuple[Column, Column]:
    """Return the (lower, upper) bounds of a proportion's two-sided Clopper-Pearson interval."""
    half_alpha = (1 - confidence) / 2
    failures = trials - successes
    return (
        _apply_scalar_udf(
            distributions.beta_quantile, F.lit(half_alpha), successes, failures + 1
        ),
        _apply_scalar_udf(
            distributions.beta_quantile, F.lit(1 - half_alpha), successes + 1, failures
        ),
    )
