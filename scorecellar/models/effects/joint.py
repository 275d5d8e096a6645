"""Jointly fit the effects of two keys as a single ridge regression.

Given the first key's effects, the second key's have a closed form. Substituting it leaves a
positive definite system in the first key's effects, which is solved by conjugate gradients with a
diagonal preconditioner. An iteration costs as much as refitting each key once, but unlike with
alternating least squares, the iteration count barely grows with the number of rows per level.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.functions.numbers import is_finite
from scorecellar.models.effects.links import EdgeBlocks
from scorecellar.models.effects.model import EffectsModel, Stage, fit_effects
from scorecellar.operators.lookup import Lookup, null_safe_join
from scorecellar.runtime import pin, pin_with_metrics

# Floating-point error allowed per row in a level's residual.
_ROUNDING_TOLERANCE = 1e-12

# Takes the first key's levels and a value column, fits the second key to those values, and returns
# the fitted effects summed per level of the first key as ``pushed``.
_RoundTripFn = Callable[[DataFrame, Column], DataFrame]


@dataclass(frozen=True)
class _IncidenceMatrix:
    """Training rows as edges of a bipartite graph of two keys' levels, used to propagate values."""

    links: DataFrame
    sides: dict[str, Lookup]
    n: int

    @classmethod
    def of(cls, df: DataFrame, model: EffectsModel) -> Self:
        lookups = {
            stage.key: stage.levels.counted_by("n", model.n) for stage in model.stages
        }
        return cls(df.select(*lookups), lookups, model.n)

    def push(self, levels_df: DataFrame, source_key: str, value: Column) -> DataFrame:
        """Return the row count ``n`` and the ``pushed`` sum of ``value`` per target key level."""
        (target_key,) = self.sides.keys() - {source_key}
        value_lookup = replace(
            self.sides[source_key],
            table=levels_df.select(source_key, value.alias("value")),
        )
        grouped = value_lookup.join(self.links).groupBy(target_key)
        return grouped.agg(F.count("*").alias("n"), F.sum("value").alias("pushed"))

    @contextmanager
    def round_trips(
        self, first_key: str, second_key: str, penalty: float
    ) -> Iterator[_RoundTripFn]:
        """Yield a function that propagates values to the second key and back.

        Uses broadcast joins if both lookups are small, and otherwise shuffles the edges only once.
        """

        def round_trip_with_joins(levels_df: DataFrame, value: Column) -> DataFrame:
            forward_df = self.push(levels_df, first_key, value)
            return self.push(
                forward_df, second_key, F.col("pushed") / (F.col("n") + penalty)
            ).drop("n")

        if all(lookup.is_small for lookup in self.sides.values()):
            yield round_trip_with_joins
        else:
            with EdgeBlocks.hold(self.links, first_key, second_key, self.n) as blocks:
                yield partial(blocks.round_trip, penalty=penalty)


def fit_joint_effects(
    df: DataFrame,
    label_col: str,
    keys: tuple[str, str],
    penalty: float,
    tolerance: float = 4e-4,
    max_iterations: int = 500,
) -> EffectsModel:
    """Fit effects to within ``tolerance`` of the ridge solution.

    Pass the lower-cardinality key first. The system is diagonally dominant by ``penalty``, so the
    error of each effect is at most the largest residual divided by the penalty. This bound is the
    convergence criterion. If it is not met within ``max_iterations``, the fit raises
    ``ArithmeticError`` rather than returning unconverged effects.
    """
    first_key, second_key = keys
    labeled_df = df.where(is_finite(label_col))
    initial_model = fit_effects(labeled_df, label_col, [second_key, first_key], penalty)
    incidence = _IncidenceMatrix.of(labeled_df, initial_model)
    diagonal = F.col("n") + penalty

    state_df = initial_model.stage(first_key).levels.table.select(
        first_key,
        "n",
        F.lit(0.0).alias("effect"),
        F.col("residual_sum").alias("residual"),
        F.col("effect").alias("direction"),
    )
    with incidence.round_trips(first_key, second_key, penalty) as round_trip:
        state_df = _solve_conjugate_gradient(
            state_df, first_key, round_trip, penalty, tolerance, max_iterations
        )

    explained_df = incidence.push(state_df, first_key, F.col("effect")).drop("n")
    second_effects_df = null_safe_join(
        explained_df, initial_model.stage(second_key).levels.table, [second_key]
    ).withColumn("effect", (F.col("residual_sum") - F.col("pushed")) / diagonal)

    def build_stage(key: str, levels_df: DataFrame) -> Stage:
        residual_sum = (F.col("effect") * diagonal).alias("residual_sum")
        effects_df = pin(levels_df.select(key, "n", residual_sum, "effect"))
        return Stage(
            replace(initial_model.stage(key).levels, table=effects_df), penalty
        )

    return replace(
        initial_model,
        stages=(
            build_stage(first_key, state_df),
            build_stage(second_key, second_effects_df),
        ),
    )


def _solve_conjugate_gradient(
    state_df: DataFrame,
    first_key: str,
    round_trip: _RoundTripFn,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Run conjugate gradient iterations until every level's ``residual`` is within tolerance."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    diagonal = F.col("n") + penalty
    for _ in range(max_iterations):
        if state_df.where(
            F.abs(residual) > penalty * tolerance + _ROUNDING_TOLERANCE * F.col("n")
        ).isEmpty():
            break
        propagated_df = round_trip(state_df, direction)
        state_df, metrics = pin_with_metrics(
            null_safe_join(propagated_df, state_df, [first_key]).withColumn(
                "image", diagonal * direction - F.col("pushed")
            ),
            curvature=F.sum(direction * matvec),
            norm=F.sum(residual * residual / diagonal),
            cross=F.sum(residual * matvec / diagonal),
            image_norm=F.sum(matvec * matvec / diagonal),
        )
        alpha = metrics["norm"] / metrics["curvature"]
        beta = (
            1
            + alpha
            * (alpha * metrics["image_norm"] - 2 * metrics["cross"])
            / metrics["norm"]
        )
        state_df = state_df.select(
            first_key,
            "n",
            (F.col("effect") + alpha * direction).alias("effect"),
            (residual - alpha * matvec).alias("residual"),
            ((residual - alpha * matvec) / diagonal + beta * direction).alias(
                "direction"
            ),
        )
    else:
        raise ArithmeticError(f"the joint fit did not settle in {max_iterations} steps")
    return state_df
