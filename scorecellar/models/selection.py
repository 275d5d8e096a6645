"""Hyperparameter selection from resampling scores."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from scorecellar.runtime import create_local_frame

# Scores this close are tied, as they differ only by floating-point summation order.
SCORE_TIE_TOLERANCE = 1e-13


def argmin_score(scores: Sequence[float | None]) -> int:
    """Return the index of the lowest score, taking the first on ties, or 0 if all are None."""
    valid_scores = {
        index: score for index, score in enumerate(scores) if score is not None
    }
    min_score = min(valid_scores.values(), default=0.0)
    return next(
        (
            index
            for index, score in valid_scores.items()
            if score <= min_score + SCORE_TIE_TOLERANCE
        ),
        0,
    )


@dataclass(frozen=True)
class GridSearch:
    """Accuracies over a hyperparameter grid ordered from the most flexible model to the simplest.

    ``scores[i][r]`` is the accuracy of ``grid[i]`` on resample ``r + 1``, or None if that resample
    had no rows to score.
    """

    grid: Sequence[float]
    scores: list[list[float | None]]

    @classmethod
    def of(cls, grid: Sequence[float], n_resamples: int, scores_df: DataFrame) -> Self:
        """Collect a DataFrame with one ``accuracy`` per ``grid_index`` and ``resample``."""
        matrix = [[None] * n_resamples for _ in grid]
        for row in scores_df.collect():
            matrix[row.grid_index][row.resample - 1] = row.accuracy
        return cls(grid, matrix)

    @property
    def accuracies(self) -> list[float | None]:
        """The mean accuracy of each grid value, ignoring unscored resamples."""
        valid_scores = (
            [score for score in row if score is not None] for row in self.scores
        )
        return [fmean(row) if row else None for row in valid_scores]

    @property
    def best_index(self) -> int:
        """The index of the most accurate grid value; ties go to the simplest model."""
        losses = [
            None if accuracy is None else -accuracy for accuracy in self.accuracies
        ]
        return len(losses) - 1 - argmin_score(losses[::-1])

    @property
    def best(self) -> float:
        return self.grid[self.best_index]

    def summary(self, spark: SparkSession, param_name: str) -> DataFrame:
        """Return one row per grid value, with the value in the ``param_name`` column."""
        rows = zip(self.grid, self.scores, self.accuracies)
        return create_local_frame(
            spark,
            [(index, *row, index == self.best_index) for index, row in enumerate(rows)],
            f"grid_index int, {self._field(param_name)}, resample_accuracy array<double>,"
            " accuracy double, chosen boolean",
        )

    def details(self, spark: SparkSession, param_name: str) -> DataFrame:
        """Return one row per grid value and resample."""
        rows = [
            (value, resample, accuracy)
            for value, scores in zip(self.grid, self.scores)
            for resample, accuracy in enumerate(scores, start=1)
        ]
        return create_local_frame(
            spark, rows, f"{self._field(param_name)}, resample int, accuracy double"
        )

    def _field(self, param_name: str) -> str:
        is_integer_grid = all(isinstance(value, int) for value in self.grid)
        return f"{param_name} {'int' if is_integer_grid else 'double'}"
