"""Serializable feature recipes that derive a model's predictors from raw columns."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_, mul
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.functions.numbers import finite_or_null, log_keeping_zero
from scorecellar.runtime import create_local_frame
from scorecellar.sources.store import Store

_TRANSFORMS = {
    "plain": lambda column: finite_or_null(F.col(column)),
    "log": lambda column: log_keeping_zero(F.col(column)),
    "product": lambda *columns: finite_or_null(reduce(mul, map(F.col, columns))),
    "indicator": lambda column, negative_level, positive_level: F.when(
        F.col(column) == positive_level, 1
    ).when(F.col(column) == negative_level, 0),
}


class Term(NamedTuple):
    """A single predictor. Undefined or non-finite values become null.

    ``plain`` and ``log`` take a column, ``product`` takes several, and ``indicator`` takes a
    column, the level encoded as 0 and the level encoded as 1.
    """

    name: str
    transform: str
    arguments: tuple[str, ...]

    def column(self) -> Column:
        return _TRANSFORMS[self.transform](*self.arguments)


@dataclass(frozen=True)
class Recipe:
    """An ordered list of predictors."""

    terms: tuple[Term, ...]

    @classmethod
    def of(cls, columns: Sequence[str], logged: Collection[str] = ()) -> Self:
        """Create one term per column, with the same name, log-transforming those in ``logged``."""
        return cls(
            tuple(Term(c, "log" if c in logged else "plain", (c,)) for c in columns)
        )

    @cached_property
    def names(self) -> list[str]:
        return [term.name for term in self.terms]

    def plus(self, *terms: Term) -> Self:
        return type(self)(self.terms + terms)

    def only(self, *names: str) -> Self:
        return type(self)(tuple(self.terms[self.names.index(name)] for name in names))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the predictors to ``df``, replacing raw columns of the same name."""
        return df.withColumns({term.name: term.column() for term in self.terms})

    def is_defined(self) -> Column:
        """Return a predicate on raw rows that is true when every predictor is non-null."""
        return reduce(and_, (term.column().isNotNull() for term in self.terms))

    def complete_rows(self, df: DataFrame, *required_cols: str) -> DataFrame:
        """Apply the recipe and drop rows missing any predictor or any of ``required_cols``."""
        return self.apply(df).dropna(subset=[*self.names, *required_cols])

    def vector(self) -> Column:
        """Assemble the predictor columns added by :meth:`apply` into an array of doubles."""
        return F.array(*self.names).cast("array<double>")

    def save(self, store: Store, version: int | None = None) -> None:
        rows = [(position, *term) for position, term in enumerate(self.terms)]
        schema = "position int, name string, transform string, arguments array<string>"
        store.write("recipe", create_local_frame(store.spark, rows, schema), version)

    @classmethod
    def load(cls, store: Store, version: int | None = None) -> Self:
        rows = sorted(store.read("recipe", version).collect())
        return cls(
            tuple(Term(row.name, row.transform, tuple(row.arguments)) for row in rows)
        )
