"""Fit, persist and apply the additive effects model.

Keys are fitted once each, in order. A level's effect is the sum of its rows' residuals after
subtracting the mean and the earlier effects, divided by its row count plus a penalty. Null is
treated as a regular level. Effects tables stay distributed; only the mean and the penalties are
scalars on the driver.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.functions.numbers import is_finite
from scorecellar.operators.lookup import (
    Lookup,
    join_lookups,
    null_safe_join,
    estimate_table_bytes,
)
from scorecellar.runtime import (
    run_concurrently,
    create_local_frame,
    pin,
    pin_with_metrics,
    union_all,
)
from scorecellar.sources.store import Store


def shrunken_mean(residual_sum: Column, n: Column, penalty: float) -> Column:
    """Return the mean residual, shrunk as if there were ``penalty`` extra rows with residual 0."""
    return F.try_divide(residual_sum, n + penalty)


@dataclass(frozen=True)
class Stage:
    """Fitted effects for one key. ``levels`` has the key, ``n``, ``residual_sum`` and ``effect``."""

    levels: Lookup
    penalty: float

    @property
    def key(self) -> str:
        return self.levels.key

    @property
    def effect(self) -> Column:
        """The effect column added by joining :meth:`lookup`; null for an unseen level."""
        return F.col(f"{self.key}_effect")

    def lookup(self) -> Lookup:
        """Return a lookup that adds ``<key>_effect`` and the level's training count ``<key>_n``."""
        return self.levels.select(
            F.col("effect").alias(f"{self.key}_effect"),
            F.col("n").alias(f"{self.key}_n"),
        )


@dataclass(frozen=True)
class EffectsModel:
    """The global mean of ``n`` training labels, and the stages fitted on the residuals."""

    mean: float | None
    n: int
    stages: tuple[Stage, ...] = ()

    def stage(self, key: str) -> Stage:
        return {stage.key: stage for stage in self.stages}[key]

    def prediction(self, n_effects: int | None = None) -> Column:
        """Return the mean plus the first ``n_effects`` joined effects (default all), unclipped."""
        mean = F.lit(self.mean).cast("double")
        return sum((stage.effect for stage in self.stages[:n_effects]), mean)

    def scorer(self, attributes: Lookup | None = None) -> Callable[..., DataFrame]:
        """Build a reusable :meth:`predict` function, e.g. for streaming micro-batches.

        Unless they can all be broadcast, the attributes, their effects and the effects of their
        join key are pre-joined into one lookup, so that input rows are shuffled once per key.
        """
        lookups, fallback_cols = [stage.lookup() for stage in self.stages], {}
        if attributes is not None:
            attribute_cols = attributes.table.columns
            related_lookups = [
                lookup for lookup in lookups if lookup.key in attribute_cols
            ]
            if not all(lookup.is_small for lookup in (attributes, *related_lookups)):
                lookups = [
                    lookup for lookup in lookups if lookup.key not in attribute_cols
                ]
                attributes, fallback_cols = _build_attribute_lookup(
                    attributes, related_lookups
                )
            lookups.insert(0, attributes)

        def score(df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
            joined_df = (
                join_lookups(df, *lookups, keys=keys)
                .withColumns(fallback_cols)
                .drop("_listed")
            )
            return joined_df.withColumn("prediction", self.prediction())

        return score

    def predict(
        self,
        df: DataFrame,
        attributes: Lookup | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join every stage's effects and add a ``prediction``, which is null if any level is unseen.

        ``keys`` is an optional DataFrame, cheaper to scan than ``df``, used to detect hot keys.
        """
        return self.scorer(attributes)(df, keys)

    def to_frame(self) -> DataFrame:
        """Return all effects as ``stage``, ``level``, ``n``, ``effect``; stage ``mu`` is the mean."""
        stage_dfs = [
            stage.levels.table.select(
                F.lit(stage.key).alias("stage"),
                F.col(stage.key).cast("string").alias("level"),
                "n",
                "effect",
            )
            for stage in self.stages
        ]
        schema = "stage string, level string, n bigint, effect double"
        mean_df = create_local_frame(
            stage_dfs[0].sparkSession, [("mu", None, self.n, self.mean)], schema
        )
        return union_all([mean_df, *stage_dfs])

    def save(self, store: Store) -> None:
        """Write the effects tables, then the ``stages`` table, which acts as the commit marker."""
        version = store.next_version("stages", *(stage.key for stage in self.stages))
        run_concurrently(
            store.spark,
            [
                partial(store.write, stage.key, stage.levels.table, version)
                for stage in self.stages
            ],
        )
        rows = [
            (
                position,
                stage.key,
                float(stage.penalty),
                stage.levels.size_bytes,
                self.mean,
                self.n,
            )
            for position, stage in enumerate(self.stages)
        ]
        schema = "position int, key string, penalty double, size_bytes bigint, mu double, n bigint"
        store.write("stages", create_local_frame(store.spark, rows, schema), version)

    @staticmethod
    def is_stored(store: Store) -> bool:
        return store.has("stages")

    @classmethod
    def load(cls, store: Store) -> Self:
        version = store.latest_version("stages")
        rows = sorted(store.read("stages", version).collect())
        stages = [
            Stage(
                Lookup(store.read(row.key, version), row.key, row.size_bytes),
                row.penalty,
            )
            for row in rows
        ]
        return cls(rows[0].mu, rows[0].n, tuple(stages))


# Returns the penalty given a key, its per-level ``n`` and ``residual_sum``, and the model so far.
PenaltyRule = Callable[[str, DataFrame, EffectsModel], float]


def fit_effects(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    penalty: float | PenaltyRule,
    attributes: Lookup | None = None,
) -> EffectsModel:
    """Fit ``keys``, then each column of ``attributes``, on the rows with a finite label.

    ``attributes`` is a dimension table for one of the keys, such as genres by movie. It is never
    joined to the input rows: residuals are pre-aggregated by its join key, so all attributes
    share a single scan.
    """
    totals_df = df.where(is_finite(label_col)).select(
        *keys, F.lit(1).alias("n"), F.col(label_col).cast("double").alias("total")
    )
    model = None
    for key in keys:
        prior_stages = model.stages if model else ()
        model = _add_stage(
            model, key, _aggregate_residuals(totals_df, [key], prior_stages), penalty
        )

    if attributes is not None:
        key_stage = model.stage(attributes.key)
        attribute_cols = [
            name for name in attributes.table.columns if name != key_stage.key
        ]
        other_stages = [stage for stage in model.stages if stage is not key_stage]
        key_totals_df = _aggregate_residuals(totals_df, [key_stage.key], other_stages)
        enriched_df = null_safe_join(
            key_totals_df, attributes.table, [key_stage.key], "left"
        )
        totals_df = pin(_aggregate_residuals(enriched_df, attribute_cols, [key_stage]))
        for name in attribute_cols:
            prior_stages = model.stages[len(keys) :]
            model = _add_stage(
                model,
                name,
                _aggregate_residuals(totals_df, [name], prior_stages),
                penalty,
            )

    # Clear the hot keys, since skew in the training data says nothing about the data scored later.
    stages = [
        replace(s, levels=replace(s.levels, known_hot_keys=None)) for s in model.stages
    ]
    return replace(model, stages=tuple(stages))


def _build_attribute_lookup(
    attributes: Lookup, stage_lookups: Sequence[Lookup]
) -> tuple[Lookup, dict[str, Column]]:
    """Pre-join the attributes and stage columns into one lookup on the attributes' join key.

    Also returns fallback expressions for unmatched keys. Those keys have null attributes, and null
    is a level with its own effect.
    """
    key = attributes.key
    (key_lookup,) = (lookup for lookup in stage_lookups if lookup.key == key)
    attribute_lookups = [lookup for lookup in stage_lookups if lookup is not key_lookup]
    combined_df = attributes.table.unionByName(
        key_lookup.table, allowMissingColumns=True
    )
    agg_exprs = (
        F.any_value(name, True).alias(name)
        for name in combined_df.columns
        if name != key
    )
    joined_df = join_lookups(
        combined_df.groupBy(key).agg(*agg_exprs), *attribute_lookups, keys=combined_df
    )

    fallback_cols = {}
    for lookup in attribute_lookups:
        null_level_df = lookup.table.where(F.isnull(lookup.key)).drop(lookup.key)
        for name in null_level_df.columns:
            fallback = null_level_df.select(name).scalar()
            fallback_cols[name] = F.when(F.col("_listed"), F.col(name)).otherwise(
                fallback
            )
    return Lookup.of(joined_df.withColumn("_listed", F.lit(True)), key), fallback_cols


def _aggregate_residuals(
    totals_df: DataFrame, group_cols: list[str], stages: Sequence[Stage]
) -> DataFrame:
    """Sum ``n`` and the label ``total`` by ``group_cols``, subtracting the stages' effects."""
    explained = sum((stage.effect for stage in stages), F.lit(0.0))
    joined_df = join_lookups(totals_df, *(stage.lookup() for stage in stages))
    return joined_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("total") - F.col("n") * explained).alias("total"),
    )


def _add_stage(
    model: EffectsModel | None,
    key: str,
    totals_df: DataFrame,
    penalty: float | PenaltyRule,
) -> EffectsModel:
    """Append a stage fitted from one key's totals. The first key also sets the global mean."""
    totals_df, metrics = pin_with_metrics(
        totals_df,
        size=estimate_table_bytes(totals_df),
        n=F.sum("n"),
        total=F.sum("total"),
    )
    if model is None:
        n = metrics["n"] or 0
        model = EffectsModel(metrics["total"] / n if n else None, n)

    residual_sum = F.col("total") - F.col("n") * model.prediction(0)
    residuals_df = totals_df.select(key, "n", residual_sum.alias("residual_sum"))
    stage_penalty = penalty(key, residuals_df, model) if callable(penalty) else penalty
    levels_df = residuals_df.withColumn(
        "effect", shrunken_mean(F.col("residual_sum"), F.col("n"), stage_penalty)
    )
    stage = Stage(
        Lookup(levels_df, key, metrics["size"]).counted_by("n", model.n), stage_penalty
    )
    return replace(model, stages=(*model.stages, stage))
