"""Reproducible splits, folds and resamples. ``id_col`` always names a unique bigint column."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.functions.draws import poisson_count, shuffle_key, uniform
from scorecellar.functions.numbers import is_finite
from scorecellar.operators.lookup import Lookup, join_lookups
from scorecellar.operators.ordering import with_row_number
from scorecellar.operators.quantiles import order_statistics, quantiles
from scorecellar.operators.reshape import unpivot_numeric
from scorecellar.runtime import run_concurrently


def compute_quartile_cuts(rows: DataFrame, label_col: str) -> list[float]:
    """Return the distinct quartiles of the label that are greater than its minimum."""
    label_quantiles = quantiles(
        unpivot_numeric(rows, [label_col]), "value", ["feature"], [0, 0.25, 0.5, 0.75]
    )
    return sorted(set(label_quantiles.get((label_col,), ())))[1:]


def mark_stratified_sample(
    rows: DataFrame, label_col: str, id_col: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Add ``stratum``, the label's quartile bin, and ``drawn``, true for ``fraction`` of each bin.

    Sample sizes are exact, rounded up. Rows are neither sorted nor shuffled: each stratum's
    threshold in a seeded order of the ids is found by counting, and each row is compared to it.
    Rows without a finite label go in stratum 0.
    """
    above_cut_flags = (
        (F.col(label_col) > cut).cast("int")
        for cut in compute_quartile_cuts(rows, label_col)
    )
    is_labelled = is_finite(F.col(label_col).cast("double"))
    stratum = F.when(is_labelled, sum(above_cut_flags, F.lit(1))).otherwise(0)
    stratified_df = rows.withColumns(
        {"stratum": stratum, "_draw": shuffle_key(id_col, seed)}
    )
    thresholds = order_statistics(
        stratified_df, "_draw", ["stratum"], lambda n: [math.ceil(n * fraction) - 1]
    )

    is_sampled = F.lit(False)
    for (stratum_id,), (_, values) in thresholds.items():
        (threshold,) = values.values()
        is_sampled |= (F.col("stratum") == stratum_id) & (F.col("_draw") <= threshold)
    return stratified_df.withColumn("drawn", is_sampled).drop("_draw")


def _build_key_lookup(
    rows: DataFrame, key: str, condition: Column, flag: str
) -> Lookup:
    """Build a lookup of the keys that meet an aggregate condition, which should be selective."""
    return Lookup.of(rows.groupBy(key).agg(condition.alias(flag)).where(flag), key)


def mark_warm_holdout(
    rows: DataFrame, is_candidate: Column, keys: Sequence[str]
) -> DataFrame:
    """Add ``held_out``, true for candidate rows whose keys all occur in non-candidate rows."""
    flag_cols = {key: f"_unseen_{key}" for key in keys}
    unseen_lookups = run_concurrently(
        rows.sparkSession,
        [
            partial(_build_key_lookup, rows, key, F.every(is_candidate), flag_cols[key])
            for key in keys
        ],
    )
    candidates_df = join_lookups(rows.where(is_candidate), *unseen_lookups).select(
        *rows.columns, F.coalesce(*flag_cols.values()).isNull().alias("held_out")
    )
    return candidates_df.unionByName(
        rows.where(~is_candidate).withColumn("held_out", F.lit(False))
    )


def split_warm_holdout(
    rows: DataFrame,
    label_col: str,
    id_col: str,
    keys: Sequence[str],
    fraction: Fraction,
    seed: int,
) -> DataFrame:
    """Mark a stratified sample, setting ``held_out`` where all keys also occur outside it."""
    return mark_warm_holdout(
        mark_stratified_sample(rows, label_col, id_col, fraction, seed),
        F.col("drawn"),
        keys,
    )


def mark_shared_keys(rows: DataFrame, split_flag: Column, key: str) -> DataFrame:
    """Add ``shared``, true if the row's key occurs with both values of ``split_flag``."""
    flagged_df = _build_key_lookup(
        rows, key, F.min(split_flag) == F.max(split_flag), "_one_sided"
    ).join(rows)
    return flagged_df.withColumn("shared", F.col("_one_sided").isNull()).drop(
        "_one_sided"
    )


def assign_stratified_folds(
    rows: DataFrame, label_col: str, id_col: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a 1-based ``fold``. Fold sizes differ by at most one, overall and within each label."""
    numbered_df = with_row_number(rows, "_card", [label_col, shuffle_key(id_col, seed)])
    return numbered_df.withColumn(
        "fold", ((F.col("_card") - 1) % num_folds + 1).cast("int")
    ).drop("_card")


def with_bootstrap_weights(
    rows: DataFrame, id_col: str, num_replicates: int, seed: int
) -> DataFrame:
    """Repeat each row per 1-based ``replicate``, with ``weight``: the number of times it is drawn.

    Weights are independent Poisson counts, the limit of sampling n of n rows with replacement. They
    need no coordination between tasks, and sum to n on average.
    """
    replicated_df = rows.withColumn(
        "replicate", F.explode(F.sequence(F.lit(1), F.lit(num_replicates)))
    )
    draws_df = replicated_df.withColumn(
        "_draw", uniform(id_col, seed, F.col("replicate"))
    )
    return draws_df.withColumn("weight", poisson_count(F.col("_draw"))).drop("_draw")
