"""Tests that random splits, folds and resamples are correctly sized, unbiased and reproducible."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorecellar.operators.splits import mark_stratified_sample, assign_stratified_folds
from scorecellar.plans.ratings.splits import (
    ratings_stratified_split,
    ratings_warm_holdout,
)
from scorecellar.plans.wine.preparation import (
    wine_bootstrap_resamples,
    wine_stratified_folds,
)
from tests.brute_force import assert_stratified, is_warm, filter_finite_ratings
from tests.support import assert_rows_equal, table

parametrize_input_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir"]
)


def test_sample_size_is_rounded_up_per_stratum(spark):
    df = spark.range(1, 17).withColumn("label", F.when(F.col("id") <= 10, F.col("id")))
    marked_df = mark_stratified_sample(df, "label", "id", Fraction(1, 5), seed=1)
    sizes_df = marked_df.groupBy("stratum").agg(F.count("*"), F.count_if("drawn"))
    assert_rows_equal(sizes_df, [(0, 6, 2), (1, 3, 1), (2, 2, 1), (3, 2, 1), (4, 3, 1)])


@pytest.mark.usefixtures("as_if_large")
def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(3000).withColumn("label", (F.col("id") % 7).cast("double"))
    repartitioned_df = df.repartition(5).sortWithinPartitions(F.desc("id"))

    def collect_splits(input_df, seed):
        marked_df = mark_stratified_sample(
            input_df, "label", "id", Fraction(1, 5), seed
        )
        return set(assign_stratified_folds(marked_df, "label", "id", 5, seed).collect())

    assert (
        collect_splits(df, 1)
        == collect_splits(repartitioned_df, 1)
        != collect_splits(df, 2)
    )


@parametrize_input_dirs
def test_stratified_split(spark, request, folder, store):
    data_dir = request.getfixturevalue(folder)
    source = filter_finite_ratings(table(data_dir, "ratings"))
    split = source.merge(
        ratings_stratified_split(spark, data_dir, store.root).toPandas()
    )
    is_validation = split.subset == "validation"
    assert len(split) == len(source)
    assert_stratified(split.rating, split.stratum, is_validation, Fraction(1, 5))
    assert abs(np.corrcoef(is_validation, split.rating_id)[0, 1]) < 4 / math.sqrt(
        len(split)
    )
    assert set(source.columns) <= set(store.read("train").columns)


@parametrize_input_dirs
@pytest.mark.usefixtures("as_if_large")
def test_holdout_excludes_cold_start_users_and_movies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    source = filter_finite_ratings(table(data_dir, "ratings"))
    split = source.merge(ratings_warm_holdout(spark, data_dir).toPandas())
    assert len(split) == len(source)
    assert_stratified(split.rating, split.stratum, split.drawn, Fraction(1, 10))
    warm_mask = is_warm(split, split[~split.drawn])
    assert ((split.subset == "holdout") == (split.drawn & warm_mask)).all()


@parametrize_input_dirs
def test_folds_are_balanced_within_each_quality_class(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    folds = wine_stratified_folds(spark, data_dir).toPandas()
    labelled = table(data_dir, "wines").dropna(subset="quality")
    assert sorted(folds.sample_id) == sorted(labelled.sample_id)
    for fold_col, n_folds in (("fold_of_ten", 10), ("fold_of_five", 5)):
        sizes = pd.crosstab(folds.quality, folds[fold_col])
        assert list(sizes.columns) == list(range(1, n_folds + 1))
        assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    fold_diffs = (
        folds.sort_values("sample_id").groupby("quality").fold_of_ten.diff().dropna()
        % 10
    )
    assert fold_diffs.value_counts(normalize=True).max() < 0.2


def test_bootstrap_weights_approximate_sampling_with_replacement(spark, sample_dir):
    weights = wine_bootstrap_resamples(spark, sample_dir).toPandas()
    weights = weights.pivot(index="sample_id", columns="replicate", values="weight")
    n = len(table(sample_dir, "wines"))
    assert weights.shape == (n, 25)
    assert (abs(weights.sum() - n) <= 5 * math.sqrt(n)).all()
    for weight in (0, 1):
        assert (abs((weights == weight).sum() - n / math.e) <= 2.5 * math.sqrt(n)).all()
    assert np.abs(weights.corr() - np.eye(25)).max(axis=None) < 5 / math.sqrt(n)
