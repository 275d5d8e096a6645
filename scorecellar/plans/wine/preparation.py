"""Wine data preprocessing: fitted transforms, the design matrix, folds and bootstrap resamples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.operators.reshape import union_tagged
from scorecellar.operators.scaling import Scaler, learn_deskew
from scorecellar.operators.splits import with_bootstrap_weights, assign_stratified_folds
from scorecellar.plans.wine.study import (
    LINEAR_PREDICTORS,
    LOG_RECIPE,
    BOOTSTRAP_RESAMPLES,
    SEED,
)
from scorecellar.sources.store import Store
from scorecellar.sources.tables import MEASUREMENTS, read_table


def wine_learned_deskew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a log-transform ``recipe`` on the training set, save it, and apply it to all wines."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("wines", "probe_wines")
    }
    recipe = learn_deskew(tables["wines"], MEASUREMENTS)
    recipe.save(Store.open(spark, output_dir))
    return recipe.apply(union_tagged(tables, "source"))


def wine_fitted_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a ``scaler`` on the training set, then centre and scale the test set."""
    scaler = Scaler.fit(
        LOG_RECIPE.apply(read_table(spark, data_dir, "wines")), MEASUREMENTS
    )
    scaler.save(Store.open(spark, output_dir))
    test_df = LOG_RECIPE.apply(read_table(spark, data_dir, "probe_wines"))
    long_df = scaler.long_form(test_df, "sample_id")
    return long_df.select("sample_id", "feature", "centered", "scaled")


def wine_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear model's design matrix.

    Log-transforms skewed features, reduces each correlated pair to one feature, and encodes
    color as 0 or 1.
    """
    wines_df = LINEAR_PREDICTORS.apply(read_table(spark, data_dir, "wines"))
    return wines_df.select("sample_id", *LINEAR_PREDICTORS.names, "quality")


def wine_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 10-fold and 5-fold cross-validation splits, stratified by quality."""
    labelled_df = (
        read_table(spark, data_dir, "wines").select("sample_id", "quality").dropna()
    )
    folds_df = assign_stratified_folds(labelled_df, "quality", "sample_id", 10, SEED)
    # Folds are assigned round-robin, so merging folds f and f + 5 is equivalent to a 5-fold split.
    fold_of_five = ((F.col("fold") - 1) % 5 + 1).alias("fold_of_five")
    return folds_df.select(
        "sample_id", "quality", F.col("fold").alias("fold_of_ten"), fold_of_five
    )


def wine_bootstrap_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 25 bootstrap resamples as row weights; weight 0 marks out-of-bag rows for scoring."""
    ids_df = read_table(spark, data_dir, "wines").select("sample_id")
    weights_df = with_bootstrap_weights(ids_df, "sample_id", BOOTSTRAP_RESAMPLES, SEED)
    return weights_df.select("replicate", "sample_id", "weight")
