"""Wine quality classification with k-nearest neighbours (k-NN)."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.models.knn import cross_validate_knn, knn_votes
from scorecellar.operators.neighbors import nearest_rows
from scorecellar.operators.reshape import union_tagged
from scorecellar.operators.scaling import Scaler
from scorecellar.plans.wine.study import (
    ALL_PREDICTORS,
    CHOSEN_NEIGHBORS,
    KNN_FOLDS,
    NEIGHBOR_GRID,
    SEED,
)
from scorecellar.runtime import run_concurrently, create_local_frame
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table

# The approximate search prunes cells farther away than half the current distance bound. In twelve
# dimensions, such cells barely overlap the search ball and contain few of the true neighbours.
APPROXIMATION_FACTOR = 2.0


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ALL_PREDICTORS.complete_rows(read_table(spark, data_dir, "wines"), "quality")


def wine_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test wine by a vote of its seven nearest training wines, using exact search."""
    test_df = read_table(spark, data_dir, "probe_wines")
    votes_df = knn_votes(
        _read_training_rows(spark, data_dir),
        ALL_PREDICTORS.complete_rows(test_df),
        ALL_PREDICTORS.vector(),
        "quality",
        "sample_id",
        [CHOSEN_NEIGHBORS],
    )
    return test_df.join(votes_df, "sample_id", "left").select(
        "sample_id", "prediction", "n_voters", "n_votes"
    )


def wine_knn_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the number of neighbours with 10-fold cross-validation and write ``fold_scores``."""
    train_df = _read_training_rows(spark, data_dir)
    features = ALL_PREDICTORS.vector()
    cv_result = cross_validate_knn(
        train_df, features, "quality", "sample_id", NEIGHBOR_GRID, KNN_FOLDS, SEED
    )
    Store.open(spark, output_dir).write("fold_scores", cv_result.details(spark, "k"))
    n_train = F.lit(train_df.count()).cast("bigint").alias("n_train")
    return cv_result.summary(spark, "k").select("k", n_train, "accuracy", "chosen")


def wine_knn_scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy for each candidate k, with and without feature scaling."""
    train_df = _read_training_rows(spark, data_dir)
    test_df = ALL_PREDICTORS.complete_rows(
        read_table(spark, data_dir, "probe_wines"), "quality"
    )
    scaler = Scaler.fit(train_df, ALL_PREDICTORS.names)
    scaled_cols = [
        F.coalesce(scaler.scaled(name), F.lit(0.0)) for name in ALL_PREDICTORS.names
    ]
    vectors = {"none": ALL_PREDICTORS.vector(), "sd": F.array(*scaled_cols)}

    def count_correct(features: Column) -> DataFrame:
        votes_df = knn_votes(
            train_df, test_df, features, "quality", "sample_id", NEIGHBOR_GRID
        )
        is_correct = F.col("prediction") == F.col("quality")
        return (
            votes_df.join(test_df, "sample_id")
            .groupBy("k")
            .agg(F.count_if(is_correct).alias("hits"))
        )

    count_dfs = run_concurrently(
        spark, [partial(count_correct, vector) for vector in vectors.values()]
    )
    param_grid = [(scaling, k) for scaling in vectors for k in NEIGHBOR_GRID]
    results_df = create_local_frame(spark, param_grid, "scaling string, k int").join(
        union_tagged(dict(zip(vectors, count_dfs)), "scaling"), ["scaling", "k"], "left"
    )
    n_scored = F.lit(test_df.count()).cast("bigint")
    n_correct = F.coalesce("hits", F.lit(0))
    return results_df.select(
        "scaling",
        "k",
        n_scored.alias("n_scored"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_scored).alias("accuracy"),
    )


def wine_approx_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seven approximate nearest training neighbours per test wine, with high recall."""
    test_df = ALL_PREDICTORS.complete_rows(read_table(spark, data_dir, "probe_wines"))
    sample_id = F.col("sample_id")
    features = ALL_PREDICTORS.vector().alias("point")
    neighbors_df = nearest_rows(
        _read_training_rows(spark, data_dir).select(sample_id.alias("tag"), features),
        test_df.select(sample_id.alias("query_id"), features),
        CHOSEN_NEIGHBORS,
        APPROXIMATION_FACTOR,
    )
    return neighbors_df.select(
        "query_id", F.posexplode("neighbors").alias("place", "neighbor")
    ).select(
        F.col("query_id").alias("sample_id"),
        (F.col("place") + 1).alias("position"),
        F.col("neighbor.tag").alias("neighbor_id"),
        "neighbor.distance",
    )
