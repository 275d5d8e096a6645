"""Fitting, tuning, scoring and evaluation for the rating study's effects model."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.functions.numbers import finite_or_null
from scorecellar.models.effects.incremental import IncrementalEffects
from scorecellar.models.effects.joint import fit_joint_effects
from scorecellar.models.effects.model import EffectsModel, fit_effects
from scorecellar.models.effects.recommend import recommend_top_unseen
from scorecellar.models.effects.tuning import (
    PenaltyTuner,
    cross_validate_penalty,
    sweep_penalties,
)
from scorecellar.models.metrics import (
    compare_prediction_errors,
    error_summary,
    root_mean_square,
)
from scorecellar.operators.lookup import Lookup, join_lookups
from scorecellar.operators.reshape import level_text, unpivot_categorical, union_tagged
from scorecellar.operators.splits import assign_stratified_folds
from scorecellar.plans.ratings.study import (
    DEFAULT_PENALTY,
    ID_COLUMNS,
    MOVIE_ATTRIBUTES,
    SEED,
    build_movie_lookup,
    fit_rating_model,
    read_valid_ratings,
)
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table

PENALTY_FOLDS = 5
RECOMMENDATIONS_PER_USER = 10


def _fit_default_model(
    spark: SparkSession, data_dir: str
) -> tuple[EffectsModel, Lookup]:
    movies = build_movie_lookup(spark, data_dir)
    return fit_rating_model(read_valid_ratings(spark, data_dir), movies), movies


def _read_validation_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_ratings(spark, data_dir, "probe_ratings").select(
        *ID_COLUMNS, "rating"
    )


def _tune_model(
    spark: SparkSession, data_dir: str, movies: Lookup, cumulative: bool = False
) -> tuple[EffectsModel, DataFrame]:
    """Tune the penalties on the validation set and return the fitted model and tuning curves."""
    tuner = PenaltyTuner.on(
        movies.join(_read_validation_ratings(spark, data_dir)), "rating", cumulative
    )
    return (
        fit_rating_model(read_valid_ratings(spark, data_dir), movies, tuner),
        tuner.curves(),
    )


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's deviation from the mean rating, shrunk more if it has few ratings."""
    model = fit_effects(
        read_valid_ratings(spark, data_dir), "rating", ["movie_id"], DEFAULT_PENALTY
    )
    return model.stage("movie_id").levels.table


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's regularized rating bias, after removing the movie effects."""
    model = fit_effects(
        read_valid_ratings(spark, data_dir), "rating", ID_COLUMNS, DEFAULT_PENALTY
    )
    return model.stage("user_id").levels.table


def additive_effects_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the mean and all four effects, save them as ``model``, and return them."""
    model, _ = _fit_default_model(spark, data_dir)
    model.save(Store.open(spark, output_dir).folder("model"))
    return model.to_frame()


def movie_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie effect's validation RMSE for every penalty in the three candidate grids."""
    model = fit_effects(
        read_valid_ratings(spark, data_dir), "rating", ["movie_id"], DEFAULT_PENALTY
    )
    return sweep_penalties(
        model, "movie_id", _read_validation_ratings(spark, data_dir), "rating"
    )


def effects_lambda_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune each penalty on its effect's own error, save the ``model``, and return the curves."""
    model, curves_df = _tune_model(spark, data_dir, build_movie_lookup(spark, data_dir))
    model.save(Store.open(spark, output_dir).folder("model"))
    return curves_df


def effects_cumulative_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each penalty on the error of the cumulative prediction up to its stage."""
    _, curves_df = _tune_model(
        spark, data_dir, build_movie_lookup(spark, data_dir), cumulative=True
    )
    return curves_df.where("chosen").select("stage", "lambda_value", "rmse", "n_scored")


def movie_lambda_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the movie penalty by five-fold cross-validation."""
    ratings_df = read_valid_ratings(spark, data_dir).select(
        "rating_id", "movie_id", "rating"
    )
    folds_df = assign_stratified_folds(
        ratings_df, "rating", "rating_id", PENALTY_FOLDS, SEED
    )
    return cross_validate_penalty(folds_df, "rating", "movie_id")


def effects_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new ratings with the saved model, and write them as ``predictions``."""
    store = Store.open(spark, output_dir)
    fitted_model, movies = _fit_default_model(spark, data_dir)
    fitted_model.save(store.folder("model"))
    model = EffectsModel.load(store.folder("model"))
    predictions_df = model.predict(
        read_table(spark, data_dir, "probe_ratings"), movies
    ).select(
        "rating_id",
        sum(stage.effect.isNull().cast("int") for stage in model.stages).alias(
            "n_unseen"
        ),
        "prediction",
        finite_or_null(F.col("rating") - F.col("prediction")).alias("residual"),
    )
    return store.write("predictions", predictions_df)


def effects_rmse_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation RMSE as each effect is added, from the mean-only baseline to all four."""
    model, movies = _fit_default_model(spark, data_dir)
    predictions = {
        n_effects: model.prediction(n_effects)
        for n_effects in range(len(model.stages) + 1)
    }
    scored_df = model.predict(_read_validation_ratings(spark, data_dir), movies)
    return compare_prediction_errors(
        scored_df, predictions, "rating"
    ).withColumnRenamed("model", "n_effects")


def effects_holdout_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the study's main metric: the tuned model's RMSE on later, held-out ratings."""
    movies = build_movie_lookup(spark, data_dir)
    model, _ = _tune_model(spark, data_dir, movies)
    model.save(Store.open(spark, output_dir).folder("model"))
    feed_df = read_valid_ratings(spark, data_dir, "rating_feed").select(
        "rating_id", *ID_COLUMNS, "rating"
    )
    scored_df = model.predict(feed_df.distinct(), movies, keys=feed_df)
    metrics_df = scored_df.agg(*error_summary(F.col("prediction"), F.col("rating")))
    penalties = [
        F.lit(stage.penalty).alias(f"lambda_{stage.key.removesuffix('_id')}")
        for stage in model.stages
    ]
    return metrics_df.select(*penalties, "n_scored", "n_dropped", "rmse")


def effects_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RMSE and bias by genre, year, and bucketed movie and user rating counts."""

    def floor_to_power_of_ten(count_col: str) -> Column:
        return F.rpad(F.lit("1"), F.length(F.col(count_col).cast("string")), "0")

    model, movies = _fit_default_model(spark, data_dir)
    history_buckets = {
        f"{name}_history": floor_to_power_of_ten(f"{name}_id_n")
        for name in ("movie", "user")
    }
    scored_df = (
        model.predict(_read_validation_ratings(spark, data_dir), movies)
        .where(F.col("prediction").isNotNull())
        .withColumns(
            {"error": F.col("prediction") - F.col("rating"), **history_buckets}
        )
    )
    segments_df = unpivot_categorical(
        scored_df, [*MOVIE_ATTRIBUTES, *history_buckets], keep=["error"]
    )
    return segments_df.groupBy("dimension", level_text().alias("level")).agg(
        F.count("*").alias("n"),
        root_mean_square(F.col("error")).alias("rmse"),
        F.avg("error").alias("mean_error"),
    )


def effects_joint_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the movie and user effects jointly rather than sequentially."""
    model = fit_joint_effects(
        read_valid_ratings(spark, data_dir), "rating", ID_COLUMNS, DEFAULT_PENALTY
    )
    adjusted_mean = (model.prediction(0) + F.col("effect")).alias("adjusted_mean")
    tables = {
        stage.key: stage.levels.table.select(
            F.col(stage.key).alias("id"), "n", adjusted_mean
        )
        for stage in model.stages
    }
    return union_tagged(tables, "dimension")


def movie_effects_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Upsert the stored movie effects from the feed, batched by equal ``logged_at`` intervals."""
    store = Store.open(spark, output_dir)
    effects = IncrementalEffects(
        store, "rating", "movie_id", "rating_id", "logged_at", DEFAULT_PENALTY
    )
    effects.initialise(read_table(spark, data_dir, "ratings"))

    feed_df = read_table(spark, data_dir, "rating_feed")
    micros = F.unix_micros("logged_at")
    min_micros, max_micros = feed_df.agg(F.min(micros), F.max(micros)).fillna(0).first()
    boundaries = [
        min_micros + (max_micros + 1 - min_micros) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in pairwise(boundaries):
        batch_bounds = (F.timestamp_micros(F.lit(bound)) for bound in (start, end - 1))
        effects.merge(feed_df.where(F.col("logged_at").between(*batch_bounds)))
    return effects.table()


def user_top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated movies from the movie table, by predicted rating."""
    model, movies = _fit_default_model(spark, data_dir)
    movie_stages = [stage for stage in model.stages if stage.key != "user_id"]
    movie_scores_df = (
        join_lookups(movies.table, *(stage.lookup() for stage in movie_stages))
        .select("movie_id", sum(stage.effect for stage in movie_stages).alias("appeal"))
        .where(F.col("appeal").isNotNull())
    )
    ratings_df = read_valid_ratings(spark, data_dir).where(F.col("user_id").isNotNull())
    order_by = [F.round("appeal", 9).desc(), F.asc("movie_id")]
    recommendations_df = recommend_top_unseen(
        ratings_df,
        movie_scores_df,
        "user_id",
        "movie_id",
        order_by,
        RECOMMENDATIONS_PER_USER,
    )
    prediction = model.prediction(0) + F.col("appeal") + F.col("effect")
    return recommendations_df.join(
        model.stage("user_id").levels.table, "user_id"
    ).select("user_id", "position", "movie_id", prediction.alias("prediction"))
