"""Streaming jobs for the rating study. Rerun a job with the same ``output_dir`` to resume it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.functions.numbers import is_finite
from scorecellar.functions.times import SECONDS_PER_DAY, utc_day
from scorecellar.models.effects.model import EffectsModel, fit_effects, shrunken_mean
from scorecellar.plans.ratings.study import (
    DEFAULT_PENALTY,
    ID_COLUMNS,
    build_movie_lookup,
    fit_rating_model,
    read_valid_ratings,
)
from scorecellar.sources.rating_files import (
    RATING_FIELDS,
    is_readable,
    movie_lookup,
    parse_rating_lines,
)
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table, stream_table
from scorecellar.streaming.batches import RunningAggregateTable, append_stream

LATE_AFTER_SECONDS = SECONDS_PER_DAY


def _read_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating feed, deduplicated by ``rating_id``.

    Duplicates can arrive arbitrarily late, so no watermark is used to expire state.
    """
    return stream_table(spark, data_dir, "rating_feed").dropDuplicates(["rating_id"])


def _filter_dated_ratings(feed_df: DataFrame) -> DataFrame:
    dated_df = feed_df.where(is_finite("rating")).withColumn(
        "day", utc_day(F.col("epoch_s"))
    )
    return dated_df.where(F.col("day").isNotNull())


def _load_or_fit_model(store: Store, fit: Callable[[], EffectsModel]) -> EffectsModel:
    """Load the model, fitting and saving it on the first run so that restarts cannot change it."""
    model_dir = store.folder("model")
    if not EffectsModel.is_stored(model_dir):
        fit().save(model_dir)
    return EffectsModel.load(model_dir)


def _load_or_fit_movie_user_model(
    spark: SparkSession, data_dir: str, store: Store
) -> EffectsModel:
    ratings_df = read_valid_ratings(spark, data_dir)
    return _load_or_fit_model(
        store, lambda: fit_effects(ratings_df, "rating", ID_COLUMNS, DEFAULT_PENALTY)
    )


def stream_ratings_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming lines, appending valid rows to ``ratings`` and malformed ones to ``quarantine``."""
    movies = movie_lookup(read_table(spark, data_dir, "movie_lines"), "year", "genre")

    def enrich_valid_rows(batch_df: DataFrame) -> DataFrame:
        return movies.join(
            batch_df.where(is_readable()).select("line_id", *RATING_FIELDS)
        )

    def select_malformed_rows(batch_df: DataFrame) -> DataFrame:
        return batch_df.where(~is_readable()).select("line_id", "line")

    parsed_df = parse_rating_lines(stream_table(spark, data_dir, "rating_lines"))
    transforms = {"ratings": enrich_valid_rows, "quarantine": select_malformed_rows}
    return append_stream(
        parsed_df, Store.open(spark, output_dir), transforms, stateful=False
    )["ratings"]


def stream_rating_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming ratings with the saved four-effect model and append them to ``predictions``."""
    store = Store.open(spark, output_dir)
    movies = build_movie_lookup(spark, data_dir)
    model = _load_or_fit_model(
        store, lambda: fit_rating_model(read_valid_ratings(spark, data_dir), movies)
    )
    predict = model.scorer(movies)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return predict(batch_df).select(
            "rating_id", "user_id", "movie_id", "rating", "prediction"
        )

    return append_stream(
        _read_deduplicated_feed(spark, data_dir), store, {"predictions": score_batch}
    )["predictions"]


def stream_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``user_effects`` with movie effects held fixed, and return the updated users."""
    store = Store.open(spark, output_dir)
    model = _load_or_fit_movie_user_model(spark, data_dir, store)

    def aggregate_residuals(batch_df: DataFrame) -> DataFrame:
        matched_df = (
            model.stage("movie_id")
            .lookup()
            .join(batch_df.where(is_finite("rating")), "inner")
        )
        return matched_df.groupBy("user_id").agg(
            F.count("*").alias("n_new"),
            F.count("*").alias("n_total"),
            F.sum(F.col("rating") - model.prediction(1)).alias("residual_sum"),
        )

    history_df = model.stage("user_id").levels.table.select(
        "user_id",
        F.lit(0).cast("bigint").alias("n_new"),
        F.col("n").alias("n_total"),
        "residual_sum",
    )
    table = RunningAggregateTable(
        store,
        "user_effects",
        keys=["user_id"],
        merge={name: F.sum(name) for name in ("n_new", "n_total", "residual_sum")},
        derived={
            "effect": shrunken_mean(
                F.col("residual_sum"), F.col("n_total"), DEFAULT_PENALTY
            )
        },
    )
    users_df = table.follow(
        _read_deduplicated_feed(spark, data_dir),
        aggregate_residuals,
        initial=history_df,
    )
    return users_df.where(F.col("n_new") > 0).select(
        "user_id", "n_new", "n_total", "effect"
    )


def stream_daily_genre_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_genres`` with the rating count, mean and standard deviation per day and genre.

    Late-arriving ratings are merged into the day they belong to.
    """
    genres = build_movie_lookup(spark, data_dir, ["genre"])

    def aggregate_moments(batch_df: DataFrame) -> DataFrame:
        by_day_and_genre = genres.join(_filter_dated_ratings(batch_df)).groupBy(
            "day", "genre"
        )
        return by_day_and_genre.agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            (F.var_pop("rating") * F.count("*")).alias("squares"),
            F.min("rating").alias("low"),
            F.max("rating").alias("high"),
        )

    n, mean = F.col("n"), F.col("total") / F.col("n")
    # At most two rows are merged per key, so min and max give the between-group sum of squares.
    between_group_ss = (
        F.pow(F.max(mean) - F.min(mean), 2) * F.min(n) * F.max(n) / F.sum(n)
    )
    sum_of_squares = F.when(F.col("low") < F.col("high"), F.col("squares")).otherwise(0)
    variance = F.try_divide(sum_of_squares, n - 1)
    table = RunningAggregateTable(
        Store.open(spark, output_dir),
        "daily_genres",
        keys=["day", "genre"],
        merge={
            "n": F.sum(n),
            "total": F.sum("total"),
            "squares": F.sum("squares") + between_group_ss,
            "low": F.min("low"),
            "high": F.max("high"),
        },
        derived={"mean_rating": mean, "sd_rating": F.sqrt(variance)},
    )
    daily_df = table.follow(_read_deduplicated_feed(spark, data_dir), aggregate_moments)
    return daily_df.select("day", "genre", "n", "mean_rating", "sd_rating")


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_errors`` with the model's daily RMSE and counts of unscored and late ratings."""
    store = Store.open(spark, output_dir)
    model = _load_or_fit_movie_user_model(spark, data_dir, store)

    def aggregate_errors(batch_df: DataFrame) -> DataFrame:
        late_cutoff = F.timestamp_seconds(F.col("epoch_s") + LATE_AFTER_SECONDS)
        by_day = model.predict(_filter_dated_ratings(batch_df)).groupBy("day")
        return by_day.agg(
            F.count("prediction").alias("n_scored"),
            F.count_if(F.col("prediction").isNull()).alias("n_unscored"),
            F.count_if(F.col("logged_at") > late_cutoff).alias("n_late"),
            F.sum(F.pow(F.col("prediction") - F.col("rating"), 2)).alias(
                "squared_error"
            ),
        )

    table = RunningAggregateTable(
        store,
        "daily_errors",
        keys=["day"],
        merge={
            name: F.sum(name)
            for name in ("n_scored", "n_unscored", "n_late", "squared_error")
        },
        derived={"rmse": F.sqrt(F.try_divide("squared_error", "n_scored"))},
    )
    return table.follow(
        _read_deduplicated_feed(spark, data_dir), aggregate_errors
    ).drop("squared_error")
