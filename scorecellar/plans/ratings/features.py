"""Row-level features of ratings: movie attributes, category codes, deviations and ranks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.functions.numbers import finite_or_null
from scorecellar.functions.times import instant
from scorecellar.operators.lookup import Lookup, join_lookups
from scorecellar.operators.ordering import preview_rows, with_row_number
from scorecellar.operators.profiles import encode_levels
from scorecellar.operators.ranks import with_mid_ranks
from scorecellar.operators.reshape import level_text
from scorecellar.plans.ratings.study import (
    build_movie_lookup,
    read_movie_catalogue,
    aggregate_level_counts,
)
from scorecellar.runtime import run_concurrently
from scorecellar.sources.tables import read_table


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with its timestamp and its movie's title, release year and main genre."""
    attributes = ("title", "year", "genre")
    ratings = build_movie_lookup(spark, data_dir, attributes).join(
        read_table(spark, data_dir, "ratings")
    )
    rated_at = instant(F.col("epoch_s")).alias("rated_at")
    return ratings.select(
        "rating_id", "user_id", "movie_id", "rating", *attributes, rated_at
    )


def rating_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense codes to users, movies, genres and years, in sorted and first-seen order."""
    levels = aggregate_level_counts(
        read_table(spark, data_dir, "ratings"), read_movie_catalogue(spark, data_dir)
    )
    return encode_levels(levels, "first_seen").select(
        "dimension", level_text().alias("level"), "n", "sorted_code", "first_seen_code"
    )


def probe_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode probe user and movie ids with the training set's codes; unseen ids become null."""
    ratings = read_table(spark, data_dir, "ratings")
    code_columns = {"user_id": "user_code", "movie_id": "movie_code"}

    def build_code_lookup(key: str) -> Lookup:
        levels = ratings.select(key).dropna().distinct()
        return Lookup.of(with_row_number(levels, code_columns[key], [key]), key)

    lookups = run_concurrently(
        spark, [partial(build_code_lookup, key) for key in code_columns]
    )
    probe_ratings = read_table(spark, data_dir, "probe_ratings").select(
        "rating_id", *code_columns
    )
    return join_lookups(probe_ratings, *lookups).select(
        "rating_id", *code_columns.values()
    )


def ratings_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each rating on the global mean, the first step of the effects model."""
    ratings = read_table(spark, data_dir, "ratings")
    rating = finite_or_null(F.col("rating"))
    mean = F.lit(ratings.agg(F.avg(rating)).first()[0]).cast("double")
    return ratings.select(
        "rating_id", mean.alias("mu"), (rating - mean).alias("deviation")
    )


def ratings_mid_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's global rank by user, by movie and by time, averaging ties."""
    rank_names = {
        "user_id": "user_rank",
        "movie_id": "movie_rank",
        "epoch_s": "time_rank",
    }
    ratings = read_table(spark, data_dir, "ratings").select("rating_id", *rank_names)
    ranks = [F.col(f"{column}_rank").alias(name) for column, name in rank_names.items()]
    return with_mid_ranks(ratings, list(rank_names)).select("rating_id", *ranks)


def ratings_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first six ratings in source order, joined to their movies."""
    preview = preview_rows(read_table(spark, data_dir, "ratings"), "rating_id")
    movies = read_table(spark, data_dir, "movies").join(
        F.broadcast(preview), "movie_id", "left_semi"
    )
    return preview.join(F.broadcast(movies), "movie_id", "left").select(
        *preview.columns, "title", "genres"
    )
