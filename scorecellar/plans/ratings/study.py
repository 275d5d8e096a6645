"""Configuration and shared inputs for the rating study's queries."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.functions.numbers import is_finite
from scorecellar.functions.text import main_genre, release_year
from scorecellar.models.effects.model import EffectsModel, PenaltyRule, fit_effects
from scorecellar.operators.lookup import Lookup
from scorecellar.operators.reshape import LEVEL_KEY, unpivot_categorical
from scorecellar.sources.tables import read_table

# Effect dimensions in fitting order: the two id columns, then the two movie attributes.
ID_COLUMNS = ("movie_id", "user_id")
MOVIE_ATTRIBUTES = ("genre", "year")
DIMENSIONS = (*ID_COLUMNS, *MOVIE_ATTRIBUTES)

# The numeric predictors that are screened for rank correlation.
ORDERED_PREDICTORS = ("user_id", "movie_id", "epoch_s", "year")

# Bin widths of the histograms of ratings per movie and per user.
HISTOGRAM_WIDTHS = {"movie_id": 1000, "user_id": 100}

DEFAULT_PENALTY = 5.0
HOLDOUT_SHARE, HOLDOUT_SEED = Fraction(1, 10), 1
VALIDATION_SHARE, SEED = Fraction(1, 5), 1984


def read_valid_ratings(
    spark: SparkSession, data_dir: str, table: str = "ratings"
) -> DataFrame:
    """Read a ratings table, keeping only rows with a finite rating."""
    return read_table(spark, data_dir, table).where(is_finite("rating"))


def read_movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies table and derive the release ``year`` and main ``genre``."""
    return read_table(spark, data_dir, "movies").withColumns(
        {"year": release_year(F.col("title")), "genre": main_genre(F.col("genres"))}
    )


def build_movie_lookup(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MOVIE_ATTRIBUTES
) -> Lookup:
    """Build a lookup of catalogue columns for joining to ratings on ``movie_id``."""
    return Lookup.of(
        read_movie_catalogue(spark, data_dir).select("movie_id", *columns), "movie_id"
    )


def fit_rating_model(
    ratings: DataFrame, movies: Lookup, penalty: float | PenaltyRule = DEFAULT_PENALTY
) -> EffectsModel:
    """Fit the full model: the global mean plus movie, user, genre and year effects."""
    return fit_effects(ratings, "rating", ID_COLUMNS, penalty, attributes=movies)


def aggregate_level_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the row count ``n`` and minimum rating id ``first_seen`` per dimension and level.

    Genres and years are rolled up from per-movie aggregates, which avoids joining individual
    ratings to the catalogue.
    """

    def aggregate_by(key: str) -> DataFrame:
        grouped = ratings.groupBy(key)
        return grouped.agg(
            F.count("*").alias("n"), F.min("rating_id").alias("first_seen")
        )

    measures = ["n", "first_seen"]
    movie_totals = aggregate_by("movie_id").join(movies, "movie_id", "left")
    movie_level_counts = (
        unpivot_categorical(
            movie_totals, ["movie_id", *MOVIE_ATTRIBUTES], keep=measures
        )
        .groupBy(*LEVEL_KEY)
        .agg(F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"))
    )
    return movie_level_counts.unionByName(
        unpivot_categorical(aggregate_by("user_id"), ["user_id"], keep=measures)
    )
