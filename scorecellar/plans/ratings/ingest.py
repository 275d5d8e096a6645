"""Ingestion and validation of the raw rating and movie files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.runtime import run_concurrently, pin
from scorecellar.sources.delimited import read_delimited
from scorecellar.sources.rating_files import (
    RATING_FIELDS,
    RATING_LAYOUT,
    check_rating_lines,
    movie_line_groups,
    movie_lookup,
    parse_rating_lines,
)
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table
from scorecellar.sources.text_files import export_lines, read_exported_lines


def load_ratings(
    rating_lines: DataFrame, movie_lines: DataFrame, store: Store
) -> DataFrame:
    """Parse the rating lines, join each movie's title and genres, and write ``ratings``."""
    ratings = parse_rating_lines(rating_lines).select(*RATING_FIELDS)
    movie_ids = read_delimited(rating_lines, RATING_LAYOUT).rows.select("movie_id")
    movies = movie_lookup(movie_lines, "title", "genres")
    return store.write("ratings", movies.join(ratings, keys=movie_ids))


def load_movies(movie_lines: DataFrame, store: Store) -> DataFrame:
    """Write ``movies``, deduplicated by id, and ``movie_line_counts``.

    Lines without a movie id are counted as rejected.
    """
    line_groups = pin(movie_line_groups(movie_lines))
    has_id = F.col("movie_id").isNotNull()
    line_counts = line_groups.agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.when(~has_id, F.col("n_lines"))).alias("n_rejected"),
    )
    tables = {
        "movies": line_groups.where(has_id),
        "movie_line_counts": line_counts.fillna(0),
    }
    return store.write_all(tables)["movies"]


def _stage_raw_lines(
    spark: SparkSession, data_dir: str, table: str, store: Store
) -> DataFrame:
    """Stage a table of raw lines as text files in the output store and read them back."""
    staging_dir = export_lines(
        read_table(spark, data_dir, table), store.path(f"raw/{table}")
    )
    return read_exported_lines(spark, staging_dir)


def ratings_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both raw files into one typed table with a row per rating line, valid or not."""
    store = Store.open(spark, output_dir)
    rating_lines, movie_lines = run_concurrently(
        spark,
        [
            lambda: _stage_raw_lines(spark, data_dir, "rating_lines", store),
            lambda: _stage_raw_lines(spark, data_dir, "movie_lines", store),
        ],
    )
    return load_ratings(rating_lines, movie_lines, store)


def movies_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw movie file into a catalogue with each movie's release year and main genre."""
    store = Store.open(spark, output_dir)
    return load_movies(_stage_raw_lines(spark, data_dir, "movie_lines", store), store)


def rating_lines_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rating lines with a failure reason; write the rest as a typed table."""
    raw_tables = [
        read_table(spark, data_dir, name) for name in ("rating_lines", "movie_lines")
    ]
    is_invalid = F.col("fault").isNotNull()
    checked_lines = pin(
        check_rating_lines(*raw_tables).withColumn(
            "line", F.when(is_invalid, F.col("line"))
        )
    )
    invalid_lines = checked_lines.where(is_invalid)
    tables = {
        "accepted": checked_lines.where(~is_invalid).select("line_id", *RATING_FIELDS),
        "quarantine": invalid_lines.select("line_id", "line", "fault"),
        "fault_counts": invalid_lines.groupBy("fault").agg(
            F.count("*").alias("n_lines")
        ),
    }
    return Store.open(spark, output_dir).write_all(tables)["quarantine"]
