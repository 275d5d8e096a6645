"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# The laboratory measurements of a wine sample, in file order.
MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

_RATINGS_SCHEMA = (
    "rating_id bigint, user_id bigint, movie_id bigint, rating double, epoch_s bigint"
)
_MEASUREMENT_FIELDS = ", ".join(f"{name} double" for name in MEASUREMENTS)
_WINES_SCHEMA = f"sample_id bigint, {_MEASUREMENT_FIELDS}, quality int, color string"
_LINES_SCHEMA = "line_id bigint, line string"

SCHEMAS = {
    "ratings": _RATINGS_SCHEMA,
    "probe_ratings": _RATINGS_SCHEMA,
    "rating_feed": f"{_RATINGS_SCHEMA}, logged_at timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "wines": _WINES_SCHEMA,
    "probe_wines": _WINES_SCHEMA,
    "wine_lines": "line_id bigint, file_name string, line string",
    "wine_grades": "grade_id bigint, sample_id bigint, grader string, grade int",
}

BYTES_PER_MICRO_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
    # The file source requires a plain path to be a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
