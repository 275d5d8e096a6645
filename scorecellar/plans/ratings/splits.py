"""Training, validation and holdout splits of the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.operators.reshape import union_tagged
from scorecellar.operators.splits import (
    mark_warm_holdout,
    mark_shared_keys,
    mark_stratified_sample,
    split_warm_holdout,
)
from scorecellar.plans.ratings.study import (
    HOLDOUT_SEED,
    HOLDOUT_SHARE,
    ID_COLUMNS,
    SEED,
    VALIDATION_SHARE,
    read_valid_ratings,
)
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table

_TAGGED_COLUMNS = ("source", "rating_id", "user_id", "movie_id", "rating")


def _union_ratings_and_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        name: read_table(spark, data_dir, name) for name in ("ratings", "probe_ratings")
    }
    return union_tagged(tables, "source")


def mark_warm_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``ratings`` and ``probe_ratings``, tagged by ``source``, and flag the holdout rows.

    A probe row is ``held_out`` if both its user and its movie appear in ``ratings``.
    """
    return mark_warm_holdout(
        _union_ratings_and_probes(spark, data_dir),
        F.col("source") == "probe_ratings",
        ID_COLUMNS,
    )


def _write_subsets(
    df: DataFrame,
    flag_column: str,
    flagged_table: str,
    unflagged_table: str,
    store: Store,
) -> DataFrame:
    """Split on ``flag_column``, write both tables, and return their union tagged by ``subset``."""
    subsets = {
        flagged_table: df.where(flag_column).drop(flag_column),
        unflagged_table: df.where(~F.col(flag_column)).drop(flag_column),
    }
    return union_tagged(store.write_all(subsets), "subset")


def ratings_stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an 80/20 ``train``/``validation`` split, stratified by rating quartile."""
    flagged_ratings = mark_stratified_sample(
        read_valid_ratings(spark, data_dir),
        "rating",
        "rating_id",
        VALIDATION_SHARE,
        SEED,
    )
    subsets = _write_subsets(
        flagged_ratings, "drawn", "validation", "train", Store.open(spark, output_dir)
    )
    return subsets.select("rating_id", "stratum", "subset")


def ratings_warm_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``working`` and a ``holdout`` of about 10% with no cold-start users or movies."""
    ratings = read_valid_ratings(spark, data_dir)
    flagged_ratings = split_warm_holdout(
        ratings, "rating", "rating_id", ID_COLUMNS, HOLDOUT_SHARE, HOLDOUT_SEED
    )
    subsets = _write_subsets(
        flagged_ratings, "held_out", "holdout", "working", Store.open(spark, output_dir)
    )
    return subsets.select("rating_id", "stratum", "drawn", "subset")


def holdout_cold_row_return(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write probe rows with a known user and movie to ``holdout`` and all other rows to ``train``."""
    flagged_ratings = mark_warm_probes(spark, data_dir)
    subsets = _write_subsets(
        flagged_ratings, "held_out", "holdout", "train", Store.open(spark, output_dir)
    )
    return subsets.select(*_TAGGED_COLUMNS, "subset")


def ratings_shared_user_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training and validation rows to users present in both tables."""
    flagged_ratings = mark_shared_keys(
        _union_ratings_and_probes(spark, data_dir),
        F.col("source") == "ratings",
        "user_id",
    )
    return flagged_ratings.where("shared").select(*_TAGGED_COLUMNS)
