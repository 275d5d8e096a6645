"""Tests for intermediate table storage and deterministic results under task retries."""

from contextlib import ExitStack
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecellar.models.effects.model import fit_effects
from scorecellar.operators.splits import assign_stratified_folds, split_warm_holdout
from scorecellar.plans.ratings.study import ID_COLUMNS, read_valid_ratings
from scorecellar.runtime import (
    SMALL_BATCH_BYTES,
    run_concurrently,
    observe_metrics,
    pin,
    pin_with_metrics,
    scratch,
    get_shared_dir,
    small_batches,
)
from tests.support import assert_rows_equal, with_transient_task_failure


def make_fake_cluster_session(configured_dir: str | None) -> SimpleNamespace:
    """Return a fake cluster session whose SparkContext has no checkpoint directory set yet."""
    dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_fake_cluster_session("hdfs:///scratch"))
        == "hdfs:///scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session(None))


def test_pin_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    files = pin(spark.range(5)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_scratch_context_deletes_only_its_own_checkpoints(spark, store):
    outer_df = pin(spark.range(5))
    with scratch(spark):
        (inner_df,) = run_concurrently(spark, [lambda: pin(outer_df)])
        stored_df = store.write("numbers", inner_df)
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in inner_df.inputFiles()
    )
    assert outer_df.count() == stored_df.count() == 5


def test_metrics_exclude_failed_task_attempts(spark):
    _, metrics = pin_with_metrics(
        with_transient_task_failure(spark.range(0, 1000, 1, 2)), n=F.count("*")
    )
    assert metrics == {"n": 1000}
    assert observe_metrics(
        with_transient_task_failure(spark.range(0, 1000, 1, 2)), n=F.count("*")
    ) == {"n": 1000}


@pytest.mark.usefixtures("as_if_large")
def test_task_retries_do_not_change_splits_or_effects(spark, awkward_dir):
    def run_pipeline(df: DataFrame) -> DataFrame:
        split_df = split_warm_holdout(
            df, "rating", "rating_id", ID_COLUMNS, Fraction(1, 10), seed=1
        )
        predictions_df = fit_effects(df, "rating", ID_COLUMNS, penalty=5).predict(
            pin(split_df)
        )
        return assign_stratified_folds(predictions_df, "rating", "rating_id", 5, seed=1)

    ratings_df = read_valid_ratings(spark, awkward_dir)
    assert_rows_equal(
        run_pipeline(with_transient_task_failure(ratings_df)),
        run_pipeline(ratings_df).collect(),
    )


def test_small_batches_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    blobs_df = spark.range(0, 100, 1, 1).select(
        F.repeat(F.lit("x"), 2**18 + F.col("id").cast("int"))
    )
    with small_batches(spark):
        batch_sizes = [
            row.size
            for row in blobs_df.mapInArrow(get_batch_sizes, "size bigint").collect()
        ]
    assert sum(batch_sizes) > 25 * 2**20 and max(batch_sizes) < 3 * 2**20


def test_overlapping_small_batches_contexts_restore_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    for original_value in (None, "32m"):
        if original_value:
            session.conf.set(conf_key, original_value)
        with ExitStack() as first_context:
            first_context.enter_context(small_batches(session))
            with small_batches(session):
                first_context.close()
                assert session.conf.get(conf_key) == str(SMALL_BATCH_BYTES)
        assert session.conf.get(conf_key, None) == original_value
