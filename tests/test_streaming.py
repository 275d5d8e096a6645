"""Tests that streams match batch results regardless of batching, redelivery or interruption."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scorecellar.runtime import create_local_frame
from scorecellar.sources.store import Store
from scorecellar.streaming import ratings, ratings_sql
from scorecellar.streaming.batches import RunningAggregateTable
from scorecellar.streaming.wine import stream_wine_scoring
from tests.brute_force import TEN, predict_least_squares, prepare_wine_features, rmse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    count_scanned_rows,
    table,
)


@pytest.fixture
def run_interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that runs a streaming job over three input batches.

    The job is interrupted and restarted once before a write and once after a write.
    """
    original_write = Store.write

    def fail_before_write(self, name, frame, version=None):
        if version:
            raise InterruptedError
        return original_write(self, name, frame, version)

    def fail_after_write(self, name, frame, version=None):
        stored_df = original_write(self, name, frame, version)
        if version:
            raise InterruptedError
        return stored_df

    def run(job, source_table: str):
        input_dir = tmp_path / "inputs"
        file_name = f"{source_table}.parquet"
        shutil.copytree(
            awkward_dir, input_dir, ignore=shutil.ignore_patterns(file_name)
        )
        (input_dir / file_name).mkdir()
        rows = pq.read_table(Path(awkward_dir, file_name))
        batch_row_indices = np.array_split(
            np.random.default_rng(6).permutation(len(rows)), 3
        )
        job_dirs = str(input_dir), str(tmp_path / "output")
        for i, failing_write in enumerate([None, fail_before_write, fail_after_write]):
            pq.write_table(
                rows.take(batch_row_indices[i]), input_dir / file_name / f"{i}.parquet"
            )
            if failing_write:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Store, "write", failing_write)
                    job(spark, *job_dirs)
            result_df = job(spark, *job_dirs)
        return result_df

    return run


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (ratings.stream_ratings_ingest, "rating_lines"),
        (ratings.stream_rating_scoring, "rating_feed"),
        (ratings.stream_user_effects, "rating_feed"),
        (ratings.stream_daily_genre_profile, "rating_feed"),
        (ratings.stream_daily_rmse, "rating_feed"),
    ],
)
def test_rating_streams_resume_without_loss_or_duplicates(
    run_interrupted, awkward_dir, job, streamed
):
    sql = getattr(ratings_sql, job.__name__.upper())
    assert_matches_sql(run_interrupted(job, streamed), sql, awkward_dir)


def test_wine_stream_resumes_without_loss_or_duplicates(run_interrupted, awkward_dir):
    train = prepare_wine_features(table(awkward_dir, "wines")).dropna(
        subset=[*TEN, "quality"]
    )
    probes = prepare_wine_features(table(awkward_dir, "probe_wines"))
    probes["prediction"] = predict_least_squares(train, probes)
    expected = []
    for color, wines in probes.groupby(probes.color.fillna("")):
        errors = (wines.prediction - wines.quality).dropna()
        predictions = wines.prediction.dropna()
        mean, color_rmse = (
            (float(predictions.mean()), rmse(errors))
            if len(predictions)
            else (None, None)
        )
        expected.append(
            (color or None, len(wines), len(predictions), mean, len(errors), color_rmse)
        )
    assert_rows_equal(run_interrupted(stream_wine_scoring, "probe_wines"), expected)


def test_running_aggregate_writes_deltas_and_periodic_snapshots(spark, store):
    schema = "key string, n bigint"
    counts = RunningAggregateTable(
        store, "counts", ["key"], {"n": F.sum("n")}, {}, snapshot_every=2
    )
    counts.initialise(create_local_frame(spark, [("kept", 1), (None, 1)], schema))
    for version, key in [(1, None), (2, "new"), (3, None), (3, None)]:
        counts.add(create_local_frame(spark, [(key, 10)], schema), version)
    assert_rows_equal(counts.read(), [("kept", 1), (None, 21), ("new", 10)])
    assert [store.read("counts", version).count() for version in range(4)] == [
        2,
        1,
        3,
        1,
    ]


def test_small_batch_scans_only_matching_buckets(spark, store):
    counts = RunningAggregateTable(store, "counts", ["id"], {"n": F.sum("n")}, {})
    counts.initialise(spark.range(500_000).withColumn("n", F.col("id")))
    assert 0 < count_scanned_rows(counts.revisions_in([17])) < 50_000
