"""Effects model tests beyond SQL parity: worked examples, joint fitting, updates and rankings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from scorecellar.models.effects.incremental import IncrementalEffects
from scorecellar.models.effects.joint import fit_joint_effects
from scorecellar.models.effects.model import EffectsModel, fit_effects
from scorecellar.models.effects.recommend import recommend_top_unseen
from scorecellar.plans.ratings import effects, effects_sql, study
from scorecellar.runtime import create_local_frame
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table
from tests.brute_force import filter_finite_ratings, rmse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    count_scanned_rows,
    settings,
    table,
)

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
TRAIN_ROWS = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 2, 2.0), (3, 1, 3.5)]
TEST_ROWS = [(3, 2, 2.5), (1, 1, 4.5), (2, 3, 4.0)]


def fit_ridge_effects(ratings: pd.DataFrame) -> pd.Series:
    ids = ratings[["movie_id", "user_id"]].astype(str)
    design = pd.get_dummies(ids, prefix_sep="=", dtype=float)
    gram = design.T @ design + 5 * np.eye(design.shape[1])
    rhs = design.T @ (ratings.rating - ratings.rating.mean())
    return pd.Series(np.linalg.solve(gram, rhs), design.columns)


def test_model_matches_worked_example_after_save_and_load(spark, store):
    train_df, test_df = (
        create_local_frame(spark, rows, RATINGS_SCHEMA)
        for rows in (TRAIN_ROWS, TEST_ROWS)
    )
    fit_effects(train_df, "rating", study.ID_COLUMNS, penalty=1).save(store)
    model = EffectsModel.load(store)
    assert (model.mean, model.n, [stage.penalty for stage in model.stages]) == (
        3.5,
        5,
        [1, 1],
    )
    expected = [(3, 3.5 - 2 / 3 - 1 / 4), (1, 3.5 + 1 / 2 + 7 / 18), (2, None)]
    assert_rows_equal(model.predict(test_df).select("user_id", "prediction"), expected)


def test_partial_write_does_not_corrupt_saved_model(spark, store):
    train_df = create_local_frame(spark, TRAIN_ROWS, RATINGS_SCHEMA)
    model = fit_effects(train_df, "rating", study.ID_COLUMNS, penalty=1)
    model.save(store)
    store.write("movie_id", store.read("movie_id").withColumn("effect", F.lit(9.0)))
    assert_rows_equal(EffectsModel.load(store).to_frame(), model.to_frame().collect())


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_joint_fit_matches_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = filter_finite_ratings(table(data_dir, "ratings"))
    rows = effects.effects_joint_fit(spark, data_dir).collect()
    actual = {f"{row.dimension}={row.id}": row.adjusted_mean for row in rows}
    expected = ratings.rating.mean() + fit_ridge_effects(ratings)
    assert actual == pytest.approx(expected.to_dict(), abs=4e-4)


@pytest.mark.usefixtures("as_if_large")
def test_joint_fit_converges_on_ill_conditioned_data(spark):
    chain = [(i, i + step, float(i % 3 + step)) for i in range(4) for step in (0, 1)]
    rows = [
        row for row, num_copies in zip(chain, [3000, 2] * 4) for _ in range(num_copies)
    ]
    model = fit_joint_effects(
        create_local_frame(spark, rows, RATINGS_SCHEMA),
        "rating",
        study.ID_COLUMNS,
        penalty=5,
    )
    actual = {
        f"{row.stage}={row.level}": row.effect for row in model.to_frame().collect()
    }
    del actual["mu=None"]
    expected = fit_ridge_effects(
        pd.DataFrame(rows, columns=["user_id", "movie_id", "rating"])
    )
    assert actual == pytest.approx(expected.to_dict(), abs=4e-4)


@pytest.mark.usefixtures("as_if_large")
def test_large_joint_fit_does_not_rescan_ratings_per_iteration(spark):
    rng = np.random.default_rng(4)
    scan_count = spark.sparkContext.accumulator(0)
    samples = rng.integers([30, 4, 5], size=(300, 3)).tolist()
    rows = [
        (user or None, movie or None, float(base_rating + movie))
        for user, movie, base_rating in samples
    ]

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    ratings = (
        create_local_frame(spark, rows, RATINGS_SCHEMA)
        .coalesce(1)
        .mapInArrow(count_scans, RATINGS_SCHEMA)
    )
    model = fit_joint_effects(ratings, "rating", study.ID_COLUMNS, penalty=5)
    actual = {
        f"{row.stage}={row.level}": row.effect for row in model.to_frame().collect()
    }
    del actual["mu=None"]
    ratings_pdf = pd.DataFrame(
        rows, columns=["user_id", "movie_id", "rating"], dtype=object
    )
    expected = fit_ridge_effects(ratings_pdf.map(str).astype({"rating": float}))
    assert (
        actual == pytest.approx(expected.to_dict(), abs=4e-4) and scan_count.value <= 4
    )


def test_upsert_matches_full_refit_after_overlapping_batches_and_interruption(
    spark, awkward_dir, store, monkeypatch
):
    model = IncrementalEffects(
        store, "rating", "movie_id", "rating_id", "logged_at", penalty=5
    )
    model.initialise(read_table(spark, awkward_dir, "ratings"))
    feed = read_table(spark, awkward_dir, "rating_feed")
    model.merge(feed.where("rating_id < 300"))
    after_first_merge = model.table().collect()
    model.merge(feed.where("rating_id < 300"))
    assert_rows_equal(model.table(), after_first_merge)

    original_write = Store.write

    def fail_before_commit(self, name, *args):
        if name == "effects":
            raise InterruptedError
        return original_write(self, name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write", fail_before_commit)
        model.merge(feed.where("rating_id < 600"))
    assert_rows_equal(model.table(), after_first_merge)

    recovered_df = effects.movie_effects_upsert(spark, awkward_dir, store.root)
    assert_matches_sql(recovered_df, effects_sql.MOVIE_EFFECTS_UPSERT, awkward_dir)


def test_time_range_read_skips_files_from_earlier_batches(spark, store):
    model = IncrementalEffects(
        store, "rating", "movie_id", "id", "logged_at", penalty=5
    )
    feed = spark.range(1000).withColumns(
        {
            "rating": F.lit(3.0),
            "movie_id": F.lit(1),
            "logged_at": F.timestamp_micros("id"),
        }
    )
    model.initialise(feed)
    for batch_filter in ("id < 900", "id >= 900"):
        model.merge(feed.where(batch_filter))
    assert count_scanned_rows(model.accepted_between(950, 2000)) <= 100


@pytest.mark.usefixtures("as_if_large")
def test_predicting_with_four_effects_uses_two_shuffle_joins(spark, tiny_dir):
    movies = study.build_movie_lookup(spark, tiny_dir)
    model = study.fit_rating_model(study.read_valid_ratings(spark, tiny_dir), movies)
    plan = get_physical_plan(
        model.predict(read_table(spark, tiny_dir, "probe_ratings"), movies)
    )
    assert plan.count("ShuffledHashJoin") + plan.count("SortMergeJoin") == 2


@pytest.mark.parametrize("limit", [3, 40])
def test_recommendations_exclude_all_seen_items(spark, limit):
    seen = {
        "all": set(range(200)),
        "all but two": set(range(200)) - {31, 199},
        "whole blocks": set(range(128)),
        "gaps": set(range(150)) - {0, 64},
        "only late": {170},
        "only unlisted": {999},
    }
    pairs = [(user, item) for user, items in seen.items() for item in items] * 2
    history = create_local_frame(spark, pairs, "user string, id bigint")
    recommendations = recommend_top_unseen(
        history, spark.range(200), "user", "id", [F.asc("id")], limit
    )
    expected = [
        (user, rank, item)
        for user, items in seen.items()
        for rank, item in enumerate(sorted(set(range(200)) - items)[:limit], start=1)
    ]
    assert_rows_equal(recommendations, expected)


def test_joins_only_top_ranked_items_to_history(spark):
    seen = {1: range(1500), 2: range(19_000, 20_000), 3: range(1022)}
    pairs = [(user, item) for user, items in seen.items() for item in items]
    history = create_local_frame(spark, pairs, "user bigint, id bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}):
        partial_history_recs, full_history_recs = (
            recommend_top_unseen(
                df, spark.range(20_000), "user", "id", [F.asc("id")], 3
            )
            for df in (history.where("id > 1"), history)
        )
        assert "ShuffledHashJoin" not in get_physical_plan(
            partial_history_recs
        ) and "SortMergeJoin" not in get_physical_plan(partial_history_recs)
        first_unseen = {1: 1500, 2: 0, 3: 1022}
        assert_rows_equal(
            full_history_recs,
            [(user, n + 1, first_unseen[user] + n) for user in seen for n in range(3)],
        )


def rmse_ratio_to_baseline(predictions: pd.DataFrame, train: pd.DataFrame) -> float:
    scored = filter_finite_ratings(predictions)
    return rmse(scored.prediction - scored.rating) / rmse(
        train.rating.mean() - scored.rating
    )
