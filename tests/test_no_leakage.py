"""Leakage tests: predictions must not depend on the test set's labels or row order."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from scorecellar.plans.wine.classifiers import wine_forest_predict, wine_svm_predict
from scorecellar.plans.wine.regression import wine_boosted_predict
from scorecellar.runtime import run_concurrently
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def unlabelled_dir(awkward_dir, tmp_path_factory) -> str:
    data_dir = Path(
        shutil.copytree(awkward_dir, tmp_path_factory.mktemp("unlabelled") / "tables")
    )
    for name, label_col in (("probe_ratings", "rating"), ("probe_wines", "quality")):
        probes = pq.read_table(data_dir / f"{name}.parquet")[::-1]
        null_labels = pa.nulls(len(probes), probes[label_col].type)
        unlabelled = probes.set_column(
            probes.column_names.index(label_col), label_col, null_labels
        )
        pq.write_table(unlabelled, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        wine_forest_predict,
        wine_svm_predict,
        wine_boosted_predict,
    ],
)
def test_probe_labels_do_not_influence_predictions(
    spark, awkward_dir, unlabelled_dir, query
):
    runs = [
        partial(query, spark, data_dir) for data_dir in (awkward_dir, unlabelled_dir)
    ]
    labelled_df, unlabelled_df = (
        df.drop("rating", "quality") for df in run_concurrently(spark, runs)
    )
    expected = labelled_df.collect()
    assert any(row.prediction is not None for row in expected)
    assert_rows_equal(unlabelled_df, expected)
