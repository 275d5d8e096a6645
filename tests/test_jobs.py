"""End-to-end job tests: results for the sampled split, reports and restarts."""

import math

import numpy as np
import pandas as pd
import pytest

from scorecellar import cli
from scorecellar.jobs.wine_exploration_sql import WINE_EXPLORATION_JOB
from scorecellar.plans.ratings import study_sql as rating_sql
from scorecellar.plans.ratings.effects_sql import EFFECTS_PREDICT
from scorecellar.plans.ratings.study import DIMENSIONS, read_valid_ratings
from scorecellar.plans.wine import study_sql as wine_sql
from scorecellar.sources.tables import read_table
from tests import brute_force
from tests.brute_force import rmse
from tests.support import assert_matches_sql, run_sql_to_pandas, table


def stored_size_ratio(trees_df) -> float:
    """Return the ratio of the bytes a task reads for stored trees to their in-memory size."""
    return trees_df.selectExpr("sum(octet_length(nodes)) / sum(size)").first()[0]


def fail_on_reload(name: str):
    pytest.fail(f"{name} was read again after it had been loaded")


def load_parsed_ratings(data_dir: str) -> pd.DataFrame:
    dimension_exprs = ", ".join(
        f"coalesce('=' || {key}, 'null') AS {key}" for key in DIMENSIONS
    )
    sql = f"""WITH {rating_sql.PARSED_LINES_CTES} SELECT line_id, rating, {dimension_exprs}
              FROM parsed_ratings LEFT JOIN catalogue USING (movie_id) WHERE rating IS NOT NULL"""
    return run_sql_to_pandas(sql, data_dir)


def load_parsed_wines(data_dir: str) -> pd.DataFrame:
    return brute_force.prepare_wine_features(
        run_sql_to_pandas(f"WITH {wine_sql.PARSED_LINES} FROM parsed", data_dir)
    )


def compute_tuned_predictions(ratings: pd.DataFrame) -> pd.Series:
    train = ratings[ratings.subset == "train"]
    validation = ratings[ratings.subset == "validation"]
    mean = train.rating.mean()
    prediction = pd.Series(mean, ratings.index)
    for key in DIMENSIONS:
        residuals = (train.rating - prediction[train.index]).groupby(train[key])
        candidates = [
            residuals.sum() / (residuals.size() + p) for p in np.logspace(-2, 2, 41)
        ]
        errors = [
            rmse(mean + validation[key].map(b) - validation.rating) for b in candidates
        ]
        prediction += ratings[key].map(candidates[np.argmin(errors)])
    return prediction


def test_cli_reads_text_files(spark, sample_dir, tmp_path, store, capsys):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name, lines in (
        table(sample_dir, "wine_lines").sort_values("line_id").groupby("file_name")
    ):
        (raw_dir / name).write_text("\r\n".join(lines.line))
    cli.main(
        ["wine-exploration", "--wine-lines", f"{raw_dir}/*.csv", "--output", store.root]
    )
    assert_matches_sql(store.read("summary"), WINE_EXPLORATION_JOB, sample_dir)
    assert store.path("box_stats") in capsys.readouterr().out


def test_cli_requires_all_job_inputs(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["rating-prediction", "--rating-lines", "ratings.txt", "--output", "out"]
        )
    assert "--movie-lines" in capsys.readouterr().err
