"""DuckDB reference SQL for testing the effects model, its tuning and its error metrics."""

from scorecellar.plans.ratings.study_sql import (
    DIMENSIONS,
    LOG_GRID,
    with_movie_attributes,
    effects_model_ctes,
    union_over_keys,
    with_predictions,
)

_MODEL_CTE = f"WITH {effects_model_ctes()}"
_DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM rating_feed)"
_MOVIE_DIMENSIONS = ("movie_id", "genre", "year")
_ERROR_METRICS = """sqrt(avg(pow(prediction - rating, 2))) AS rmse, count(prediction) AS n_scored,
             count(*) - count(prediction) AS n_dropped"""

MOVIE_EFFECTS = f"{_MODEL_CTE} SELECT level AS movie_id, n, residual_sum, effect FROM movie_id_effects"

USER_EFFECTS = f"{_MODEL_CTE} SELECT level AS user_id, n, residual_sum, effect FROM user_id_effects"

ADDITIVE_EFFECTS_FIT = f"""{_MODEL_CTE}
SELECT 'mu' AS stage, NULL::VARCHAR AS level, n, mu AS effect FROM mean UNION ALL
""" + union_over_keys(
    DIMENSIONS, "SELECT '{key}', level::VARCHAR, n, effect FROM {key}_effects"
)

MOVIE_LAMBDA_SWEEP = f"""{_MODEL_CTE},
grids AS (SELECT 'log' AS grid, * FROM ({LOG_GRID})
          UNION ALL SELECT 'fine', i::INTEGER, i / 10 FROM range(201) t(i)
          UNION ALL SELECT 'coarse', i::INTEGER, i * 5 FROM range(21) t(i)),
known AS (SELECT * FROM probe_0 JOIN movie_id_sums ON movie_id IS NOT DISTINCT FROM level)
SELECT grid, grid_index, lambda_value,
       sqrt(avg(pow(mu + residual_sum / (n + lambda_value) - rating, 2))) AS rmse,
       count(rating) AS n_scored
FROM grids LEFT JOIN known ON true GROUP BY ALL
"""

EFFECTS_LAMBDA_TUNING = f"WITH {effects_model_ctes(tuned_on='mu')}" + union_over_keys(
    DIMENSIONS,
    "SELECT '{key}' AS stage, grid_index, lambda_value, rmse, n_scored, chosen FROM {key}_curve",
)

EFFECTS_CUMULATIVE_TUNING = f"WITH {effects_model_ctes(tuned_on='prediction')}" + union_over_keys(
    DIMENSIONS,
    "SELECT '{key}' AS stage, lambda_value, rmse, n_scored FROM {key}_curve WHERE chosen",
)

EFFECTS_PREDICT = f"""{_MODEL_CTE}
SELECT rating_id,
       ({" + ".join(f"({key}_effect IS NULL)::INTEGER" for key in DIMENSIONS)}) AS n_unseen,
       prediction, CASE WHEN isfinite(rating) THEN rating - prediction END AS residual
FROM ({with_predictions(with_movie_attributes("probe_ratings", "true"))})
"""

EFFECTS_RMSE_LADDER = _MODEL_CTE + union_over_keys(
    "01234", f"SELECT {{key}} AS n_effects, {_ERROR_METRICS} FROM probe_{{key}}"
)

EFFECTS_HOLDOUT_RMSE = f"""WITH {effects_model_ctes(tuned_on="mu")}
SELECT (SELECT lambda_value FROM movie_id_curve WHERE chosen) AS lambda_movie,
       (SELECT lambda_value FROM user_id_curve WHERE chosen) AS lambda_user,
       (SELECT lambda_value FROM genre_curve WHERE chosen) AS lambda_genre,
       (SELECT lambda_value FROM year_curve WHERE chosen) AS lambda_year,
       n_scored, n_dropped, rmse
FROM (SELECT {_ERROR_METRICS} FROM ({with_predictions(with_movie_attributes(_DEDUPLICATED_FEED))}))
"""

EFFECTS_ERROR_BY_SEGMENT = f"""{_MODEL_CTE},
errors AS (
    SELECT genre, year, prediction - rating AS error,
           pow(10, floor(log10(movie_id_n + 0.5)))::BIGINT AS movie_history,
           pow(10, floor(log10(user_id_n + 0.5)))::BIGINT AS user_history
    FROM ({with_predictions(with_movie_attributes("probe_ratings"))}) WHERE prediction IS NOT NULL)
""" + union_over_keys(
    ("genre", "year", "movie_history", "user_history"),
    """
    SELECT '{key}' AS dimension, {key}::VARCHAR AS level, count(*) AS n,
           sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
    FROM errors GROUP BY {key}""",
)

MOVIE_EFFECTS_UPSERT = f"""
WITH rated AS (
    SELECT * FROM (SELECT movie_id, rating, false AS fed FROM ratings
                   UNION ALL SELECT movie_id, rating, true FROM {_DEDUPLICATED_FEED})
    WHERE isfinite(rating))
SELECT movie_id, count(*) AS n, sum(rating) AS rating_sum,
       (sum(rating) - count(*) * (SELECT avg(rating) FROM rated)) / (count(*) + 5) AS effect,
       CASE WHEN bool_and(fed) THEN 'inserted' WHEN bool_or(fed) THEN 'updated' ELSE 'kept' END
           AS status
FROM rated GROUP BY movie_id
"""

USER_TOP_PREDICTIONS = f"""{_MODEL_CTE},
listed AS (
    SELECT movie_id, movie_id_effect + genre_effect + year_effect AS appeal
    FROM ({with_predictions(with_movie_attributes("(SELECT movie_id FROM movies)", "true"), _MOVIE_DIMENSIONS)})
    WHERE movie_id_effect IS NOT NULL),
unrated AS (
    SELECT * FROM (SELECT level AS user_id, effect, listed.* FROM user_id_effects, listed
                   WHERE level IS NOT NULL)
    ANTI JOIN train_0 USING (user_id, movie_id))
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id))::INTEGER
           AS position,
       movie_id, (SELECT mu FROM mean) + appeal + effect AS prediction
FROM unrated QUALIFY position <= 10
"""
