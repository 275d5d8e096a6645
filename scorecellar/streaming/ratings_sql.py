"""DuckDB reference queries that give the expected final output of the rating streams in tests."""

from scorecellar.plans.ratings.study_sql import (
    PARSED_LINES_CTES,
    with_movie_attributes,
    effects_model_ctes,
    with_predictions,
)

_MODEL = f"WITH {effects_model_ctes()}"
_FEED = "(SELECT DISTINCT * FROM rating_feed)"
_DATED = with_movie_attributes(
    _FEED, "isfinite(rating) AND epoch_s BETWEEN 0 AND 253402300799"
)
_DAY = "DATE '1970-01-01' + (epoch_s // 86400)::INTEGER AS day"

STREAM_RATINGS_INGEST = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, user_id, movie_id, rating, epoch_s, year, genre
FROM parsed_ratings LEFT JOIN catalogue USING (movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL
"""

STREAM_RATING_SCORING = f"""{_MODEL}
SELECT rating_id, user_id, movie_id, rating, prediction FROM ({with_predictions(with_movie_attributes(_FEED, "true"))})
"""

STREAM_USER_EFFECTS = f"""{_MODEL},
residuals AS (
    SELECT user_id, rating - prediction AS residual, false AS fed FROM train_1
    UNION ALL
    SELECT user_id, rating - prediction, true FROM ({with_predictions(with_movie_attributes(_FEED), ["movie_id"])})
    WHERE prediction IS NOT NULL)
SELECT user_id, count(*) FILTER (fed) AS n_new, count(*) AS n_total,
       fsum(residual) / (count(*) + 5) AS effect
FROM residuals GROUP BY user_id HAVING bool_or(fed)
"""

STREAM_DAILY_GENRE_PROFILE = f"""
SELECT {_DAY}, genre, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM ({_DATED}) GROUP BY 1, 2
"""

STREAM_DAILY_RMSE = f"""{_MODEL}
SELECT {_DAY}, count(prediction) AS n_scored, count(*) - count(prediction) AS n_unscored,
       count(*) FILTER (epoch_us(logged_at) > (epoch_s + 86400) * 1000000) AS n_late,
       sqrt(avg(pow(prediction - rating, 2))) AS rmse
FROM ({with_predictions(_DATED, ["movie_id", "user_id"])}) GROUP BY 1
"""
