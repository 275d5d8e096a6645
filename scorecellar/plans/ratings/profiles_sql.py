"""DuckDB reference SQL for testing the rating summaries and profiles."""

from itertools import combinations

from scorecellar.plans.ratings.study_sql import (
    DIMENSIONS,
    with_movie_attributes,
    union_over_keys,
)

_RATED_CTE = f"WITH rated AS ({with_movie_attributes('ratings')})"
_ALL_ROWS_CTE = f"WITH all_rows AS ({with_movie_attributes('ratings', 'true')})"
_PROFILE_AGGREGATES = (
    "count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating"
)

RATINGS_NUMERIC_SUMMARY = union_over_keys(
    ("user_id", "movie_id", "rating", "epoch_s"),
    """
    SELECT '{key}' AS column_name, count(x) AS n, count(*) - count(x) AS n_missing,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           favg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT CASE WHEN isfinite({key}::DOUBLE) THEN {key}::DOUBLE END AS x FROM ratings)""",
)

RATINGS_CATEGORY_SUMMARY = _ALL_ROWS_CTE + union_over_keys(
    DIMENSIONS,
    """
    SELECT '{key}' AS dimension,
           (CASE WHEN text IS NULL THEN 8 ELSE least(place, 7) END)::INTEGER AS position,
           CASE WHEN text IS NOT NULL AND place > 6 THEN '(Other)' ELSE text END AS level,
           sum(size)::BIGINT AS n
    FROM (SELECT {key}::VARCHAR AS text, count(*) AS size,
                 row_number() OVER (ORDER BY {key} IS NULL, count(*) DESC, {key}) AS place
          FROM all_rows GROUP BY {key})
    GROUP BY ALL""",
)

MOVIE_RATING_PROFILE = f"""{_RATED_CTE}
SELECT movie_id, title, {_PROFILE_AGGREGATES}, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS position
FROM rated GROUP BY movie_id, title
"""

USER_RATING_PROFILE = (
    f"{_RATED_CTE} SELECT user_id, {_PROFILE_AGGREGATES} FROM rated GROUP BY user_id"
)

MOST_RATED_TOP_TEN = _RATED_CTE + union_over_keys(
    ("movie_id", "user_id"),
    f"""
    SELECT '{{key}}' AS dimension,
           (row_number() OVER (ORDER BY count(*) DESC, {{key}}))::INTEGER AS position,
           {{key}} AS id, {_PROFILE_AGGREGATES}
    FROM rated GROUP BY {{key}} QUALIFY position <= 10""",
)

GENRE_RATING_PROFILE = f"""{_RATED_CTE}
SELECT *, (row_number() OVER (ORDER BY n DESC, genre))::INTEGER AS count_rank,
       (row_number() OVER (ORDER BY mean_rating DESC, genre))::INTEGER AS mean_rank
FROM (SELECT genre, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY genre)
"""

YEAR_RATING_RANKINGS = f"""{_RATED_CTE},
years AS (SELECT year, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY year)
SELECT 'timeline' AS list_name, (row_number() OVER (ORDER BY year))::INTEGER AS position, *
FROM years
UNION ALL
SELECT 'most_rated', (row_number() OVER (ORDER BY n DESC, year))::INTEGER AS place, *
FROM years QUALIFY place <= 20
UNION ALL
SELECT 'best', (row_number() OVER (ORDER BY mean_rating DESC, year))::INTEGER AS place, *
FROM years QUALIFY place <= 20
UNION ALL
SELECT 'worst', (row_number() OVER (ORDER BY mean_rating DESC, year))::INTEGER, *
FROM (SELECT * FROM years ORDER BY mean_rating, year DESC NULLS FIRST LIMIT 20)
"""

RATING_COUNT_RANGES = _RATED_CTE + union_over_keys(
    DIMENSIONS,
    """
    SELECT '{key}' AS dimension, count(*) AS n_groups, min(n) AS min_count, max(n) AS max_count,
           max(n) - min(n) AS count_range
    FROM (SELECT count(*) AS n FROM rated GROUP BY {key}) HAVING count(*) > 0""",
)

RATING_COUNT_HISTOGRAMS = f"""{_RATED_CTE},
sizes AS (SELECT 'movie_id' AS dimension, 1000 AS width, count(*) AS n FROM rated GROUP BY movie_id
          UNION ALL SELECT 'user_id', 100, count(*) FROM rated GROUP BY user_id)
SELECT dimension, (n + width // 2 - 1) // width * width AS bin_center, count(*) AS n_groups,
       log10(count(*)) AS log10_groups
FROM sizes GROUP BY 1, 2
"""

RANK_CORRELATIONS = _ALL_ROWS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{x}' AS column_x, '{y}' AS column_y, count(*) AS n,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
    FROM (SELECT rank() OVER (ORDER BY {x}) + count(*) OVER (PARTITION BY {x}) / 2 AS a,
                 rank() OVER (ORDER BY {y}) + count(*) OVER (PARTITION BY {y}) / 2 AS b
          FROM all_rows WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"""
    for x, y in combinations(("user_id", "movie_id", "epoch_s", "year"), 2)
)
