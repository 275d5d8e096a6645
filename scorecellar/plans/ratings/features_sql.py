"""DuckDB reference SQL for testing the row-level rating features."""

from scorecellar.plans.ratings.study_sql import (
    DIMENSIONS,
    with_movie_attributes,
    union_over_keys,
)

RATING_FEATURES = f"""
SELECT rating_id, user_id, movie_id, rating, title, year, genre,
       make_timestamp(CASE WHEN epoch_s BETWEEN 0 AND 253402300799 THEN epoch_s END * 1000000)
           AS rated_at
FROM ({with_movie_attributes("ratings", "true")})
"""

RATING_CATEGORY_LEVELS = f"WITH all_rows AS ({with_movie_attributes('ratings', 'true')})" + union_over_keys(
    DIMENSIONS,
    """
    SELECT '{key}' AS dimension, {key}::VARCHAR AS level, count(*) AS n,
           row_number() OVER (ORDER BY {key}) AS sorted_code,
           row_number() OVER (ORDER BY min(rating_id)) AS first_seen_code
    FROM all_rows WHERE {key} IS NOT NULL GROUP BY {key}""",
)

PROBE_LEVEL_CODES = """
SELECT rating_id, user_code, movie_code
FROM probe_ratings
LEFT JOIN (SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) AS user_code
           FROM ratings WHERE user_id IS NOT NULL) USING (user_id)
LEFT JOIN (SELECT DISTINCT movie_id, dense_rank() OVER (ORDER BY movie_id) AS movie_code
           FROM ratings WHERE movie_id IS NOT NULL) USING (movie_id)
"""

RATINGS_CENTERED = """
SELECT rating_id, avg(y) OVER () AS mu, y - avg(y) OVER () AS deviation
FROM (SELECT rating_id, CASE WHEN isfinite(rating) THEN rating END AS y FROM ratings)
"""


def _mid_rank(column: str) -> str:
    return f"""CASE WHEN {column} IS NOT NULL THEN
        rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2 END"""


RATINGS_MID_RANKS = f"""
SELECT rating_id, {_mid_rank("user_id")} AS user_rank, {_mid_rank("movie_id")} AS movie_rank,
       {_mid_rank("epoch_s")} AS time_rank
FROM ratings
"""

RATINGS_FIRST_ROWS = """
SELECT (row_number() OVER (ORDER BY rating_id))::INTEGER AS position,
       rating_id, user_id, movie_id, rating, epoch_s, title, genres
FROM ratings LEFT JOIN movies USING (movie_id) ORDER BY rating_id LIMIT 6
"""
