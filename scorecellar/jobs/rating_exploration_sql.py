"""DuckDB reference SQL that profiles the raw rating lines, giving expected results for tests."""

from scorecellar.plans.ratings.study_sql import (
    DIMENSIONS,
    PARSED_LINES_CTES,
    union_over_keys,
)

RATING_EXPLORATION_JOB = f"""
WITH {PARSED_LINES_CTES},
rated AS (
    SELECT * FROM parsed_ratings LEFT JOIN catalogue USING (movie_id) WHERE rating IS NOT NULL)
""" + union_over_keys(
    DIMENSIONS,
    """
    SELECT '{key}' AS dimension, {key}::VARCHAR AS level, count(*) AS n,
           avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
           row_number() OVER (ORDER BY count(*) DESC, {key}) AS count_rank
    FROM rated GROUP BY {key}""",
)
