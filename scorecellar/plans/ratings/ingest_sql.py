"""DuckDB reference SQL for testing rating and movie ingestion and the quarantine of invalid lines."""

from scorecellar.plans.ratings.study_sql import PARSED_LINES_CTES

RATINGS_INGEST = f"""
WITH {PARSED_LINES_CTES}
SELECT user_id, movie_id, rating, epoch_s, title, genres
FROM parsed_ratings LEFT JOIN catalogue USING (movie_id)
"""

MOVIES_INGEST = f"WITH {PARSED_LINES_CTES} SELECT * FROM catalogue"

RATING_LINES_QUARANTINE = f"""
WITH {PARSED_LINES_CTES}, checked AS (
    SELECT line_id, line,
           CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN n_fields <> 4 THEN 'field_count'
                WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR epoch_s IS NULL
                    THEN 'bad_number'
                WHEN rating NOT IN (SELECT i / 2 FROM range(1, 11) t(i)) THEN 'off_scale'
                WHEN movie_id NOT IN (SELECT movie_id FROM catalogue) THEN 'unknown_movie'
           END AS fault
    FROM parsed_ratings)
SELECT * FROM checked WHERE fault IS NOT NULL
"""
