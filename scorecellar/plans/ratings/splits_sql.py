"""DuckDB reference SQL for testing the splits that do not use random sampling."""

_COLUMNS = "rating_id, user_id, movie_id, rating"


def _key_exists_in(key: str, table: str) -> str:
    return f"EXISTS (SELECT 1 FROM {table} other WHERE other.{key} IS NOT DISTINCT FROM own.{key})"


HOLDOUT_COLD_ROW_RETURN = f"""
SELECT 'ratings' AS source, {_COLUMNS}, 'train' AS subset FROM ratings
UNION ALL
SELECT 'probe_ratings', {_COLUMNS},
       CASE WHEN {_key_exists_in("user_id", "ratings")} AND {_key_exists_in("movie_id", "ratings")}
            THEN 'holdout' ELSE 'train' END
FROM probe_ratings own
"""

RATINGS_SHARED_USER_TRIM = f"""
SELECT 'ratings' AS source, {_COLUMNS} FROM ratings own WHERE {_key_exists_in("user_id", "probe_ratings")}
UNION ALL
SELECT 'probe_ratings', {_COLUMNS} FROM probe_ratings own WHERE {_key_exists_in("user_id", "ratings")}
"""
