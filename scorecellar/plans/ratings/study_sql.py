"""Common table expressions shared by the DuckDB reference SQL for the rating queries.

The reference SQL uses simple row-level logic and is intended for small test tables only.
"""

from collections.abc import Sequence

DIMENSIONS = ("movie_id", "user_id", "genre", "year")

YEAR = r"CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)\z', 1), '') AS INTEGER)"
GENRE = "nullif(split_part(genres, '|', 1), '')"

LOG_GRID = "SELECT i::INT AS grid_index, pow(10, i / 10 - 2) AS lambda_value FROM range(41) t(i)"

DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def with_movie_attributes(table: str, condition: str = "isfinite(rating)") -> str:
    """Build a query adding movie title, year and genre to the rows that match ``condition``."""
    return f"""
        SELECT r.*, title, {YEAR} AS year, {GENRE} AS genre
        FROM {table} r LEFT JOIN movies USING (movie_id) WHERE {condition}"""


def union_over_keys(keys: Sequence[str], template: str) -> str:
    """Substitute each key for ``{key}`` in ``template`` and combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"({template.replace('{key}', key)})" for key in keys)


def _parse_number(field: str) -> str:
    trimmed = f"trim({field}, ' ' || chr(9))"
    value = f"TRY_CAST({trimmed} AS DOUBLE)"
    is_number = (
        f"regexp_full_match({trimmed}, '{DECIMAL_PATTERN}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_number} THEN {value} END"


def _whole(field: str) -> str:
    trimmed = f"trim({field}, ' ' || chr(9))"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+(\.[0-9]*)?')
                     THEN TRY_CAST(split_part({trimmed}, '.', 1) AS BIGINT)
                     ELSE TRY_CAST(trunc({_parse_number(field)}) AS BIGINT) END"""


PARSED_LINES_CTES = f"""
    parsed_ratings AS (
        SELECT line_id, line, len(f) AS n_fields, {_whole("f[1]")} AS user_id,
               {_whole("f[2]")} AS movie_id, {_parse_number("f[3]")} AS rating,
               {_whole("f[4]")} AS epoch_s
        FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines)),
    parsed_movies AS (
        SELECT line, {_whole("f[1]")} AS movie_id, nullif(f[2], '') AS title,
               nullif(f[3], '') AS genres
        FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines)),
    catalogue AS (
        SELECT movie_id, title, genres, {YEAR} AS year, {GENRE} AS genre,
               count(*) OVER (PARTITION BY movie_id) AS n_lines
        FROM parsed_movies WHERE movie_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line) = 1)"""


def effects_model_ctes(
    keys: Sequence[str] = DIMENSIONS, tuned_on: str | None = None
) -> str:
    """Build the ``mean`` and ``<key>_effects`` CTEs, with penalty 5 or tuned on ``probe_ratings``.

    ``tuned_on`` is the baseline column that each stage's effect is added to when evaluating a
    penalty: ``mu`` or ``prediction``. Tuning also defines ``<key>_curve``.
    """
    ctes = [
        "mean AS (SELECT avg(rating) AS mu, count(*) AS n FROM ratings WHERE isfinite(rating))",
        f"train_0 AS (SELECT *, (SELECT mu FROM mean) AS prediction FROM ({with_movie_attributes('ratings')}))",
        f"""probe_0 AS (SELECT *, (SELECT mu FROM mean) AS mu, (SELECT mu FROM mean) AS prediction
                        FROM ({with_movie_attributes("probe_ratings")}))""",
    ]
    for step, key in enumerate(keys):
        ctes.append(f"""{key}_sums AS MATERIALIZED (
            SELECT {key} AS level, count(*) AS n, fsum(rating - prediction) AS residual_sum
            FROM train_{step} GROUP BY 1)""")
        penalty = "5"
        if tuned_on:
            penalty = f"(SELECT lambda_value FROM {key}_curve WHERE chosen)"
            ctes.append(f"""{key}_curve AS MATERIALIZED (
                SELECT *, row_number() OVER (ORDER BY rmse, grid_index) = 1 AS chosen
                FROM (SELECT grid_index, lambda_value, count(rating) AS n_scored,
                             sqrt(favg(pow(base + residual_sum / (n + lambda_value) - rating, 2)))
                                 AS rmse
                      FROM ({LOG_GRID}) LEFT JOIN (
                          SELECT {tuned_on} AS base, rating, n, residual_sum
                          FROM probe_{step} JOIN {key}_sums ON {key} IS NOT DISTINCT FROM level
                          WHERE {tuned_on} IS NOT NULL) ON true
                      GROUP BY ALL))""")
        ctes.append(f"""{key}_effects AS MATERIALIZED (
            SELECT *, residual_sum / (n + {penalty}) AS effect FROM {key}_sums)""")
        for split in ("train", "probe"):
            ctes.append(f"""{split}_{step + 1} AS (
                SELECT r.* REPLACE (prediction + effect AS prediction)
                FROM {split}_{step} r
                LEFT JOIN {key}_effects ON {key} IS NOT DISTINCT FROM level)""")
    return ", ".join(ctes)


def with_predictions(query: str, keys: Sequence[str] = DIMENSIONS) -> str:
    """Extend ``query`` with ``<key>_effect`` and ``<key>_n`` for each key, plus ``prediction``."""
    columns = ", ".join(
        f"e_{key}.effect AS {key}_effect, e_{key}.n AS {key}_n" for key in keys
    )
    effect_sum = " + ".join(f"e_{key}.effect" for key in keys)
    joins = " ".join(
        f"LEFT JOIN {key}_effects e_{key} ON r.{key} IS NOT DISTINCT FROM e_{key}.level"
        for key in keys
    )
    return f"""
        SELECT r.*, {columns}, (SELECT mu FROM mean) + {effect_sum} AS prediction
        FROM ({query}) r {joins}"""
