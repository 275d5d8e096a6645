"""DuckDB reference SQL used to test k-NN voting against a brute-force search."""

from scorecellar.plans.wine.study_sql import WHITE_INDICATOR, transformed
from scorecellar.sources.tables import MEASUREMENTS

_PREDICTORS = {name: transformed(name) for name in MEASUREMENTS} | {
    "white": WHITE_INDICATOR
}


def _complete_rows_query(table: str) -> str:
    columns = ", ".join(f"{expr} AS {name}" for name, expr in _PREDICTORS.items())
    return f"""SELECT * FROM (SELECT sample_id, quality, {columns} FROM {table})
               WHERE {" + ".join(_PREDICTORS)} IS NOT NULL"""


def _knn_vote_query(k_values: str, scaled: bool) -> str:
    """Build a query predicting quality for each complete test row and each k in ``k_values``."""
    scale_factors = ", ".join(
        (
            f"CASE WHEN min({name}) < max({name}) THEN stddev_samp({name}) END AS {name}"
            if scaled
            else f"max(1) AS {name}"
        )
        for name in _PREDICTORS
    )
    squared_distance = " + ".join(
        f"coalesce(pow((p.{n} - t.{n}) / u.{n}, 2), 0)" for n in _PREDICTORS
    )
    return f"""
    WITH train AS MATERIALIZED ({_complete_rows_query("wines")} AND quality IS NOT NULL),
    distances AS MATERIALIZED (
        SELECT p.sample_id, p.quality AS actual, t.quality, sqrt({squared_distance}) AS distance
        FROM ({_complete_rows_query("probe_wines")}) p, train t, (SELECT {scale_factors} FROM train) u),
    reach AS (
        SELECT sample_id, k, nearest[least(k, len(nearest))] * (1 + 1e-9) AS radius
        FROM (SELECT sample_id, min(distance, 25) AS nearest FROM distances GROUP BY sample_id),
             unnest({k_values}) ks(k))
    SELECT sample_id, k, actual, quality AS prediction, count(*) AS n_votes,
           (sum(count(*)) OVER (PARTITION BY sample_id, k))::BIGINT AS n_voters
    FROM distances JOIN reach USING (sample_id) WHERE distance <= radius
    GROUP BY sample_id, k, actual, quality
    QUALIFY row_number() OVER (PARTITION BY sample_id, k ORDER BY count(*) DESC, quality) = 1"""


WINE_KNN_PREDICT = f"""
SELECT sample_id, prediction, n_voters, n_votes
FROM probe_wines LEFT JOIN ({_knn_vote_query("[7]", scaled=False)}) USING (sample_id)
"""

WINE_KNN_SCALING_COMPARISON = " UNION ALL ".join(f"""
    SELECT *, n_correct / nullif(n_scored, 0) AS accuracy FROM (
        SELECT '{scaling}' AS scaling, k::INTEGER AS k,
               (SELECT count(quality) FROM ({_complete_rows_query("probe_wines")})) AS n_scored,
               count(*) FILTER (prediction = actual) AS n_correct
        FROM range(5, 26, 2) ks(k)
        LEFT JOIN ({_knn_vote_query("range(5, 26, 2)", scaled=scaling == "sd")}) USING (k)
        GROUP BY k)""" for scaling in ("none", "sd"))
