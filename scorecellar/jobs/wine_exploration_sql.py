"""DuckDB reference SQL that summarises the raw wine lab files, giving expected test results."""

from scorecellar.plans.wine.study_sql import (
    CORRELATION,
    PARSED_LINES,
    QUARTILES,
    long_form,
    pair_features,
    skewness_by_feature,
)

_RAW_LONG_FORM = long_form("parsed", logged=False, row_id="line_id")
_LOG_LONG_FORM = long_form("parsed", logged=True, row_id="line_id")

WINE_EXPLORATION_JOB = f"""
WITH {PARSED_LINES},
summary AS (
    SELECT feature, count(value) AS n, count(*) - count(value) AS n_missing, {QUARTILES},
           min(value) AS min_value, avg(value) AS mean, max(value) AS max_value
    FROM ({_RAW_LONG_FORM}) GROUP BY feature),
closest AS (
    SELECT feature_x AS feature, feature_y AS closest_feature, {CORRELATION} AS closest_r
    FROM ({pair_features(_LOG_LONG_FORM)}) WHERE feature_x <> feature_y GROUP BY 1, 2 HAVING closest_r IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feature_x ORDER BY abs(closest_r) DESC, feature_y) = 1)
SELECT feature, summary.n, n_missing, min_value, q1, median, mean, q3, max_value,
       raw.skew AS skew_before, logged.skew AS skew_after, closest_feature, closest_r
FROM summary JOIN ({skewness_by_feature(_RAW_LONG_FORM)}) raw USING (feature) JOIN ({skewness_by_feature(_LOG_LONG_FORM)}) logged USING (feature)
LEFT JOIN closest USING (feature)
"""
