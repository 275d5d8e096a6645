"""DuckDB reference SQL for testing the wine distribution and correlation queries."""

from scorecellar.plans.wine.study_sql import (
    CORRELATION,
    QUARTILES,
    log,
    long_form,
    pair_features,
    skewness_by_feature,
    with_zscores,
)

_RAW_VALUES = long_form("wines", logged=False)
_LOG_VALUES = long_form("wines", logged=True)
_VALUES_BY_COLOR = f"""
    SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi FROM ({_LOG_VALUES})
    WHERE color IN ('red', 'white') AND value IS NOT NULL WINDOW w AS (PARTITION BY feature)"""


def _box_stats_query(values_query: str, group_by: str) -> str:
    return f"""
    WITH v AS ({values_query}),
    fenced AS (
        SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 AS low,
               value > q3 + 1.5 * (q3 - q1) + 1e-9 AS high
        FROM v JOIN (SELECT {group_by}, {QUARTILES} FROM v GROUP BY ALL) USING ({group_by}))
    SELECT {group_by}, count(*) AS n, q1, median, q3,
           min(value) FILTER (NOT low) AS whisker_low, max(value) FILTER (NOT high) AS whisker_high,
           count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high
    FROM fenced GROUP BY ALL"""


WINE_FIRST_ROWS = """
SELECT (row_number() OVER (ORDER BY sample_id))::INTEGER AS position, *
FROM wines ORDER BY sample_id LIMIT 6
"""

WINE_NUMERIC_SUMMARY = f"""
SELECT feature, n, n_missing, min_value, q1, median, mean, q3, max_value
FROM (SELECT feature, count(value) AS n, count(*) - count(value) AS n_missing, {QUARTILES},
             min(value) AS min_value, avg(value) AS mean, max(value) AS max_value
      FROM ({_RAW_VALUES} UNION ALL SELECT sample_id, color, 'quality', quality FROM wines)
      GROUP BY feature)
"""

WINE_CLASS_COUNTS = """
SELECT 'color' AS dimension, color AS level, count(*) AS n FROM wines GROUP BY color
UNION ALL SELECT 'quality', quality::VARCHAR, count(*) FROM wines GROUP BY quality
"""

WINE_SKEW_SCREEN = f"""
SELECT feature, raw.n AS n_before, raw.skew AS skew_before,
       logged.n AS n_after, logged.skew AS skew_after
FROM ({skewness_by_feature(_RAW_VALUES)}) raw
JOIN ({skewness_by_feature(f"SELECT feature, {log('value')} AS value FROM ({_RAW_VALUES})")}) logged USING (feature)
WHERE abs(raw.skew) > 1
"""

WINE_BOX_STATS = _box_stats_query(
    f"""SELECT 'raw' AS stage, feature, z AS value FROM ({with_zscores(_RAW_VALUES)}) WHERE z IS NOT NULL
        UNION ALL SELECT 'logged', feature, z FROM ({with_zscores(_LOG_VALUES)}) WHERE z IS NOT NULL""",
    "stage, feature",
)

WINE_BOX_STATS_BY_COLOR = _box_stats_query(_VALUES_BY_COLOR, "feature, color")

WINE_HISTOGRAMS_BY_COLOR = f"""
SELECT feature, color, bin, lo + bin * ((hi - lo) / 29) AS bin_center, count(*) AS n
FROM (SELECT *, CASE WHEN hi = lo THEN 0
                     ELSE ceil((value - lo) / ((hi - lo) / 29) - 0.5 - 1e-9) END::INTEGER AS bin
      FROM ({_VALUES_BY_COLOR}))
GROUP BY ALL
"""

EXACT_DENSITIES = f"""
WITH v AS ({_VALUES_BY_COLOR}),
curves AS (
    SELECT feature, color, lo, hi, count(*) AS n, stddev_samp(value) AS sd, {QUARTILES}
    FROM v GROUP BY ALL HAVING min(value) < max(value)),
grid AS (
    SELECT feature, color, i::INTEGER AS grid_index, lo + i * (hi - lo) / 511 AS x,
           0.9 * CASE WHEN q3 > q1 THEN least(sd, (q3 - q1) / 1.34) ELSE sd END * pow(n, -0.2)
               AS bandwidth
    FROM curves, range(512) t(i))
SELECT feature, color, grid_index, x, bandwidth,
       avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN v USING (feature, color) GROUP BY ALL
"""

_BINNED_VALUES = f"""
    SELECT row_id, color, feature,
           CASE WHEN hi = lo THEN 0
                ELSE least(floor(30 * (value - lo) / (hi - lo) + 1e-9), 29) END::INTEGER AS value
    FROM ({_VALUES_BY_COLOR})"""

WINE_PAIR_BINS = f"""
SELECT feature_x, feature_y, color, a AS bin_x, b AS bin_y, count(*) AS n
FROM ({pair_features(_BINNED_VALUES)}) WHERE feature_x < feature_y GROUP BY ALL
"""

WINE_PEARSON_MATRIX = f"""
SELECT feature_x, feature_y, count(a) AS n, {CORRELATION} AS r
FROM ({pair_features(_LOG_VALUES)}) GROUP BY 1, 2
"""

CORRELATIONS_BY_COLOR = f"""
SELECT feature_x, feature_y, scope, count(a) AS n, {CORRELATION} AS r
FROM (SELECT feature_x, feature_y, scope, CASE WHEN scope IN ('all', color) THEN a END AS a,
             CASE WHEN scope IN ('all', color) THEN b END AS b
      FROM ({pair_features(_LOG_VALUES)}), (VALUES ('all'), ('red'), ('white')) t(scope)
      WHERE feature_x < feature_y)
GROUP BY 1, 2, 3
"""

WINE_CORRELATED_PAIRS = f"""
WITH pairs AS (SELECT * FROM ({pair_features(_LOG_VALUES)}) WHERE feature_x < feature_y AND a IS NOT NULL),
ranks AS (
    SELECT feature_x, feature_y,
           rank() OVER (PARTITION BY feature_x, feature_y ORDER BY p.a)
               + count(*) OVER (PARTITION BY feature_x, feature_y, p.a) / 2 AS a,
           rank() OVER (PARTITION BY feature_x, feature_y ORDER BY p.b)
               + count(*) OVER (PARTITION BY feature_x, feature_y, p.b) / 2 AS b
    FROM pairs p)
SELECT *
FROM (SELECT feature_x, feature_y, count(*) AS n, {CORRELATION} AS pearson FROM pairs GROUP BY 1, 2)
JOIN (SELECT feature_x, feature_y, {CORRELATION} AS spearman FROM ranks GROUP BY 1, 2)
    USING (feature_x, feature_y)
WHERE abs(pearson) > 0.6 OR abs(spearman) > 0.6
"""

WINE_ZSCORES = (
    f"SELECT row_id AS sample_id, feature, value, z FROM ({with_zscores(_RAW_VALUES)})"
)

WINE_OUTLIER_SAMPLES = f"""
SELECT row_id AS sample_id, count(*)::INTEGER AS n_outlying,
       first(feature ORDER BY abs(z) DESC, feature) AS worst_feature,
       first(z ORDER BY abs(z) DESC, feature) AS worst_z
FROM ({with_zscores(_LOG_VALUES)}) WHERE abs(z) > 3 GROUP BY row_id
"""
