"""Shared fragments of the DuckDB reference SQL used to test the wine queries.

The reference SQL uses naive row-by-row logic and is intended for small tables only.
"""

from scorecellar.plans.ratings.study_sql import DECIMAL_PATTERN
from scorecellar.plans.wine.study import LONG_TAILED_FEATURES
from scorecellar.sources.tables import MEASUREMENTS

WHITE_INDICATOR = "CASE color WHEN 'white' THEN 1 WHEN 'red' THEN 0 END"

# Aggregate expressions over columns ``a`` and ``b``, or over ``value`` and its group ``mean``.
CORRELATION = "CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END"
SKEWNESS = """CASE WHEN min(value) < max(value)
                   THEN avg(pow(value - mean, 3)) / pow(avg(pow(value - mean, 2)), 1.5) END"""
QUARTILES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3"""


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def log(expr: str) -> str:
    return f"CASE WHEN {expr} = 0 THEN 0 ELSE ln(CASE WHEN isfinite({expr}) AND {expr} > 0 THEN {expr} END) END"


def transformed(name: str) -> str:
    return log(name) if name in LONG_TAILED_FEATURES else finite(name)


def long_form(table: str, logged: bool, row_id: str = "sample_id") -> str:
    """Build a query unpivoting measurements to ``row_id``, ``color``, ``feature`` and ``value``."""
    return " UNION ALL ".join(
        f"""SELECT {row_id} AS row_id, color, '{name}' AS feature,
                   {transformed(name) if logged else finite(name)} AS value FROM {table}"""
        for name in MEASUREMENTS
    )


def with_zscores(long_query: str) -> str:
    """Add the per-feature ``mean`` and ``sd`` and each row's ``z`` score to a long-format query."""
    return f"""
        SELECT *, (value - mean) / sd AS z FROM (
            SELECT *, avg(value) OVER w AS mean,
                   CASE WHEN min(value) OVER w < max(value) OVER w
                        THEN stddev_samp(value) OVER w END AS sd
            FROM ({long_query}) WINDOW w AS (PARTITION BY feature))"""


def skewness_by_feature(long_query: str) -> str:
    return f"""SELECT feature, count(value) AS n, {SKEWNESS} AS skew
               FROM ({with_zscores(long_query)}) GROUP BY feature"""


def pair_features(long_query: str) -> str:
    """Self-join a long-format query into one row per wine and ordered feature pair.

    The values ``a`` and ``b`` are both null if either is missing.
    """
    return f"""
        WITH v AS ({long_query})
        SELECT x.color, x.feature AS feature_x, y.feature AS feature_y,
               CASE WHEN y.value IS NOT NULL THEN x.value END AS a,
               CASE WHEN x.value IS NOT NULL THEN y.value END AS b
        FROM v x JOIN v y USING (row_id)"""


def parse_decimal(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}')
                    THEN {finite(f"TRY_CAST({expr} AS DOUBLE)")} END"""


def parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INT) END"


def _field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


PARSED_LINES = rf"""
    split_lines AS (
        SELECT *, [regexp_replace(trim(f, ' ' || chr(9)), '(?s)^"(.*)"\z', '\1')
                   FOR f IN string_split(line, ';')] AS fields
        FROM wine_lines),
    headers AS (
        SELECT file_name, line_id AS header_id,
               [replace(lower(f), ' ', '_') FOR f IN fields] AS names
        FROM split_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)),
    data_lines AS (
        SELECT * FROM split_lines JOIN headers USING (file_name)
        WHERE line_id > header_id AND trim(line, ' ' || chr(9)) <> ''),
    parsed AS MATERIALIZED (
        SELECT line_id, file_name,
               {", ".join(f"{parse_decimal(_field(name))} AS {name}" for name in MEASUREMENTS)},
               {parse_integer(_field("quality"))} AS quality,
               CASE WHEN ends_with(file_name, 'red.csv') THEN 'red'
                    WHEN ends_with(file_name, 'white.csv') THEN 'white' END AS color
        FROM data_lines)"""
