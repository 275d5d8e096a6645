"""DuckDB reference SQL used to test ingestion and validation of the laboratory files."""

from scorecellar.plans.wine.study_sql import PARSED_LINES, parse_decimal, parse_integer

WINE_INGEST = f"WITH {PARSED_LINES} SELECT * EXCLUDE (line_id) FROM parsed"

WINE_LINES_PROBLEMS = f"""
WITH {PARSED_LINES},
places AS (
    SELECT *, unnest(generate_series(1, greatest(len(names), len(fields)))) AS i FROM data_lines),
judged AS (
    SELECT line_id, i::INTEGER AS field_no, file_name, names[i] AS column_name,
           CASE WHEN i > len(fields) THEN 'missing_field'
                WHEN i > len(names) THEN 'extra_field'
                WHEN fields[i] IN ('', 'NA') THEN NULL
                WHEN names[i] = 'quality' AND {parse_integer("fields[i]")} IS NULL THEN 'bad_number'
                WHEN {parse_decimal("fields[i]")} IS NULL THEN 'bad_number' END AS problem,
           fields[i] AS found
    FROM places)
SELECT * FROM judged WHERE problem IS NOT NULL
"""
