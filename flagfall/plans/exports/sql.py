"""DuckDB SQL equivalents of the export validation checks."""

from flagfall.functions.sql import TRIP_COLUMN_NAMES, split_csv_record, to_snake_case

# CTE with the raw and normalized header of each file.
HEADERS = f"""
headers AS (
    SELECT file_id, line_text AS header_text,
           {split_csv_record("regexp_replace(line_text, '^' || chr(65279), '')")} AS raw_names,
           [{to_snake_case("name")} FOR name IN raw_names] AS clean_names
    FROM export_lines WHERE line_no = 0
)
"""

HEADER_REPORT = f"""
WITH {HEADERS},
names AS (
    SELECT file_id, generate_subscripts(raw_names, 1)::INTEGER AS column_no,
           unnest(raw_names) AS raw_name, unnest(clean_names) AS clean_name
    FROM headers
)
SELECT *, CASE WHEN clean_name = '' THEN 'empty'
               WHEN count(*) OVER (PARTITION BY file_id, clean_name) > 1 THEN 'collision'
               WHEN list_contains({TRIP_COLUMN_NAMES}, clean_name) THEN 'ok'
               ELSE 'unknown' END AS status
FROM names
UNION ALL
SELECT file_id, NULL, NULL, wanted, 'missing'
FROM (SELECT file_id, clean_names, unnest({TRIP_COLUMN_NAMES}) AS wanted FROM headers)
WHERE NOT list_contains(clean_names, wanted)
"""

RECORD_SHAPES = f"""
WITH {HEADERS},
records AS (
    SELECT file_id, header_text, len(raw_names)::INTEGER AS header_cells, line_text,
           line_no <> 0 AND line_text = '' AS is_empty,
           line_no <> 0 AND line_text <> '' AS is_data, len({split_csv_record("line_text")}) AS width
    FROM export_lines JOIN headers USING (file_id)
)
SELECT file_id, header_cells,
       count(*) FILTER (is_data) AS data_records,
       count(*) FILTER (is_empty) AS empty_records,
       count(*) FILTER (is_data AND width < header_cells) AS short_records,
       count(*) FILTER (is_data AND width > header_cells) AS long_records,
       count(*) FILTER (is_data AND contains(line_text, chr(10))) AS multiline_records,
       count(*) FILTER (is_data AND line_text = header_text) AS header_copies,
       data_records - count(DISTINCT line_text) FILTER (is_data) AS repeated_records
FROM records GROUP BY file_id, header_cells
"""
