WITH
-- include ingest/file_rules
, errors AS (
    -- include ingest/raw_errors
), raw_rows AS (
    SELECT error, cell[list_position(written_names, 'line_type')] AS line_type
    FROM cells
    JOIN errors USING (source_file)
)
SELECT 'line_type' AS metric, line_type, count(*) AS value
FROM raw_rows
WHERE error IS NULL AND line_type IS NOT NULL
GROUP BY line_type
UNION ALL SELECT 'csv_files', NULL, count(*) FROM errors
UNION ALL SELECT 'files_with_errors', NULL, count(error) FROM errors
UNION ALL SELECT 'total_rows', NULL, count(*) FROM raw_rows WHERE error IS DISTINCT FROM 'malformed_row'
