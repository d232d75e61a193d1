WITH
-- include ingest/file_rules
SELECT *, row_number() OVER (ORDER BY lower(source_file), source_file) AS error_no
FROM (
    -- include ingest/raw_errors
)
WHERE error IS NOT NULL
