WITH
-- include ingest/file_rules
SELECT cell[list_position(column_names, 'line_type')] AS line_type, count(*) AS row_count
FROM cells
WHERE line_type IS NOT NULL AND source_file NOT IN (SELECT source_file FROM cells WHERE malformed)
GROUP BY ALL
