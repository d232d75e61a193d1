WITH
-- include ingest/file_rules
SELECT source_file, source_row, if(malformed, 'malformed_row', 'bad_value') AS reason, bad_column,
       raw_text
FROM csv_rows
WHERE malformed OR bad_column IS NOT NULL
