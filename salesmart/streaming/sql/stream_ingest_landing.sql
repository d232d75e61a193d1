WITH
-- include ingest/file_rules
SELECT * FROM kept_lines
