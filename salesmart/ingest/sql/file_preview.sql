WITH
-- include ingest/file_rules
SELECT * FROM good_lines WHERE source_row <= 3
