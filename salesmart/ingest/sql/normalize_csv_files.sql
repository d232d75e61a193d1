WITH
-- include ingest/file_rules
SELECT * FROM good_lines WHERE source_file ILIKE '%.csv'
