SELECT source_file, CASE
    WHEN header IS NULL THEN 'empty_file'
    WHEN source_file IN (SELECT source_file FROM cells WHERE malformed) THEN 'malformed_row'
    WHEN NOT list_contains(written_names, 'line_type') THEN 'missing_line_type'
END AS error
FROM files
WHERE format = 'csv'
