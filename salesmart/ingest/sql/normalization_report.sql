WITH
-- include ingest/file_rules
, types AS (
    SELECT source_file, line_type, count(*) AS n FROM good_lines GROUP BY ALL
)
SELECT source_file, layout, if(reason IS NULL, 'SUCCESS', 'FAILED') AS status, reason,
       if(reason IS NULL, coalesce(sum(n), 0), NULL)::BIGINT AS row_count,
       if(reason IS NULL, coalesce(string_agg(line_type || '=' || n, '|' ORDER BY line_type), ''), NULL)
           AS line_types
FROM verdicts
LEFT JOIN types USING (source_file)
GROUP BY source_file, layout, reason
