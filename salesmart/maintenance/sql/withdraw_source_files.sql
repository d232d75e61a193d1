WITH merged AS (
    FROM lake_lines
    UNION ALL
    FROM (
        -- include maintenance/late_lines
    )
), withdrawn AS (
    SELECT source_file FROM incoming_lines
    WHERE received_at >= '2025-01-08' AND received_at < '2025-01-15'
), removed AS (
    FROM merged WHERE source_file IN (FROM withdrawn)
)
SELECT *, false AS restored FROM merged WHERE source_file NOT IN (FROM withdrawn)
UNION ALL
SELECT * EXCLUDE (source_row, received_at), true
FROM incoming_lines AS i
WHERE source_file NOT IN (FROM withdrawn) AND EXISTS (
    FROM removed AS r
    WHERE r.store_id = i.store_id
        AND r.bill_no IS NOT DISTINCT FROM i.bill_no
        AND r.line_no IS NOT DISTINCT FROM i.line_no
)
QUALIFY row_number() OVER (
    PARTITION BY store_id, bill_no, line_no ORDER BY lower(source_file), source_file, source_row
) = 1
