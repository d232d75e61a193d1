WITH changes AS (
    SELECT i.* EXCLUDE (source_row, received_at),
           CASE WHEN l.store_id IS NULL THEN 'INSERTED' ELSE 'UPDATED' END AS action
    FROM (
        -- include operators/latest_incoming
    ) i
    LEFT JOIN lake_lines l ON
        -- include operators/same_line
    WHERE '' <>
        -- include operators/changed_columns
)
SELECT * FROM changes
UNION ALL
SELECT *, 'UNCHANGED'
FROM lake_lines l
ANTI JOIN changes i ON
    -- include operators/same_line
