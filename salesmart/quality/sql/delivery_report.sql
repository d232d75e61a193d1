WITH fates AS (
    SELECT i.*, l.store_id IS NOT NULL AS loaded, row_number() OVER (
        PARTITION BY i.store_id, i.bill_no, i.line_no
        ORDER BY lower(i.source_file), i.source_file, source_row
    ) AS turn
    FROM (SELECT DISTINCT * FROM incoming_lines) i
    LEFT JOIN lake_lines l ON
        -- include operators/same_line
)
SELECT source_file, min(store_id) AS store_id, min(business_date) AS business_date,
       min(received_at) AS received_at,
       (min(received_at)::DATE - min(business_date))::INT AS days_late,
       count(*) AS lines, count(*) FILTER (loaded) AS already_loaded,
       count(*) FILTER (NOT loaded AND turn = 1) AS new_lines,
       count(*) FILTER (NOT loaded AND turn > 1) AS repeated_lines
FROM fates
GROUP BY source_file
