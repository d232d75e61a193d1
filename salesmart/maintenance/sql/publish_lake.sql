WITH released AS (
    SELECT *, 1 AS release, unnest(['first', 'failed', 'second', 'rolled_back']) AS stage
    FROM lake_lines
    UNION ALL
    SELECT *, 2, 'second' FROM (
        -- include maintenance/late_lines
    )
)
SELECT stage, year(business_date)::INT AS year, month(business_date)::INT AS month,
       store_id AS store, count(*) AS row_count, sum(qty) AS qty_total, max(release) AS sent_in
FROM released
GROUP BY ALL
