WITH both_loads AS (
    SELECT store_id, business_date, true AS is_old FROM lake_lines
    UNION ALL
    SELECT store_id, business_date, false FROM (
        -- include operators/first_incoming
    )
)
SELECT year(business_date)::INT AS year, month(business_date)::INT AS month, store_id AS store,
       count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (NOT is_old) AS rows_after,
       CASE WHEN rows_after = 0 THEN 'REMOVED' WHEN rows_before = 0 THEN 'ADDED' ELSE 'REPLACED' END
           AS status
FROM both_loads
GROUP BY 1, 2, 3
