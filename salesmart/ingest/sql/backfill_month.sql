WITH
-- include ingest/file_rules
, both_loads AS (
    SELECT store_id, business_date, true AS is_old FROM lake_lines
    UNION ALL
    SELECT store_id, min(business_date), false
    FROM good_lines
    WHERE strftime(business_date, '%Y-%m') = '2024-10'
    GROUP BY store_id, bill_no, line_no
)
SELECT year(business_date)::INT AS year, month(business_date)::INT AS month, store_id AS store,
       count(*) FILTER (is_old) AS rows_before,
       if(bool_and(is_old), count(*), count(*) FILTER (NOT is_old)) AS rows_after,
       NOT bool_and(is_old) AS replaced
FROM both_loads
GROUP BY ALL
