WITH placed AS (
    SELECT strftime(business_date, 'year=%Y/month=%m/store=') || store_id AS folder FROM lake_lines
)
SELECT 'lake' AS scope, count(DISTINCT folder) AS partitions, count(*) AS row_count FROM placed
UNION ALL
SELECT 'year=2024/month=10/store=S01', count(DISTINCT folder), count(*)
FROM placed
WHERE folder = 'year=2024/month=10/store=S01'
