SELECT *, 2024 AS year, 10 AS month, store_id AS store
FROM lake_lines
WHERE strftime(business_date, '%Y-%m') = '2024-10' AND store_id = 'S01'
