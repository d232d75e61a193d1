WITH facts AS (
    SELECT business_date, inserted, (
        SELECT count(*) FROM products p
        WHERE p.product_code = merged.product_code
          AND valid_from <= business_date AND business_date < valid_to
    ) AS versions
    FROM (
        -- include maintenance/merge_late_lines
    ) merged
), days AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM facts
)
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key, calendar_date,
       count(business_date) AS fact_rows, count(*) FILTER (inserted) AS new_rows,
       count(*) FILTER (versions <> 1) AS unkeyed_rows
FROM days
LEFT JOIN facts ON business_date = calendar_date
GROUP BY ALL
