WITH last_sales AS (
    SELECT product_code, max(business_date) AS last_sold
    FROM (
        -- include functions/valued_lines
    )
    WHERE is_sale
    GROUP BY ALL
)
SELECT DISTINCT product_code, last_sold, (today - last_sold)::INT AS days_idle
FROM (FROM products, (SELECT max(business_date) AS today FROM lake_lines))
LEFT JOIN last_sales USING (product_code)
WHERE valid_from <= today AND today < valid_to AND (last_sold IS NULL OR days_idle >= 90)
