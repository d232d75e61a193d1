WITH today AS (
    SELECT product_code, min(category_id) AS category_now
    FROM products, (SELECT max(business_date) AS latest FROM lake_lines)
    WHERE valid_from <= latest AND latest < valid_to
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT month, category_id AS category_then, category_now,
       count(*) AS lines, round(sum(net), 2) AS net_revenue
FROM (
    -- include pricing/versioned_lines
)
LEFT JOIN today USING (product_code)
GROUP BY ALL
