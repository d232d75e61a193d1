SELECT month, category_id,
       (row_number() OVER (
           PARTITION BY month, category_id ORDER BY round(sum(net), 2) DESC, product_code
       ))::INT AS position,
       product_code, count(*) AS lines, round(sum(net), 2) AS net_revenue
FROM (
    -- include pricing/versioned_lines
)
WHERE category_id IS NOT NULL
GROUP BY month, category_id, product_code
QUALIFY position <= 10
