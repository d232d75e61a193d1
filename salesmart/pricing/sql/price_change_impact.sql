WITH changes AS (
    SELECT DISTINCT product_sk, n.effective_from AS change_date,
           o.selling_price AS old_price, n.selling_price AS new_price, product_code
    FROM products
    JOIN price_revisions o USING (product_sk)
    JOIN price_revisions n USING (product_sk)
    WHERE o.effective_from < o.effective_to AND n.effective_from < n.effective_to
      AND o.effective_to = n.effective_from AND o.selling_price <> n.selling_price
      AND change_date - 14 >= (SELECT min(business_date) FROM lake_lines)
      AND change_date + 13 <= (SELECT max(business_date) FROM lake_lines)
), sales AS (
    -- include functions/valued_lines
    WHERE is_sale
)
SELECT changes.*,
       coalesce(sum(qty) FILTER (business_date - change_date BETWEEN -14 AND -1), 0) AS units_before,
       coalesce(sum(qty) FILTER (business_date - change_date BETWEEN 0 AND 13), 0) AS units_after
FROM changes
LEFT JOIN sales USING (product_code)
GROUP BY ALL
