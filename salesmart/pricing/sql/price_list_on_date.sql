WITH in_force AS (
    SELECT * FROM price_revisions
    WHERE effective_from <= DATE '2024-10-01' AND DATE '2024-10-01' < effective_to
)
SELECT product_sk, product_code, category_name, count(effective_from) AS revisions,
       min(selling_price) AS lowest_price, max(selling_price) AS highest_price
FROM products
LEFT JOIN product_categories USING (category_id)
LEFT JOIN in_force USING (product_sk)
WHERE valid_from <= DATE '2024-10-01' AND DATE '2024-10-01' < valid_to
GROUP BY ALL
