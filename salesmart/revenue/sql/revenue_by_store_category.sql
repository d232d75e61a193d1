SELECT store_id, store_name, category_name, round(sum(billed), 2) AS revenue
FROM (
    -- include functions/valued_lines
)
JOIN stores USING (store_id)
JOIN products USING (product_code)
JOIN product_categories USING (category_id)
WHERE month = '2024-10' AND valid_from <= business_date AND business_date < valid_to
GROUP BY ALL
