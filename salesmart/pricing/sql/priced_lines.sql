SELECT store_id, bill_no, line_no, business_date, product_code, qty, unit_price,
       product_sk, category_name, selling_price,
       (qty::DECIMAL(19, 3) * selling_price)::DECIMAL(27, 7) AS list_amount
FROM lake_lines
JOIN products USING (product_code)
JOIN price_revisions USING (product_sk)
LEFT JOIN product_categories USING (category_id)
WHERE valid_from <= business_date AND business_date < valid_to
  AND effective_from <= business_date AND business_date < effective_to
