SELECT CASE WHEN count(*) = 1 THEN min(selling_price) END AS list_price
FROM products p
JOIN price_revisions USING (product_sk)
WHERE p.product_code = l.product_code
  AND valid_from <= l.business_date AND l.business_date < valid_to
  AND effective_from <= l.business_date AND l.business_date < effective_to
