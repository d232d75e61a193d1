SELECT l.*, v.product_sk, v.category_id, v.versions
FROM (
    -- include functions/valued_lines
) l,
LATERAL (
    SELECT count(*) AS versions,
           CASE WHEN count(*) = 1 THEN min(product_sk) END AS product_sk,
           CASE WHEN count(*) = 1 THEN min(category_id) END AS category_id
    FROM products p
    WHERE p.product_code = l.product_code
      AND valid_from <= l.business_date AND l.business_date < valid_to
) v
