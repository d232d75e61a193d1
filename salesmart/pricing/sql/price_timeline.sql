WITH spans AS (
    SELECT DISTINCT product_code, category_id, selling_price,
           greatest(valid_from, effective_from) AS opens, least(valid_to, effective_to) AS closes
    FROM products
    JOIN price_revisions USING (product_sk)
    WHERE valid_from < valid_to AND effective_from < effective_to
      AND selling_price IS NOT NULL AND opens < closes
), marked AS (
    SELECT *, opens > max(closes) OVER (
        PARTITION BY product_code, category_id, selling_price ORDER BY opens, closes
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM spans
), runs AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY product_code, category_id, selling_price ORDER BY opens, closes
    ) AS run
    FROM marked
)
SELECT product_code, category_id, selling_price, min(opens) AS from_date, max(closes) AS to_date
FROM runs
GROUP BY product_code, category_id, selling_price, run
