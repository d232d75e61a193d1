WITH counted AS (
    SELECT *, (
        SELECT count(selling_price) FROM price_revisions r
        WHERE r.product_sk = v.product_sk
          AND effective_from <= business_date AND business_date < effective_to
    ) AS prices
    FROM (
        -- include pricing/versioned_lines
    ) v
), judged AS (
    SELECT *, CASE
        WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
        WHEN product_code IS NULL THEN 'no_code'
        WHEN product_code NOT IN (SELECT product_code FROM products) THEN 'unknown_product'
        WHEN versions = 0 THEN 'no_version'
        WHEN versions > 1 THEN 'several_versions'
        WHEN (category_id IN (SELECT category_id FROM product_categories)) IS NOT TRUE
            THEN 'unknown_category'
        WHEN prices = 0 THEN 'no_price'
        WHEN prices > 1 THEN 'several_prices'
    END AS reason
    FROM counted
)
SELECT reason, product_code, count(*) AS lines, min(business_date) AS first_date,
       max(business_date) AS last_date, round(sum(coalesce(billed, 0)), 2) AS billed_amount
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
