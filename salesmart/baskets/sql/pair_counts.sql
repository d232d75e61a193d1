contents AS (
    SELECT DISTINCT store_id, bill_no, product_code
    FROM (
        -- include functions/valued_lines
    )
    WHERE is_sale AND bill_no IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS baskets FROM contents
), pairs AS (
    SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS baskets_both,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted a
    JOIN counted b USING (store_id, bill_no)
    WHERE a.product_code <> b.product_code
    GROUP BY ALL
), everything AS (
    SELECT count(DISTINCT (store_id, bill_no)) AS all_baskets FROM contents
)
