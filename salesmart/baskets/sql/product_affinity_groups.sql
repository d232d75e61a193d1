WITH RECURSIVE
-- include baskets/pair_counts
, strong AS (
    SELECT product_a, product_b FROM pairs
    WHERE baskets_both >= 3 AND 10 * baskets_both >= baskets_a + baskets_b - baskets_both
), reach AS (
    SELECT product_code, product_code AS other FROM contents
    UNION
    SELECT product_code, product_b FROM reach JOIN strong ON other = product_a
)
SELECT product_code, min(other) AS group_code, count(*) AS group_size, count(product_b) AS links
FROM reach
LEFT JOIN strong ON product_code = product_a AND other = product_b
GROUP BY ALL
