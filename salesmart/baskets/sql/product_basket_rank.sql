WITH RECURSIVE
-- include baskets/pair_counts
, arcs AS MATERIALIZED (
    SELECT product_a, product_b,
           baskets_both / sum(baskets_both) OVER (PARTITION BY product_a) AS share,
           count(DISTINCT product_a) OVER () AS nodes
    FROM pairs
    WHERE baskets_both >= 2
), ranks AS (
    SELECT 0 AS step, product_a AS product_code, count(*) AS links, 1 / min(nodes) AS score
    FROM arcs
    GROUP BY product_a
    UNION ALL
    SELECT step + 1, product_b, count(*), 0.15 / min(nodes) + 0.85 * sum(score * share)
    FROM ranks
    JOIN arcs ON product_code = product_a
    WHERE step < 20
    GROUP BY step, product_b
)
SELECT product_code, links, score FROM ranks WHERE step = 20
