WITH RECURSIVE
-- include baskets/pair_counts
, common AS MATERIALIZED (
    SELECT * FROM counted, everything WHERE baskets >= 5 AND baskets * 2000 >= all_baskets
), found AS (
    SELECT store_id, bill_no, [product_code] AS itemset FROM common
    UNION ALL
    SELECT store_id, bill_no, list_append(found.itemset, product_code)
    FROM found
    JOIN common USING (store_id, bill_no)
    WHERE product_code > found.itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY found.itemset, product_code) >= greatest(5, all_baskets / 2000)
)
SELECT itemset, len(itemset)::INT AS set_size, count(*) AS baskets,
       count(*) / min(all_baskets) AS support
FROM found, everything
WHERE set_size > 1
GROUP BY itemset
