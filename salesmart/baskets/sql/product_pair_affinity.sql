WITH
-- include baskets/pair_counts
SELECT pairs.*, baskets_both / baskets_a AS confidence_a_to_b,
       baskets_both / baskets_b AS confidence_b_to_a,
       baskets_both * all_baskets / (baskets_a * baskets_b) AS lift
FROM pairs, everything
WHERE product_a < product_b AND baskets_both >= 5
