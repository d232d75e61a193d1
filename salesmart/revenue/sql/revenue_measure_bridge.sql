WITH matched AS (
    SELECT month, kind, net, coalesce(billed, 0) AS amount, (
        SELECT count(*)
        FROM products p
        JOIN product_categories USING (category_id)
        WHERE p.product_code = l.product_code
          AND valid_from <= business_date AND business_date < valid_to
    ) * (store_id IN (SELECT store_id FROM stores))::INT AS matches
    FROM (
        -- include functions/valued_lines
    ) l
)
SELECT month,
       round(sum(net), 2) AS net_revenue,
       round(sum(if(kind = 'DISCOUNT', amount - net, 0)), 2) AS discount_sign_effect,
       round(sum(if(kind = 'DISCOUNT', 0, amount - net)), 2) AS other_type_effect,
       round(sum(amount), 2) AS billed_revenue,
       round(sum(if(matches = 0, amount, 0)), 2) AS dropped_amount,
       round(sum(amount * greatest(matches - 1, 0)), 2) AS multiplied_amount,
       round(sum(amount * matches), 2) AS reported_revenue
FROM matched
GROUP BY ALL
