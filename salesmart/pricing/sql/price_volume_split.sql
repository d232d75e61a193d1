WITH totals AS (
    SELECT product_code,
           coalesce(sum(qty) FILTER (month = '2024-03'), 0) AS units_before,
           coalesce(sum(qty) FILTER (month = '2024-11'), 0) AS units_after,
           round(coalesce(sum(billed) FILTER (month = '2024-03'), 0), 2) AS revenue_before,
           round(coalesce(sum(billed) FILTER (month = '2024-11'), 0), 2) AS revenue_after
    FROM (
        -- include functions/valued_lines
    )
    WHERE is_sale AND unit_price IS NOT NULL AND month IN ('2024-03', '2024-11')
    GROUP BY ALL
), fractions AS (
    SELECT *,
           (revenue_before * 100)::HUGEINT * ((units_after - units_before) * 1000)::HUGEINT AS top,
           (units_before * 1000)::HUGEINT AS bottom
    FROM totals
)
SELECT * EXCLUDE (top, bottom),
       CASE WHEN bottom = 0 THEN revenue_after
            ELSE (sign(top) * ((2 * abs(top) + bottom) // (2 * bottom)))::DECIMAL(35, 0) * 0.01
       END AS volume_effect,
       revenue_after - revenue_before - volume_effect AS price_effect
FROM fractions
