WITH weekly AS (
    SELECT product_code, sum(qty)::DOUBLE AS units, sum(billed)::DOUBLE / units AS price
    FROM (
        -- include functions/valued_lines
    )
    WHERE is_sale AND unit_price > 0
    GROUP BY product_code, date_trunc('week', business_date)
)
SELECT product_code, count(*) AS weeks,
       regr_slope(ln(units), ln(price)) AS elasticity,
       regr_intercept(ln(units), ln(price)) AS intercept
FROM weekly
GROUP BY ALL
HAVING weeks >= 8 AND round(max(price) / min(price), 13) >= 1.02
