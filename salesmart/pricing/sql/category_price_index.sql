WITH sales AS (
    SELECT *, (
        SELECT any_value(category_id) FROM products AS p
        WHERE p.product_code = l.product_code
            AND valid_from <= business_date AND business_date < valid_to
        HAVING count(*) = 1
    ) AS category_id
    FROM lake_lines AS l
    WHERE upper(line_type) = 'SALE' AND qty > 0 AND unit_price > 0
), monthly AS (
    SELECT category_id, product_code, date_trunc('month', business_date) AS first_day,
           sum(qty)::DOUBLE AS units, sum(qty::DOUBLE * unit_price::DOUBLE) / units AS price
    FROM sales
    WHERE category_id IS NOT NULL
    GROUP BY 1, 2, 3
), links AS (
    SELECT m.category_id, strftime(m.first_day, '%Y-%m') AS month,
           count(b.price) AS matched_products,
           coalesce(sqrt(
               sum(m.price * b.units) / sum(b.price * b.units)
               * sum(m.price * m.units) FILTER (b.price IS NOT NULL) / sum(b.price * m.units)
           ), 1) AS link
    FROM monthly AS m
    LEFT JOIN monthly AS b
        ON b.category_id = m.category_id AND b.product_code = m.product_code
        AND b.first_day + INTERVAL 1 MONTH = m.first_day
    GROUP BY 1, 2
)
SELECT *, 100 * product(link) OVER (PARTITION BY category_id ORDER BY month) AS price_index
FROM links
