WITH earners AS (
    SELECT product_code, round(sum(net), 2) AS net_revenue
    FROM (
        -- include functions/valued_lines
    )
    WHERE product_code IS NOT NULL
    GROUP BY ALL
    HAVING net_revenue > 0
), ranked AS (
    SELECT *, row_number() OVER league AS position, sum(net_revenue) OVER league AS cumulative_revenue,
           sum(net_revenue) OVER () AS total
    FROM earners
    WINDOW league AS (ORDER BY net_revenue DESC, product_code)
)
SELECT * EXCLUDE (total), CASE
    WHEN (cumulative_revenue - net_revenue) * 100 < total * 80 THEN 'A'
    WHEN (cumulative_revenue - net_revenue) * 100 < total * 95 THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked
