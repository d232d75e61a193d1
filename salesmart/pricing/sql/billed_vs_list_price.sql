WITH compared AS (
    SELECT month, store_id, qty::DECIMAL(19, 3) * (unit_price - list_price) AS excess
    FROM (
        -- include functions/valued_lines
    ) l,
    LATERAL (
        -- include pricing/list_price_of_line
    )
    WHERE is_sale AND excess IS NOT NULL
)
SELECT month, store_id, count(*) AS lines_compared,
       count(*) FILTER (excess < 0) AS lines_below, count(*) FILTER (excess > 0) AS lines_above,
       round(sum(greatest(-excess, 0)), 2) AS undercharged,
       round(sum(greatest(excess, 0)), 2) AS overcharged
FROM compared
GROUP BY ALL
