WITH calendar AS (
    SELECT store_id,
           unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
               AS business_date
    FROM lake_lines
    GROUP BY store_id
), days AS (
    SELECT store_id, business_date, count(net) AS lines, count(DISTINCT bill_no) AS bills,
           coalesce(sum(net), 0) AS total
    FROM calendar
    LEFT JOIN (
        -- include functions/valued_lines
    ) USING (store_id, business_date)
    GROUP BY ALL
)
SELECT store_id, business_date, lines, bills, round(total, 2) AS net_revenue,
       round(sum(total) OVER (PARTITION BY store_id ORDER BY business_date ROWS 6 PRECEDING), 2)
           AS revenue_7d,
       round(sum(total) OVER (PARTITION BY store_id, last_day(business_date) ORDER BY business_date), 2)
           AS month_to_date
FROM days
