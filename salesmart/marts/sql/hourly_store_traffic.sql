WITH timed AS (
    SELECT *, min(ts) OVER (PARTITION BY store_id, bill_no) AS opened
    FROM (
        -- include functions/valued_lines
    )
    WHERE bill_no IS NOT NULL
)
SELECT store_id, isodow(opened)::INT AS weekday, hour(opened)::INT AS hour,
       count(DISTINCT bill_no) AS bills, count(*) AS lines, round(sum(net), 2) AS net_revenue
FROM timed
WHERE opened IS NOT NULL
GROUP BY ALL
