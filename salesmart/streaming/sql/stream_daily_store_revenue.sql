SELECT store_id, business_date, count(*) AS lines, count(DISTINCT bill_no) AS bills,
       round(coalesce(sum(
           -- include functions/signed_amount
       ), 0), 2) AS net_revenue
FROM (
    -- include operators/latest_incoming
)
GROUP BY ALL
