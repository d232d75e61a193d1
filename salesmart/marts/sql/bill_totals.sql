SELECT store_id, bill_no, min(business_date) AS business_date, min(ts) AS first_ts,
       count(*) AS lines, count(DISTINCT product_code) AS products,
       round(sum(if(kind = 'SALE', net, 0)), 2) AS sale_amount,
       round(sum(if(kind = 'RETURN', net, 0)), 2) AS return_amount,
       round(sum(if(kind = 'DISCOUNT', net, 0)), 2) AS discount_amount,
       round(sum(net), 2) AS net_amount
FROM (
    -- include functions/valued_lines
)
WHERE bill_no IS NOT NULL
GROUP BY ALL
