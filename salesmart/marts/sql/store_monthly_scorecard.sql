WITH months AS (
    SELECT month, store_id, count(DISTINCT bill_no) AS bills,
           round(sum(if(kind = 'SALE', net, 0)), 2) AS sale_amount,
           round(sum(if(kind = 'RETURN', net, 0)), 2) AS return_amount,
           round(sum(if(kind = 'DISCOUNT', net, 0)), 2) AS discount_amount,
           round(sum(net), 2) AS net_revenue
    FROM (
        -- include functions/valued_lines
    )
    GROUP BY ALL
)
SELECT m.*, (rank() OVER (PARTITION BY m.month ORDER BY m.net_revenue DESC))::INT AS revenue_rank,
       m.net_revenue - p.net_revenue AS revenue_change
FROM months m
LEFT JOIN months p
    ON p.store_id = m.store_id AND p.month = strftime((m.month || '-01')::DATE - 1, '%Y-%m')
