SELECT month,
       round(revenue_inr::DECIMAL(38, 4), 2) AS finance_revenue,
       round(total, 2) AS calculated_revenue,
       calculated_revenue - finance_revenue AS difference,
       if(abs(difference) < 0.01, 'MATCH', 'MISMATCH') AS status
FROM finance_monthly
LEFT JOIN (
    SELECT month, sum(signed) AS total
    FROM (
        -- include functions/valued_lines
    )
    GROUP BY ALL
) USING (month)
