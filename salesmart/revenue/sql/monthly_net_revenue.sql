SELECT month, round(sum(signed), 2) AS calculated_revenue
FROM (
    -- include functions/valued_lines
)
GROUP BY ALL
