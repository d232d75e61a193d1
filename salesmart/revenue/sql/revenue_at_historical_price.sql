SELECT label, round(sum(list_amount), 2) AS revenue_at_historical_price
FROM (VALUES ('MARCH 2024', '2024-03'), ('NOVEMBER 2024', '2024-11')) periods (label, month)
LEFT JOIN (
    -- include pricing/priced_lines
) ON strftime(business_date, '%Y-%m') = month
GROUP BY ALL
