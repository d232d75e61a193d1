SELECT grouping(month, store_id, category_id)::INT AS level, month, store_id, category_id,
       count(*) AS lines, round(sum(net), 2) AS net_revenue
FROM (
    -- include pricing/versioned_lines
)
GROUP BY CUBE (month, store_id, category_id)
HAVING lines > 0
