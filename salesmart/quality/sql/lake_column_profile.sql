WITH cells AS (
    FROM (SELECT strftime(business_date, '%Y-%m') AS month, COLUMNS(*)::VARCHAR FROM lake_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        store_id, business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type,
        source_file
    ))
), counted AS (
    SELECT month, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT month, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       count(cell) AS distinct_count, max(if(cell IS NULL, 0, n)) AS top_count
FROM counted
GROUP BY ALL
