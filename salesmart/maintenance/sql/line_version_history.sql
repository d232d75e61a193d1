WITH starts AS (
    SELECT *, (business_date, ts, product_code, qty, unit_price, line_type) AS content
    FROM (FROM lake_lines UNION ALL BY NAME FROM incoming_lines)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY store_id, bill_no, line_no
        ORDER BY received_at NULLS FIRST, lower(source_file), source_file, source_row
    )
)
SELECT * EXCLUDE (content, source_row, received_at),
       (row_number() OVER arrival)::INT AS version_no,
       received_at AS known_from,
       lead(received_at) OVER arrival AS known_to
FROM starts
WINDOW arrival AS (
    PARTITION BY store_id, bill_no, line_no
    ORDER BY received_at NULLS FIRST, lower(source_file), source_file, source_row
)
