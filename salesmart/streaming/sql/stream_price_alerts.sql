SELECT DISTINCT source_file, source_row, store_id, bill_no, line_no, business_date, product_code,
       unit_price, list_price, if(unit_price < list_price, 'UNDER', 'OVER') AS direction
FROM incoming_lines l,
LATERAL (
    -- include pricing/list_price_of_line
)
WHERE upper(line_type) = 'SALE' AND list_price > 0 AND abs(unit_price - list_price) * 5 > list_price
