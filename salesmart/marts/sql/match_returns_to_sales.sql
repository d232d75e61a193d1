WITH lines AS (
    -- include functions/valued_lines
)
SELECT r.store_id, r.bill_no, r.line_no, r.product_code, r.ts, r.unit_price,
       s.bill_no AS sale_bill_no, s.line_no AS sale_line_no, s.ts AS sale_ts,
       s.unit_price AS sale_unit_price,
       CASE WHEN s.ts IS NULL THEN 'NO_SALE' WHEN r.unit_price > s.unit_price THEN 'OVERPAID'
            ELSE 'MATCHED' END AS status
FROM (FROM lines WHERE kind = 'RETURN') r
LEFT JOIN (FROM lines WHERE is_sale) s
    ON s.store_id = r.store_id AND s.product_code = r.product_code
   AND s.ts < r.ts AND s.ts >= r.ts - INTERVAL 720 HOUR
QUALIFY row_number() OVER (
    PARTITION BY r.store_id, r.bill_no, r.line_no
    ORDER BY s.ts DESC, s.bill_no DESC NULLS LAST, s.line_no DESC NULLS LAST
) = 1
