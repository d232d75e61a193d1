concat_ws(',',
    CASE WHEN i.business_date IS DISTINCT FROM l.business_date THEN 'business_date' END,
    CASE WHEN i.ts IS DISTINCT FROM l.ts THEN 'ts' END,
    CASE WHEN i.product_code IS DISTINCT FROM l.product_code THEN 'product_code' END,
    CASE WHEN i.qty IS DISTINCT FROM l.qty THEN 'qty' END,
    CASE WHEN i.unit_price IS DISTINCT FROM l.unit_price THEN 'unit_price' END,
    CASE WHEN i.line_type IS DISTINCT FROM l.line_type THEN 'line_type' END)
