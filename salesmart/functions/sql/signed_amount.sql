CASE
    WHEN upper(line_type) IN ('SALE', 'RETURN') THEN qty::DECIMAL(19, 3) * unit_price
    WHEN upper(line_type) = 'DISCOUNT' THEN -abs(qty::DECIMAL(19, 3) * unit_price)
    ELSE 0
END
