SELECT *,
       strftime(business_date, '%Y-%m') AS month,
       upper(line_type) AS kind,
       kind = 'SALE' AND product_code IS NOT NULL AND qty > 0 AS is_sale,
       qty::DECIMAL(19, 3) * unit_price AS billed,
       -- include functions/signed_amount
       AS signed,
       coalesce(signed, 0) AS net
FROM lake_lines
