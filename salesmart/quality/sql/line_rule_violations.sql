WITH checked AS (
    SELECT store_id, bill_no, line_no,
           unnest([
               CASE WHEN bill_no IS NULL OR line_no IS NULL THEN 'missing_key' END,
               CASE WHEN coalesce(kind, '') NOT IN ('SALE', 'RETURN', 'DISCOUNT') THEN 'unknown_type' END,
               CASE WHEN qty IS NULL OR unit_price IS NULL THEN 'missing_amount' END,
               CASE WHEN kind = 'RETURN' AND billed > 0 THEN 'positive_return' END,
               CASE WHEN kind = 'SALE' AND billed <= 0 THEN 'nonpositive_sale' END,
               CASE WHEN ts IS NULL THEN 'missing_time' END,
               CASE WHEN abs(ts::DATE - business_date) > 1 THEN 'clock_off' END
           ]) AS rule,
           business_date, source_file
    FROM (
        -- include functions/valued_lines
    )
)
SELECT * FROM checked WHERE rule IS NOT NULL
