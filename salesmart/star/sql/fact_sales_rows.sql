SELECT store_id, business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type,
       source_file, strftime(business_date, '%Y%m%d')::INT AS date_key, product_sk,
       year(business_date)::INT AS year, quarter(business_date)::INT AS quarter,
       month(business_date)::INT AS month, day(business_date)::INT AS day
FROM (
    -- include pricing/versioned_lines
)
