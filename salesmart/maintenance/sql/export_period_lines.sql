SELECT row_number() OVER (ORDER BY store_id, business_date, bill_no NULLS LAST, line_no NULLS LAST)
           AS row_no,
       *
FROM lake_lines
WHERE strftime(business_date, '%Y-%m') = '2024-10'
