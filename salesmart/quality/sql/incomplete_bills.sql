WITH ranked AS (
    SELECT *, if(line_no >= 1, line_no, NULL) AS number,
           row_number() OVER (PARTITION BY store_id, bill_no ORDER BY number NULLS LAST) AS place
    FROM lake_lines
    WHERE bill_no IS NOT NULL
)
SELECT store_id, bill_no, min(business_date) AS business_date, count(*) AS lines,
       count(*) - count(number) AS unnumbered, coalesce(max(number), 0) AS highest_line_no,
       highest_line_no - count(number) AS missing_lines,
       (min(place) FILTER (number > place))::INT AS first_missing
FROM ranked
GROUP BY store_id, bill_no
HAVING missing_lines > 0 OR unnumbered > 0
