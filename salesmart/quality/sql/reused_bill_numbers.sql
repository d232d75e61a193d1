SELECT store_id, bill_no, count(DISTINCT business_date) AS days,
       min(business_date) AS first_date, max(business_date) AS last_date,
       count(DISTINCT (business_date, line_no)) - count(DISTINCT [line_no]) AS lines_lost
FROM (FROM lake_lines UNION ALL BY NAME FROM incoming_lines)
WHERE bill_no IS NOT NULL
GROUP BY ALL
HAVING days > 1
