SELECT count(*) AS rows_before,
       count(*) - count(DISTINCT (store_id, bill_no, line_no)) AS duplicates,
       rows_before - duplicates AS rows_after
FROM incoming_lines
