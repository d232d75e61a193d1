SELECT * EXCLUDE (received_at),
       count(*) OVER (PARTITION BY store_id, bill_no, line_no) - 1 AS duplicates_removed
FROM incoming_lines
QUALIFY row_number() OVER (
    PARTITION BY store_id, bill_no, line_no ORDER BY lower(source_file), source_file, source_row
) = 1
