SELECT *
FROM incoming_lines
QUALIFY row_number() OVER (
    PARTITION BY store_id, bill_no, line_no
    ORDER BY received_at DESC, lower(source_file) DESC, source_file DESC, source_row DESC
) = 1
