SELECT DISTINCT i.source_file, i.source_row, i.store_id, i.bill_no, i.line_no,
       l.source_file AS kept_file,
       -- include operators/changed_columns
       AS changed_columns
FROM incoming_lines i
JOIN (
    -- include maintenance/merge_late_lines
) l ON
    -- include operators/same_line
WHERE changed_columns <> ''
