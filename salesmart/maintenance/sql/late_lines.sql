SELECT * EXCLUDE (source_row, received_at)
FROM (
    -- include operators/first_incoming
) i
ANTI JOIN lake_lines l ON
    -- include operators/same_line
