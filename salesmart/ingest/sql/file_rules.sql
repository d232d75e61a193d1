-- What a landing folder means, as the tables files, csv_rows, verdicts, good_lines and kept_lines.
parquet_rows AS (
    SELECT *, false AS bad_time FROM landing_parquet_plain
    UNION ALL
    SELECT * REPLACE (try(make_timestamp(txn_time * 1000000)) AS txn_time),
           txn_time NOT BETWEEN -62135596800 AND 253402300799
    FROM landing_parquet_alias
), names AS (
    SELECT file_name AS source_file, lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS format,
           string_split(regexp_replace(file_name, '\.[^.]*$', ''), '_') AS tokens,
           CASE WHEN tokens[2] <> '' AND regexp_full_match(tokens[3], '\d{8}')
                THEN try_strptime(tokens[3], '%Y%m%d')::DATE END AS business_date,
           if(business_date IS NULL, NULL, tokens[2]) AS store_id
    FROM (SELECT file_name FROM landing_csv UNION SELECT file_name FROM parquet_rows)
    WHERE format IN ('csv', 'parquet')
), stripped AS (
    SELECT file_name AS source_file, line_pos,
           regexp_replace(
               if(line_pos = min(line_pos) OVER (PARTITION BY file_name),
                  regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
               '\r$', '') AS raw_text
    FROM landing_csv
    WHERE line_text IS NOT NULL
), numbered AS (
    SELECT source_file, raw_text, row_number() OVER in_file - 1 AS source_row,
           first_value(raw_text) OVER in_file AS header
    FROM stripped
    WHERE raw_text <> ''
    WINDOW in_file AS (PARTITION BY source_file ORDER BY line_pos)
), cut AS MATERIALIZED (
    SELECT *,
           CASE WHEN contains(header, ';') THEN 'semicolon'
                WHEN starts_with(header, 'ts,bill_no') THEN 'epoch' ELSE 'standard' END AS dialect,
           if(dialect = 'semicolon',
              regexp_extract_all(';' || raw_text, ';("(?:[^"]|"")*(?:"[^;]*)?|[^;]*)', 1),
              regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1)) AS quoted
    FROM numbered
), split AS MATERIALIZED (
    SELECT *, [
        if(starts_with(field, '"'),
           replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
               || regexp_extract(field, '^"(?:[^"]|"")*"?(.*)', 1),
           field)
        FOR field IN quoted
    ] AS fields
    FROM cut
), files AS MATERIALIZED (
    SELECT names.* EXCLUDE (tokens), header, dialect, fields AS written_names,
           if(dialect = 'semicolon', [
               coalesce(MAP {'item_code': 'product_code', 'quantity': 'qty', 'rate': 'unit_price',
                             'type': 'line_type', 'txn_time': 'ts'}[name], name)
               FOR name IN fields
           ], fields) AS column_names,
           ['bill_no', 'line_no', 'product_code', 'qty', 'unit_price', 'line_type', 'ts'] AS required
    FROM names
    LEFT JOIN (FROM split WHERE source_row = 0) USING (source_file)
), cells AS MATERIALIZED (
    SELECT files.*, source_row, raw_text,
           len(fields) > len(column_names) OR regexp_full_match(quoted[-1], '"(?:[^"]|"")*') AS malformed,
           [if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
            FOR field IN fields] AS cell
    FROM files
    JOIN split USING (source_file)
    WHERE source_row > 0
), csv_rows AS MATERIALIZED (
    SELECT store_id, business_date, source_file, source_row, raw_text, malformed,
           cell[list_position(column_names, 'bill_no')] AS bill_no,
           cell[list_position(column_names, 'product_code')] AS product_code,
           cell[list_position(column_names, 'line_type')] AS line_type,
           trim(cell[list_position(column_names, 'line_no')], ' ') AS line_no_text,
           trim(cell[list_position(column_names, 'qty')], ' ') AS qty_text,
           trim(cell[list_position(column_names, 'unit_price')], ' ') AS price_text,
           trim(cell[list_position(column_names, 'ts')], ' ') AS ts_text,
           if(regexp_full_match(line_no_text, '[+-]?\d+'), try_cast(line_no_text AS INT), NULL) AS line_no,
           if(regexp_full_match(qty_text, '[+-]?(\d+\.?\d*|\.\d+)'),
              try_cast(qty_text AS DECIMAL(12, 3)), NULL) AS qty,
           if(regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)'),
              try_cast(price_text AS DECIMAL(14, 4)), NULL) AS unit_price,
           CASE
               WHEN dialect = 'epoch' AND regexp_full_match(ts_text, '[+-]?\d+')
                    AND try_cast(ts_text AS BIGINT) BETWEEN -62135596800 AND 253402300799
                   THEN make_timestamp(ts_text::BIGINT * 1000000)
               WHEN dialect = 'semicolon' AND regexp_full_match(ts_text, '\d+-\d+-\d{4} \d+:\d+:\d+')
                   THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S')
               WHEN dialect = 'standard' AND regexp_full_match(ts_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                   THEN try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS ts,
           CASE
               WHEN malformed THEN NULL
               WHEN line_no_text IS NOT NULL AND line_no IS NULL THEN 'line_no'
               WHEN qty_text IS NOT NULL AND qty IS NULL THEN 'qty'
               WHEN price_text IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
               WHEN ts_text IS NOT NULL AND ts IS NULL THEN 'ts'
           END AS bad_column
    FROM cells
    WHERE store_id IS NOT NULL AND list_has_all(column_names, required)
), data_rows AS MATERIALIZED (
    SELECT store_id, business_date, ts, bill_no, line_no, product_code, qty, unit_price, line_type,
           source_file, source_row, malformed, bad_column IS NOT NULL AS has_bad_value
    FROM csv_rows
    UNION ALL
    SELECT store_id, business_date, ts, bill_no, try_cast(line_no AS INT) AS typed_line_no, product_code,
           try_cast(qty::VARCHAR AS DECIMAL(12, 3)) AS typed_qty,
           try_cast(unit_price::VARCHAR AS DECIMAL(14, 4)) AS typed_price,
           line_type, source_file, row_number() OVER (PARTITION BY source_file ORDER BY row_pos), false,
           bad_time OR (line_no IS NOT NULL AND typed_line_no IS NULL)
               OR (NOT isnan(qty) AND typed_qty IS NULL)
               OR (NOT isnan(unit_price) AND typed_price IS NULL)
    FROM parquet_rows
    JOIN files ON file_name = source_file
), verdicts AS (
    SELECT source_file, if(format = 'parquet', format, dialect) AS layout, CASE
        WHEN store_id IS NULL THEN 'bad_name'
        WHEN format = 'csv' AND header IS NULL THEN 'empty_file'
        WHEN NOT list_has_all(column_names, required) THEN 'missing_column'
        WHEN source_file IN (SELECT source_file FROM data_rows WHERE malformed) THEN 'malformed_row'
        WHEN source_file IN (SELECT source_file FROM data_rows WHERE has_bad_value) THEN 'bad_value'
    END AS reason
    FROM files
), good_lines AS (
    SELECT * EXCLUDE (malformed, has_bad_value)
    FROM data_rows
    WHERE source_file IN (SELECT source_file FROM verdicts WHERE reason IS NULL)
), kept_lines AS (
    SELECT * EXCLUDE (source_row)
    FROM good_lines
    QUALIFY row_number() OVER (
        PARTITION BY store_id, bill_no, line_no ORDER BY lower(source_file), source_file, source_row
    ) = 1
)
