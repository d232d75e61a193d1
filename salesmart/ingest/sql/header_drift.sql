WITH
-- include ingest/file_rules
SELECT store_id, header, dialect, count(*) AS files,
       min(business_date) AS first_date, max(business_date) AS last_date,
       concat_ws(',', list_sort([n FOR n IN required IF n NOT IN column_names])) AS missing_columns,
       concat_ws(',', list_sort(list_distinct([n FOR n IN column_names IF n NOT IN required])))
           AS extra_columns
FROM files
WHERE store_id IS NOT NULL AND header IS NOT NULL
GROUP BY store_id, header, dialect, column_names, required
