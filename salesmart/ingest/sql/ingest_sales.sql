WITH
-- include ingest/file_rules
SELECT *, year(business_date)::INT AS year, month(business_date)::INT AS month, store_id AS store
FROM kept_lines
