WITH
-- include ingest/file_rules
, outcome AS (
    SELECT CASE WHEN count(reason) > 0 THEN 'ABORTED' WHEN count(*) = 0 THEN 'NO_FILES'
                ELSE 'LOADED' END AS status,
           first(source_file ORDER BY lower(source_file), source_file) FILTER (reason IS NOT NULL)
               AS failed_file,
           any_value(reason ORDER BY lower(source_file), source_file) AS reason
    FROM verdicts
)
SELECT *, (SELECT count(*) FROM lake_lines) AS lake_rows_before,
       if(status = 'LOADED', (SELECT count(*) FROM kept_lines), (SELECT count(*) FROM lake_lines))
           AS lake_rows_after
FROM outcome
