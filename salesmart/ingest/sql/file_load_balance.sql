WITH
-- include ingest/file_rules
, amounts AS (
    SELECT source_file, source_row IS NULL AS kept,
           -- include functions/signed_amount
           AS net
    FROM (FROM good_lines UNION ALL BY NAME FROM kept_lines)
)
SELECT source_file,
       count(*) FILTER (NOT kept) AS rows_sent,
       round(coalesce(sum(net) FILTER (NOT kept), 0), 2) AS revenue_sent,
       count(*) FILTER (kept) AS rows_kept,
       round(coalesce(sum(net) FILTER (kept), 0), 2) AS revenue_kept
FROM verdicts
LEFT JOIN amounts USING (source_file)
WHERE reason IS NULL
GROUP BY ALL
