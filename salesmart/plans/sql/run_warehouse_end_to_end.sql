WITH
-- include ingest/file_rules
, lake_lines AS MATERIALIZED (
    FROM kept_lines
), by_category AS (
    -- include revenue/revenue_by_store_category
), reconciled AS (
    -- include revenue/reconcile_monthly
)
SELECT 'ingest' AS stage, 'rows_before' AS item, count(*)::DECIMAL(38, 2) AS value FROM good_lines
UNION ALL SELECT 'ingest', 'rows_after', count(*) FROM kept_lines
UNION ALL SELECT 'ingest', 'duplicates_removed', count(*) - (SELECT count(*) FROM kept_lines)
          FROM good_lines
UNION ALL SELECT 'star', * FROM (
    -- include star/build_star_schema
)
UNION ALL SELECT 'historical_price', * FROM (
    -- include revenue/revenue_at_historical_price
)
UNION ALL SELECT 'store_category', 'report_rows', count(*) FROM by_category
UNION ALL SELECT 'store_category', 'revenue', sum(revenue) FROM by_category
UNION ALL SELECT 'reconcile', 'months_checked', count(*) FROM reconciled
UNION ALL SELECT 'reconcile', 'matches', count(*) FILTER (status = 'MATCH') FROM reconciled
UNION ALL SELECT 'reconcile', 'mismatches', count(*) FILTER (status = 'MISMATCH') FROM reconciled
