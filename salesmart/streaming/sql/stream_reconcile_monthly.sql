WITH merged AS (
    -- include maintenance/merge_late_lines
), report AS (
    WITH lake_lines AS (FROM merged)
    -- include revenue/reconcile_monthly
)
SELECT *, (SELECT count(*) FROM merged WHERE inserted AND strftime(business_date, '%Y-%m') = month)
              AS late_lines
FROM report
