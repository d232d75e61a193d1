SELECT count(*) AS months_checked, count(*) FILTER (status = 'MATCH') AS matches,
       count(*) FILTER (status = 'MISMATCH') AS mismatches
FROM (
    -- include revenue/reconcile_monthly
)
