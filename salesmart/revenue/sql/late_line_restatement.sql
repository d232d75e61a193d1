WITH states AS (
    SELECT 'loaded' AS state, * FROM lake_lines
    UNION ALL
    SELECT 'merged', * EXCLUDE (inserted) FROM (
        -- include maintenance/merge_late_lines
    )
    UNION ALL
    SELECT 'corrected', * EXCLUDE (action) FROM (
        -- include maintenance/upsert_corrected_lines
    )
), amounts AS (
    SELECT state, strftime(business_date, '%Y-%m') AS month, store_id,
           -- include functions/signed_amount
           AS net
    FROM states
)
SELECT month, store_id,
       round(coalesce(sum(net) FILTER (state = 'loaded'), 0), 2) AS loaded_revenue,
       round(coalesce(sum(net) FILTER (state = 'merged'), 0), 2) AS merged_revenue,
       round(coalesce(sum(net) FILTER (state = 'corrected'), 0), 2) AS corrected_revenue,
       merged_revenue - loaded_revenue AS late_effect,
       corrected_revenue - merged_revenue AS correction_effect
FROM amounts
GROUP BY month, store_id
