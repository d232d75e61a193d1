SELECT *, false AS inserted FROM lake_lines
UNION ALL
SELECT *, true FROM (
    -- include maintenance/late_lines
)
