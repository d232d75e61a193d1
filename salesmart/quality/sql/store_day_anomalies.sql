WITH days AS (
    SELECT store_id, business_date, count(*) AS lines FROM lake_lines GROUP BY ALL
), compared AS (
    SELECT d.*, count(*)::INT AS peers, median(p.lines)::DECIMAL(20, 1) AS usual_lines
    FROM days d
    JOIN days p USING (store_id)
    WHERE abs(p.business_date - d.business_date) IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, CASE WHEN lines >= 3 * usual_lines THEN 'HIGH' WHEN 3 * lines <= usual_lines THEN 'LOW' END
              AS flag
FROM compared
WHERE peers >= 4 AND flag IS NOT NULL
