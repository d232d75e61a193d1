WITH calendar AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
               AS business_date
    FROM lake_lines
), missing AS (
    SELECT store_id, business_date,
           business_date - (row_number() OVER (PARTITION BY store_id ORDER BY business_date))::INT AS run
    FROM (FROM stores, calendar)
    ANTI JOIN lake_lines USING (store_id, business_date)
)
SELECT store_id, min(business_date) AS first_missing, max(business_date) AS last_missing,
       count(*)::INT AS days
FROM missing
GROUP BY store_id, run
