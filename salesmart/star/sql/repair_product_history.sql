WITH versions AS (
    FROM products WHERE valid_from < valid_to
), bounds AS (
    SELECT product_code, unnest([valid_from, valid_to]) AS day FROM versions
    UNION
    SELECT product_code, unnest([business_date, business_date + 1])
    FROM lake_lines WHERE product_code IS NOT NULL
), stretches AS (
    SELECT *, lead(day) OVER (PARTITION BY product_code ORDER BY day) AS next_day, (
        SELECT product_sk FROM versions AS v
        WHERE v.product_code = bounds.product_code AND valid_from <= day AND day < valid_to
        ORDER BY valid_from DESC, product_sk DESC
        LIMIT 1
    ) AS product_sk
    FROM bounds
    QUALIFY next_day IS NOT NULL
), runs AS (
    SELECT product_code, min(day) AS valid_from, max(next_day) AS valid_to, product_sk
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY day)
            - row_number() OVER (PARTITION BY product_code, product_sk ORDER BY day) AS run
        FROM stretches
    )
    GROUP BY product_code, product_sk, run
)
SELECT runs.*, category_id, (
    SELECT count(*) FROM lake_lines AS l
    WHERE l.product_code = runs.product_code
        AND runs.valid_from <= business_date AND business_date < runs.valid_to
) AS lines
FROM runs
LEFT JOIN products USING (product_sk)
