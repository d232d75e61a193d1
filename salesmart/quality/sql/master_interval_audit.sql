WITH intervals AS (
    SELECT {'table_name': 'products', 'product_code': product_code, 'product_sk': NULL::BIGINT} AS entity,
           valid_from AS opens, valid_to AS closes
    FROM products
    UNION ALL
    SELECT {'table_name': 'price_revisions', 'product_code': NULL::VARCHAR, 'product_sk': product_sk},
           effective_from, effective_to
    FROM price_revisions
), sound AS (
    SELECT * FROM intervals WHERE opens < closes
), points AS (
    SELECT DISTINCT entity, unnest([opens, closes]) AS day FROM sound
), states AS (
    SELECT entity, day, least(count(*) FILTER (opens <= day AND day < closes), 2) AS depth
    FROM points
    JOIN sound USING (entity)
    GROUP BY ALL
), turns AS (
    SELECT * FROM states
    QUALIFY depth IS DISTINCT FROM lag(depth) OVER (PARTITION BY entity ORDER BY day)
), runs AS (
    SELECT *, lead(day) OVER (PARTITION BY entity ORDER BY day) AS to_date FROM turns
)
SELECT entity.*, if(depth = 0, 'GAP', 'OVERLAP') AS issue, day AS from_date, to_date
FROM runs
WHERE depth <> 1 AND to_date IS NOT NULL
UNION ALL
SELECT entity.*, 'INVALID', opens, closes FROM intervals WHERE (opens < closes) IS NOT TRUE
