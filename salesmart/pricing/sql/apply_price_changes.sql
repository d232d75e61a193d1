WITH winners AS (
    SELECT product_sk, effective_from AS cut, max(change_id) AS change_id,
           arg_max(selling_price, change_id) AS price
    FROM price_changes
    WHERE product_sk IS NOT NULL AND selling_price IS NOT NULL AND effective_from IS NOT NULL
    GROUP BY ALL
), revisions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS revision FROM price_revisions
), starts AS (
    SELECT revision, product_sk, price AS selling_price, cut AS effective_from, effective_to, change_id
    FROM revisions r
    JOIN winners USING (product_sk)
    WHERE r.effective_from <= cut AND cut < effective_to
    UNION ALL
    SELECT revision, product_sk, selling_price, effective_from, effective_to, NULL
    FROM revisions r
    ANTI JOIN winners w ON w.product_sk = r.product_sk AND cut = effective_from AND cut < effective_to
)
SELECT product_sk, selling_price, effective_from,
       coalesce(lead(effective_from) OVER (PARTITION BY revision ORDER BY effective_from), effective_to)
           AS effective_to,
       change_id
FROM starts
