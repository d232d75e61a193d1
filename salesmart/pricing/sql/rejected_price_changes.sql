SELECT DISTINCT *, CASE
    WHEN product_sk IS NULL OR selling_price IS NULL OR effective_from IS NULL THEN 'incomplete'
    WHEN EXISTS (
        FROM price_changes later
        WHERE later.product_sk = c.product_sk AND later.effective_from = c.effective_from
          AND later.selling_price IS NOT NULL AND later.change_id > c.change_id
    ) THEN 'superseded'
    WHEN NOT EXISTS (
        FROM price_revisions r
        WHERE r.product_sk = c.product_sk
          AND r.effective_from <= c.effective_from AND c.effective_from < r.effective_to
    ) THEN 'no_revision'
END AS reason
FROM price_changes c
WHERE reason IS NOT NULL
