SELECT 'dim_store' AS table_name, count(*) AS row_count FROM stores
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_category', count(*) FROM product_categories
UNION ALL SELECT 'dim_date', coalesce(max(business_date) - min(business_date) + 1, 0) FROM lake_lines
UNION ALL SELECT 'fact_sales', count(*) FROM lake_lines
