-- Surplus full-row copies per raw table.
, dupes AS (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS duplicate_rows
    UNION ALL
    SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS duplicate_rows
    UNION ALL
    SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS duplicate_rows
    UNION ALL
    SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS duplicate_rows
    UNION ALL
    SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS duplicate_rows
    UNION ALL
    SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS duplicate_rows
    UNION ALL
    SELECT 'products' AS table_name, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS duplicate_rows
    UNION ALL
    SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS duplicate_rows
    UNION ALL
    SELECT 'product_category_name_translation' AS table_name, (SELECT count(*) FROM product_category_name_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_name_translation)) AS duplicate_rows
)
SELECT table_name, duplicate_rows::BIGINT AS duplicate_rows FROM dupes
