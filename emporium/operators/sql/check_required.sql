-- Raw rows whose required column is NULL, empty or only spaces.
, counts AS (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(customer_id, ' '), '') = '') AS failures FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(customer_unique_id, ' '), '') = '') AS failures FROM customers
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE coalesce(trim(geolocation_zip_code_prefix, ' '), '') = '') AS failures FROM geolocation
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(order_id, ' '), '') = '') AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(order_item_id, ' '), '') = '') AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(product_id, ' '), '') = '') AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(seller_id, ' '), '') = '') AS failures FROM order_items
    UNION ALL
    SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(order_id, ' '), '') = '') AS failures FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) FILTER (WHERE coalesce(trim(payment_sequential, ' '), '') = '') AS failures FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) FILTER (WHERE coalesce(trim(payment_type, ' '), '') = '') AS failures FROM order_payments
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(review_id, ' '), '') = '') AS failures FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(order_id, ' '), '') = '') AS failures FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) FILTER (WHERE coalesce(trim(review_score, ' '), '') = '') AS failures FROM order_reviews
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(order_id, ' '), '') = '') AS failures FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(customer_id, ' '), '') = '') AS failures FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_status' AS column_name, count(*) FILTER (WHERE coalesce(trim(order_status, ' '), '') = '') AS failures FROM order_headers
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(product_id, ' '), '') = '') AS failures FROM products
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(seller_id, ' '), '') = '') AS failures FROM sellers
    UNION ALL
    SELECT 'product_category_name_translation' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE coalesce(trim(product_category_name, ' '), '') = '') AS failures FROM product_category_name_translation
    UNION ALL
    SELECT 'product_category_name_translation' AS table_name, 'product_category_name_english' AS column_name, count(*) FILTER (WHERE coalesce(trim(product_category_name_english, ' '), '') = '') AS failures FROM product_category_name_translation
)
SELECT table_name, column_name, failures, failures = 0 AS passed FROM counts
