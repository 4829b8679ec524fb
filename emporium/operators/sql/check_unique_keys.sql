-- Duplicated raw key groups; NULL keys form a group.
, counts AS (
    SELECT 'customers' AS table_name, 'customer_id' AS key_columns, (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_id, order_item_id' AS key_columns, (SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'order_payments' AS table_name, 'order_id, payment_sequential' AS key_columns, (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM (SELECT order_id FROM order_headers GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS key_columns, (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, (SELECT count(*) FROM (SELECT seller_id FROM sellers GROUP BY seller_id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'product_category_name_translation' AS table_name, 'product_category_name' AS key_columns, (SELECT count(*) FROM (SELECT product_category_name FROM product_category_name_translation GROUP BY product_category_name HAVING count(*) > 1)) AS failures
)
SELECT table_name, key_columns, failures, failures = 0 AS passed FROM counts
