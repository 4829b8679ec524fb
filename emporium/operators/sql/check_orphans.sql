-- Raw child rows whose non-blank key matches no parent value, compared untrimmed.
, counts AS (
    SELECT 'order_headers' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table, (SELECT count(*) FROM order_headers AS c WHERE NOT (coalesce(trim(c.customer_id, ' '), '') = '') AND NOT EXISTS (SELECT 1 FROM customers AS p WHERE p.customer_id = c.customer_id)) AS failures
    UNION ALL
    SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'order_headers' AS parent_table, (SELECT count(*) FROM order_items AS c WHERE NOT (coalesce(trim(c.order_id, ' '), '') = '') AND NOT EXISTS (SELECT 1 FROM order_headers AS p WHERE p.order_id = c.order_id)) AS failures
    UNION ALL
    SELECT 'order_items' AS child_table, 'product_id' AS child_column, 'products' AS parent_table, (SELECT count(*) FROM order_items AS c WHERE NOT (coalesce(trim(c.product_id, ' '), '') = '') AND NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = c.product_id)) AS failures
    UNION ALL
    SELECT 'order_items' AS child_table, 'seller_id' AS child_column, 'sellers' AS parent_table, (SELECT count(*) FROM order_items AS c WHERE NOT (coalesce(trim(c.seller_id, ' '), '') = '') AND NOT EXISTS (SELECT 1 FROM sellers AS p WHERE p.seller_id = c.seller_id)) AS failures
    UNION ALL
    SELECT 'order_payments' AS child_table, 'order_id' AS child_column, 'order_headers' AS parent_table, (SELECT count(*) FROM order_payments AS c WHERE NOT (coalesce(trim(c.order_id, ' '), '') = '') AND NOT EXISTS (SELECT 1 FROM order_headers AS p WHERE p.order_id = c.order_id)) AS failures
    UNION ALL
    SELECT 'order_reviews' AS child_table, 'order_id' AS child_column, 'order_headers' AS parent_table, (SELECT count(*) FROM order_reviews AS c WHERE NOT (coalesce(trim(c.order_id, ' '), '') = '') AND NOT EXISTS (SELECT 1 FROM order_headers AS p WHERE p.order_id = c.order_id)) AS failures
)
SELECT child_table, child_column, parent_table, failures, failures = 0 AS passed FROM counts
