-- One row per raw (table, column) with every column statistic.
, column_stats AS (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, count(DISTINCT customer_id) AS unique_count, count(customer_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(customer_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(customer_id) FILTER (WHERE NOT regexp_full_match(trim(customer_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(customer_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(customer_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE customer_unique_id IS NULL) AS missing_count, count(DISTINCT customer_unique_id) AS unique_count, count(customer_unique_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_unique_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_unique_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(customer_unique_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_unique_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_unique_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(customer_unique_id) FILTER (WHERE NOT regexp_full_match(trim(customer_unique_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(customer_unique_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_unique_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(customer_unique_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 3::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS missing_count, count(DISTINCT customer_zip_code_prefix) AS unique_count, count(customer_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(customer_zip_code_prefix, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_zip_code_prefix, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(customer_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(customer_zip_code_prefix, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_zip_code_prefix, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(customer_zip_code_prefix) FILTER (WHERE NOT regexp_full_match(trim(customer_zip_code_prefix, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(customer_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(customer_zip_code_prefix, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(customer_zip_code_prefix, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_city' AS column_name, 4::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE customer_city IS NULL) AS missing_count, count(DISTINCT customer_city) AS unique_count, count(customer_city) FILTER (WHERE NOT (regexp_full_match(trim(customer_city, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_city, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(customer_city) FILTER (WHERE NOT (regexp_full_match(trim(customer_city, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_city, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(customer_city) FILTER (WHERE NOT regexp_full_match(trim(customer_city, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(customer_city) FILTER (WHERE NOT (regexp_full_match(trim(customer_city, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(customer_city, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_state' AS column_name, 5::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE customer_state IS NULL) AS missing_count, count(DISTINCT customer_state) AS unique_count, count(customer_state) FILTER (WHERE NOT (regexp_full_match(trim(customer_state, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_state, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(customer_state) FILTER (WHERE NOT (regexp_full_match(trim(customer_state, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_state, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(customer_state) FILTER (WHERE NOT regexp_full_match(trim(customer_state, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(customer_state) FILTER (WHERE NOT (regexp_full_match(trim(customer_state, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(customer_state, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM customers
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS missing_count, count(DISTINCT geolocation_zip_code_prefix) AS unique_count, count(geolocation_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_zip_code_prefix, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_zip_code_prefix, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(geolocation_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_zip_code_prefix, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_zip_code_prefix, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(geolocation_zip_code_prefix) FILTER (WHERE NOT regexp_full_match(trim(geolocation_zip_code_prefix, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(geolocation_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_zip_code_prefix, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(geolocation_zip_code_prefix, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM geolocation
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE geolocation_lat IS NULL) AS missing_count, count(DISTINCT geolocation_lat) AS unique_count, count(geolocation_lat) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_lat, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_lat, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(geolocation_lat) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_lat, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_lat, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(geolocation_lat) FILTER (WHERE NOT regexp_full_match(trim(geolocation_lat, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(geolocation_lat) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_lat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(geolocation_lat, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM geolocation
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 3::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE geolocation_lng IS NULL) AS missing_count, count(DISTINCT geolocation_lng) AS unique_count, count(geolocation_lng) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_lng, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_lng, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(geolocation_lng) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_lng, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_lng, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(geolocation_lng) FILTER (WHERE NOT regexp_full_match(trim(geolocation_lng, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(geolocation_lng) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_lng, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(geolocation_lng, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM geolocation
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 4::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE geolocation_city IS NULL) AS missing_count, count(DISTINCT geolocation_city) AS unique_count, count(geolocation_city) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_city, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_city, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(geolocation_city) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_city, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_city, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(geolocation_city) FILTER (WHERE NOT regexp_full_match(trim(geolocation_city, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(geolocation_city) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_city, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(geolocation_city, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM geolocation
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 5::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE geolocation_state IS NULL) AS missing_count, count(DISTINCT geolocation_state) AS unique_count, count(geolocation_state) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_state, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_state, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(geolocation_state) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_state, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(geolocation_state, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(geolocation_state) FILTER (WHERE NOT regexp_full_match(trim(geolocation_state, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(geolocation_state) FILTER (WHERE NOT (regexp_full_match(trim(geolocation_state, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(geolocation_state, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM geolocation
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_id' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, count(DISTINCT order_id) AS unique_count, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_id) FILTER (WHERE NOT regexp_full_match(trim(order_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_item_id IS NULL) AS missing_count, count(DISTINCT order_item_id) AS unique_count, count(order_item_id) FILTER (WHERE NOT (regexp_full_match(trim(order_item_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_item_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_item_id) FILTER (WHERE NOT (regexp_full_match(trim(order_item_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_item_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_item_id) FILTER (WHERE NOT regexp_full_match(trim(order_item_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_item_id) FILTER (WHERE NOT (regexp_full_match(trim(order_item_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_item_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'product_id' AS column_name, 3::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, count(DISTINCT product_id) AS unique_count, count(product_id) FILTER (WHERE NOT (regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_id) FILTER (WHERE NOT (regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_id) FILTER (WHERE NOT regexp_full_match(trim(product_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_id) FILTER (WHERE NOT (regexp_full_match(trim(product_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 4::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE seller_id IS NULL) AS missing_count, count(DISTINCT seller_id) AS unique_count, count(seller_id) FILTER (WHERE NOT (regexp_full_match(trim(seller_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(seller_id) FILTER (WHERE NOT (regexp_full_match(trim(seller_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(seller_id) FILTER (WHERE NOT regexp_full_match(trim(seller_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(seller_id) FILTER (WHERE NOT (regexp_full_match(trim(seller_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(seller_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 5::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS missing_count, count(DISTINCT shipping_limit_date) AS unique_count, count(shipping_limit_date) FILTER (WHERE NOT (regexp_full_match(trim(shipping_limit_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(shipping_limit_date, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(shipping_limit_date) FILTER (WHERE NOT (regexp_full_match(trim(shipping_limit_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(shipping_limit_date, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(shipping_limit_date) FILTER (WHERE NOT regexp_full_match(trim(shipping_limit_date, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(shipping_limit_date) FILTER (WHERE NOT (regexp_full_match(trim(shipping_limit_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(shipping_limit_date, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'price' AS column_name, 6::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE price IS NULL) AS missing_count, count(DISTINCT price) AS unique_count, count(price) FILTER (WHERE NOT (regexp_full_match(trim(price, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(price, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(price) FILTER (WHERE NOT (regexp_full_match(trim(price, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(price, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(price) FILTER (WHERE NOT regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(price) FILTER (WHERE NOT (regexp_full_match(trim(price, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(price, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 7::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE freight_value IS NULL) AS missing_count, count(DISTINCT freight_value) AS unique_count, count(freight_value) FILTER (WHERE NOT (regexp_full_match(trim(freight_value, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(freight_value, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(freight_value) FILTER (WHERE NOT (regexp_full_match(trim(freight_value, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(freight_value, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(freight_value) FILTER (WHERE NOT regexp_full_match(trim(freight_value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(freight_value) FILTER (WHERE NOT (regexp_full_match(trim(freight_value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(freight_value, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_items
    UNION ALL
    SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, count(DISTINCT order_id) AS unique_count, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_id) FILTER (WHERE NOT regexp_full_match(trim(order_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE payment_sequential IS NULL) AS missing_count, count(DISTINCT payment_sequential) AS unique_count, count(payment_sequential) FILTER (WHERE NOT (regexp_full_match(trim(payment_sequential, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(payment_sequential, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(payment_sequential) FILTER (WHERE NOT (regexp_full_match(trim(payment_sequential, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(payment_sequential, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(payment_sequential) FILTER (WHERE NOT regexp_full_match(trim(payment_sequential, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(payment_sequential) FILTER (WHERE NOT (regexp_full_match(trim(payment_sequential, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(payment_sequential, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 3::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE payment_type IS NULL) AS missing_count, count(DISTINCT payment_type) AS unique_count, count(payment_type) FILTER (WHERE NOT (regexp_full_match(trim(payment_type, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(payment_type, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(payment_type) FILTER (WHERE NOT (regexp_full_match(trim(payment_type, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(payment_type, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(payment_type) FILTER (WHERE NOT regexp_full_match(trim(payment_type, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(payment_type) FILTER (WHERE NOT (regexp_full_match(trim(payment_type, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(payment_type, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 4::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE payment_installments IS NULL) AS missing_count, count(DISTINCT payment_installments) AS unique_count, count(payment_installments) FILTER (WHERE NOT (regexp_full_match(trim(payment_installments, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(payment_installments, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(payment_installments) FILTER (WHERE NOT (regexp_full_match(trim(payment_installments, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(payment_installments, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(payment_installments) FILTER (WHERE NOT regexp_full_match(trim(payment_installments, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(payment_installments) FILTER (WHERE NOT (regexp_full_match(trim(payment_installments, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(payment_installments, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 5::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE payment_value IS NULL) AS missing_count, count(DISTINCT payment_value) AS unique_count, count(payment_value) FILTER (WHERE NOT (regexp_full_match(trim(payment_value, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(payment_value, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(payment_value) FILTER (WHERE NOT (regexp_full_match(trim(payment_value, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(payment_value, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(payment_value) FILTER (WHERE NOT regexp_full_match(trim(payment_value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(payment_value) FILTER (WHERE NOT (regexp_full_match(trim(payment_value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(payment_value, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_payments
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE review_id IS NULL) AS missing_count, count(DISTINCT review_id) AS unique_count, count(review_id) FILTER (WHERE NOT (regexp_full_match(trim(review_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(review_id) FILTER (WHERE NOT (regexp_full_match(trim(review_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(review_id) FILTER (WHERE NOT regexp_full_match(trim(review_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(review_id) FILTER (WHERE NOT (regexp_full_match(trim(review_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(review_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, count(DISTINCT order_id) AS unique_count, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_id) FILTER (WHERE NOT regexp_full_match(trim(order_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 3::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE review_score IS NULL) AS missing_count, count(DISTINCT review_score) AS unique_count, count(review_score) FILTER (WHERE NOT (regexp_full_match(trim(review_score, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_score, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(review_score) FILTER (WHERE NOT (regexp_full_match(trim(review_score, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_score, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(review_score) FILTER (WHERE NOT regexp_full_match(trim(review_score, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(review_score) FILTER (WHERE NOT (regexp_full_match(trim(review_score, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(review_score, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 4::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE review_comment_title IS NULL) AS missing_count, count(DISTINCT review_comment_title) AS unique_count, count(review_comment_title) FILTER (WHERE NOT (regexp_full_match(trim(review_comment_title, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_comment_title, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(review_comment_title) FILTER (WHERE NOT (regexp_full_match(trim(review_comment_title, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_comment_title, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(review_comment_title) FILTER (WHERE NOT regexp_full_match(trim(review_comment_title, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(review_comment_title) FILTER (WHERE NOT (regexp_full_match(trim(review_comment_title, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(review_comment_title, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 5::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE review_comment_message IS NULL) AS missing_count, count(DISTINCT review_comment_message) AS unique_count, count(review_comment_message) FILTER (WHERE NOT (regexp_full_match(trim(review_comment_message, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_comment_message, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(review_comment_message) FILTER (WHERE NOT (regexp_full_match(trim(review_comment_message, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_comment_message, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(review_comment_message) FILTER (WHERE NOT regexp_full_match(trim(review_comment_message, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(review_comment_message) FILTER (WHERE NOT (regexp_full_match(trim(review_comment_message, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(review_comment_message, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 6::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE review_creation_date IS NULL) AS missing_count, count(DISTINCT review_creation_date) AS unique_count, count(review_creation_date) FILTER (WHERE NOT (regexp_full_match(trim(review_creation_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_creation_date, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(review_creation_date) FILTER (WHERE NOT (regexp_full_match(trim(review_creation_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_creation_date, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(review_creation_date) FILTER (WHERE NOT regexp_full_match(trim(review_creation_date, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(review_creation_date) FILTER (WHERE NOT (regexp_full_match(trim(review_creation_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(review_creation_date, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 7::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS missing_count, count(DISTINCT review_answer_timestamp) AS unique_count, count(review_answer_timestamp) FILTER (WHERE NOT (regexp_full_match(trim(review_answer_timestamp, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_answer_timestamp, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(review_answer_timestamp) FILTER (WHERE NOT (regexp_full_match(trim(review_answer_timestamp, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(review_answer_timestamp, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(review_answer_timestamp) FILTER (WHERE NOT regexp_full_match(trim(review_answer_timestamp, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(review_answer_timestamp) FILTER (WHERE NOT (regexp_full_match(trim(review_answer_timestamp, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(review_answer_timestamp, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_reviews
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, count(DISTINCT order_id) AS unique_count, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_id) FILTER (WHERE NOT regexp_full_match(trim(order_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_id) FILTER (WHERE NOT (regexp_full_match(trim(order_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, count(DISTINCT customer_id) AS unique_count, count(customer_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(customer_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(customer_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(customer_id) FILTER (WHERE NOT regexp_full_match(trim(customer_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(customer_id) FILTER (WHERE NOT (regexp_full_match(trim(customer_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(customer_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 3::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_status IS NULL) AS missing_count, count(DISTINCT order_status) AS unique_count, count(order_status) FILTER (WHERE NOT (regexp_full_match(trim(order_status, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_status, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_status) FILTER (WHERE NOT (regexp_full_match(trim(order_status, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_status, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_status) FILTER (WHERE NOT regexp_full_match(trim(order_status, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_status) FILTER (WHERE NOT (regexp_full_match(trim(order_status, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_status, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, 4::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS missing_count, count(DISTINCT order_purchase_timestamp) AS unique_count, count(order_purchase_timestamp) FILTER (WHERE NOT (regexp_full_match(trim(order_purchase_timestamp, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_purchase_timestamp, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_purchase_timestamp) FILTER (WHERE NOT (regexp_full_match(trim(order_purchase_timestamp, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_purchase_timestamp, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_purchase_timestamp) FILTER (WHERE NOT regexp_full_match(trim(order_purchase_timestamp, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_purchase_timestamp) FILTER (WHERE NOT (regexp_full_match(trim(order_purchase_timestamp, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_purchase_timestamp, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, 5::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_approved_at IS NULL) AS missing_count, count(DISTINCT order_approved_at) AS unique_count, count(order_approved_at) FILTER (WHERE NOT (regexp_full_match(trim(order_approved_at, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_approved_at, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_approved_at) FILTER (WHERE NOT (regexp_full_match(trim(order_approved_at, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_approved_at, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_approved_at) FILTER (WHERE NOT regexp_full_match(trim(order_approved_at, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_approved_at) FILTER (WHERE NOT (regexp_full_match(trim(order_approved_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_approved_at, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, 6::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing_count, count(DISTINCT order_delivered_carrier_date) AS unique_count, count(order_delivered_carrier_date) FILTER (WHERE NOT (regexp_full_match(trim(order_delivered_carrier_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_delivered_carrier_date, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_delivered_carrier_date) FILTER (WHERE NOT (regexp_full_match(trim(order_delivered_carrier_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_delivered_carrier_date, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_delivered_carrier_date) FILTER (WHERE NOT regexp_full_match(trim(order_delivered_carrier_date, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_delivered_carrier_date) FILTER (WHERE NOT (regexp_full_match(trim(order_delivered_carrier_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_delivered_carrier_date, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, 7::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_count, count(DISTINCT order_delivered_customer_date) AS unique_count, count(order_delivered_customer_date) FILTER (WHERE NOT (regexp_full_match(trim(order_delivered_customer_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_delivered_customer_date, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_delivered_customer_date) FILTER (WHERE NOT (regexp_full_match(trim(order_delivered_customer_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_delivered_customer_date, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_delivered_customer_date) FILTER (WHERE NOT regexp_full_match(trim(order_delivered_customer_date, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_delivered_customer_date) FILTER (WHERE NOT (regexp_full_match(trim(order_delivered_customer_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_delivered_customer_date, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, 8::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS missing_count, count(DISTINCT order_estimated_delivery_date) AS unique_count, count(order_estimated_delivery_date) FILTER (WHERE NOT (regexp_full_match(trim(order_estimated_delivery_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_estimated_delivery_date, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(order_estimated_delivery_date) FILTER (WHERE NOT (regexp_full_match(trim(order_estimated_delivery_date, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(order_estimated_delivery_date, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(order_estimated_delivery_date) FILTER (WHERE NOT regexp_full_match(trim(order_estimated_delivery_date, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(order_estimated_delivery_date) FILTER (WHERE NOT (regexp_full_match(trim(order_estimated_delivery_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(order_estimated_delivery_date, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM order_headers
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, count(DISTINCT product_id) AS unique_count, count(product_id) FILTER (WHERE NOT (regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_id) FILTER (WHERE NOT (regexp_full_match(trim(product_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_id) FILTER (WHERE NOT regexp_full_match(trim(product_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_id) FILTER (WHERE NOT (regexp_full_match(trim(product_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_category_name' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count, count(DISTINCT product_category_name) AS unique_count, count(product_category_name) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_category_name, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_category_name) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_category_name, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_category_name) FILTER (WHERE NOT regexp_full_match(trim(product_category_name, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_category_name) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_category_name, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 3::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_name_lenght IS NULL) AS missing_count, count(DISTINCT product_name_lenght) AS unique_count, count(product_name_lenght) FILTER (WHERE NOT (regexp_full_match(trim(product_name_lenght, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_name_lenght, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_name_lenght) FILTER (WHERE NOT (regexp_full_match(trim(product_name_lenght, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_name_lenght, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_name_lenght) FILTER (WHERE NOT regexp_full_match(trim(product_name_lenght, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_name_lenght) FILTER (WHERE NOT (regexp_full_match(trim(product_name_lenght, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_name_lenght, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 4::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_description_lenght IS NULL) AS missing_count, count(DISTINCT product_description_lenght) AS unique_count, count(product_description_lenght) FILTER (WHERE NOT (regexp_full_match(trim(product_description_lenght, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_description_lenght, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_description_lenght) FILTER (WHERE NOT (regexp_full_match(trim(product_description_lenght, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_description_lenght, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_description_lenght) FILTER (WHERE NOT regexp_full_match(trim(product_description_lenght, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_description_lenght) FILTER (WHERE NOT (regexp_full_match(trim(product_description_lenght, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_description_lenght, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 5::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_photos_qty IS NULL) AS missing_count, count(DISTINCT product_photos_qty) AS unique_count, count(product_photos_qty) FILTER (WHERE NOT (regexp_full_match(trim(product_photos_qty, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_photos_qty, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_photos_qty) FILTER (WHERE NOT (regexp_full_match(trim(product_photos_qty, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_photos_qty, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_photos_qty) FILTER (WHERE NOT regexp_full_match(trim(product_photos_qty, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_photos_qty) FILTER (WHERE NOT (regexp_full_match(trim(product_photos_qty, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_photos_qty, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 6::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_weight_g IS NULL) AS missing_count, count(DISTINCT product_weight_g) AS unique_count, count(product_weight_g) FILTER (WHERE NOT (regexp_full_match(trim(product_weight_g, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_weight_g, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_weight_g) FILTER (WHERE NOT (regexp_full_match(trim(product_weight_g, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_weight_g, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_weight_g) FILTER (WHERE NOT regexp_full_match(trim(product_weight_g, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_weight_g) FILTER (WHERE NOT (regexp_full_match(trim(product_weight_g, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_weight_g, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 7::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_length_cm IS NULL) AS missing_count, count(DISTINCT product_length_cm) AS unique_count, count(product_length_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_length_cm, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_length_cm, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_length_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_length_cm, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_length_cm, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_length_cm) FILTER (WHERE NOT regexp_full_match(trim(product_length_cm, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_length_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_length_cm, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_length_cm, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 8::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_height_cm IS NULL) AS missing_count, count(DISTINCT product_height_cm) AS unique_count, count(product_height_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_height_cm, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_height_cm, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_height_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_height_cm, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_height_cm, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_height_cm) FILTER (WHERE NOT regexp_full_match(trim(product_height_cm, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_height_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_height_cm, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_height_cm, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 9::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_width_cm IS NULL) AS missing_count, count(DISTINCT product_width_cm) AS unique_count, count(product_width_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_width_cm, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_width_cm, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_width_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_width_cm, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_width_cm, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_width_cm) FILTER (WHERE NOT regexp_full_match(trim(product_width_cm, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_width_cm) FILTER (WHERE NOT (regexp_full_match(trim(product_width_cm, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_width_cm, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM products
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE seller_id IS NULL) AS missing_count, count(DISTINCT seller_id) AS unique_count, count(seller_id) FILTER (WHERE NOT (regexp_full_match(trim(seller_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_id, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(seller_id) FILTER (WHERE NOT (regexp_full_match(trim(seller_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_id, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(seller_id) FILTER (WHERE NOT regexp_full_match(trim(seller_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(seller_id) FILTER (WHERE NOT (regexp_full_match(trim(seller_id, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(seller_id, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM sellers
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS missing_count, count(DISTINCT seller_zip_code_prefix) AS unique_count, count(seller_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(seller_zip_code_prefix, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_zip_code_prefix, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(seller_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(seller_zip_code_prefix, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_zip_code_prefix, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(seller_zip_code_prefix) FILTER (WHERE NOT regexp_full_match(trim(seller_zip_code_prefix, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(seller_zip_code_prefix) FILTER (WHERE NOT (regexp_full_match(trim(seller_zip_code_prefix, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(seller_zip_code_prefix, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM sellers
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 3::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE seller_city IS NULL) AS missing_count, count(DISTINCT seller_city) AS unique_count, count(seller_city) FILTER (WHERE NOT (regexp_full_match(trim(seller_city, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_city, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(seller_city) FILTER (WHERE NOT (regexp_full_match(trim(seller_city, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_city, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(seller_city) FILTER (WHERE NOT regexp_full_match(trim(seller_city, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(seller_city) FILTER (WHERE NOT (regexp_full_match(trim(seller_city, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(seller_city, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM sellers
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 4::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE seller_state IS NULL) AS missing_count, count(DISTINCT seller_state) AS unique_count, count(seller_state) FILTER (WHERE NOT (regexp_full_match(trim(seller_state, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_state, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(seller_state) FILTER (WHERE NOT (regexp_full_match(trim(seller_state, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(seller_state, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(seller_state) FILTER (WHERE NOT regexp_full_match(trim(seller_state, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(seller_state) FILTER (WHERE NOT (regexp_full_match(trim(seller_state, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(seller_state, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM sellers
    UNION ALL
    SELECT 'product_category_name_translation' AS table_name, 'product_category_name' AS column_name, 1::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count, count(DISTINCT product_category_name) AS unique_count, count(product_category_name) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_category_name, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_category_name) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_category_name, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_category_name) FILTER (WHERE NOT regexp_full_match(trim(product_category_name, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_category_name) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_category_name, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM product_category_name_translation
    UNION ALL
    SELECT 'product_category_name_translation' AS table_name, 'product_category_name_english' AS column_name, 2::INTEGER AS position, count(*) AS row_count, count(*) FILTER (WHERE product_category_name_english IS NULL) AS missing_count, count(DISTINCT product_category_name_english) AS unique_count, count(product_category_name_english) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name_english, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_category_name_english, ' ') AS INTEGER) IS NOT NULL)) AS not_int, count(product_category_name_english) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name_english, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(product_category_name_english, ' ') AS BIGINT) IS NOT NULL)) AS not_bigint, count(product_category_name_english) FILTER (WHERE NOT regexp_full_match(trim(product_category_name_english, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS not_double, count(product_category_name_english) FILTER (WHERE NOT (regexp_full_match(trim(product_category_name_english, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(trim(product_category_name_english, ' ') AS TIMESTAMP) IS NOT NULL)) AS not_timestamp FROM product_category_name_translation
),
typed AS (
    SELECT *, CASE
        WHEN count_non_null = 0 THEN 'string'
        WHEN not_int = 0 THEN 'int'
        WHEN not_bigint = 0 THEN 'bigint'
        WHEN not_double = 0 THEN 'double'
        WHEN not_timestamp = 0 THEN 'timestamp'
        ELSE 'string' END AS inferred_type
    FROM (SELECT *, row_count - missing_count AS count_non_null FROM column_stats)
)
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
SELECT t.table_name, t.column_name, t.position, t.row_count, t.inferred_type, t.missing_count,
    CASE WHEN t.missing_count > 0 THEN round_even(t.missing_count::DOUBLE / t.row_count * 100 * 100, 0) / 100 ELSE 0.0 END AS missing_percent,
    t.unique_count, d.duplicate_rows::BIGINT AS duplicate_rows,
    t.missing_count = 0 AND t.unique_count = t.row_count AS is_candidate_key
FROM typed AS t JOIN dupes AS d ON t.table_name = d.table_name
