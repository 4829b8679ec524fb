-- Each raw table exists with exactly its contracted column names in order.
, expected AS (
    SELECT * FROM (VALUES
        ('customers', 'customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state'),
        ('geolocation', 'geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state'),
        ('order_items', 'order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value'),
        ('order_payments', 'order_id, payment_sequential, payment_type, payment_installments, payment_value'),
        ('order_reviews', 'review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp'),
        ('order_headers', 'order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date'),
        ('products', 'product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm'),
        ('sellers', 'seller_id, seller_zip_code_prefix, seller_city, seller_state'),
        ('product_category_name_translation', 'product_category_name, product_category_name_english')
    ) AS e(table_name, column_names)
),
actual AS (
    SELECT table_name, string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
    FROM information_schema.columns
    GROUP BY table_name
)
SELECT
    e.table_name,
    CASE WHEN a.column_names IS NOT DISTINCT FROM e.column_names THEN 0 ELSE 1 END::BIGINT AS failures,
    a.column_names IS NOT DISTINCT FROM e.column_names AS passed
FROM expected AS e
LEFT JOIN actual AS a ON a.table_name = e.table_name
