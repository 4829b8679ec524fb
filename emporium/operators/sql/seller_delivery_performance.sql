-- Per seller: delivered orders, orders delivered after the estimate, mean and median delivery days.
, seller_orders AS (
    SELECT DISTINCT order_id, seller_id FROM fact_order_items WHERE seller_id IS NOT NULL
),
delivered AS (
    SELECT
        order_id,
        ((epoch_ms(order_delivered_customer_date) - epoch_ms(order_purchase_timestamp)) // 86400000)::INTEGER AS delivery_days,
        order_delivered_customer_date > order_estimated_delivery_date AS late
    FROM stg_orders
    WHERE order_status = 'delivered'
        AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL
),
per_seller AS (
    SELECT
        s.seller_id,
        count(*) AS delivered_order_count,
        count(*) FILTER (WHERE d.late) AS late_order_count,
        sum(d.delivery_days)::HUGEINT AS days_sum,
        count(d.delivery_days) AS days_count,
        round(quantile_cont(d.delivery_days, 0.5)::DECIMAL(38, 10), 2)::DECIMAL(38, 2) AS median_delivery_days
    FROM seller_orders AS s
    JOIN delivered AS d ON s.order_id = d.order_id
    GROUP BY s.seller_id
),
seller_states AS (
    SELECT seller_id, min(seller_state) AS seller_state FROM dim_sellers GROUP BY seller_id
)
SELECT
    p.seller_id,
    st.seller_state,
    p.delivered_order_count,
    p.late_order_count,
    ((2 * 10000 * p.late_order_count::HUGEINT + p.delivered_order_count) // (2 * p.delivered_order_count))::DECIMAL(38, 0)
        * 0.01::DECIMAL(38, 2) AS late_share_pct,
    CASE WHEN p.days_count > 0 THEN
        (sign(p.days_sum) * ((2 * 100 * abs(p.days_sum) + p.days_count) // (2 * p.days_count)))::DECIMAL(38, 0)
            * 0.01::DECIMAL(38, 2)
    END::DECIMAL(38, 2) AS average_delivery_days,
    p.median_delivery_days
FROM per_seller AS p
JOIN seller_states AS st ON p.seller_id = st.seller_id
ORDER BY late_share_pct DESC NULLS FIRST, p.seller_id
