-- Per purchase month: delivered orders, how many arrived after the estimated date, and the percent.
, months AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
        count(*) AS delivered_orders,
        count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders
    FROM stg_orders
    WHERE order_status = 'delivered'
        AND order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL
    GROUP BY 1
)
SELECT
    order_month,
    delivered_orders,
    late_orders,
    ((2 * 10000 * late_orders::HUGEINT + delivered_orders) // (2 * delivered_orders))::DECIMAL(38, 0)
        * 0.01::DECIMAL(38, 2) AS late_share_pct
FROM months
ORDER BY order_month NULLS LAST
