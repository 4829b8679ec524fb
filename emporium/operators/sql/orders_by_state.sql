-- Orders of all statuses per customer state; the rate is rounded half away from zero
-- with exact integer arithmetic in hundredths of a percent.
, counts AS (
    SELECT
        c.customer_state,
        count(o.order_id) AS total_orders,
        count(o.order_id) FILTER (WHERE o.order_status = 'delivered') AS delivered_orders,
        count(o.order_id) FILTER (WHERE o.order_status = 'canceled') AS canceled_orders
    FROM fact_orders AS o
    JOIN dim_customers AS c ON o.customer_id = c.customer_id
    GROUP BY c.customer_state
)
SELECT
    customer_state,
    total_orders,
    delivered_orders,
    canceled_orders,
    CASE WHEN total_orders > 0 THEN
        ((2 * 10000 * delivered_orders::HUGEINT + total_orders) // (2 * total_orders))::DECIMAL(38, 0) * 0.01
    END::DECIMAL(38, 2) AS delivery_rate_pct
FROM counts
ORDER BY total_orders DESC NULLS FIRST, customer_state
