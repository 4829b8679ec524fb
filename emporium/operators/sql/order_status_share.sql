-- Orders per status with each status's percent of all orders.
, counts AS (
    SELECT order_status, count(order_id) AS order_count FROM fact_orders GROUP BY order_status
),
shares AS (
    SELECT order_status, order_count, sum(order_count) OVER ()::HUGEINT AS all_orders FROM counts
)
SELECT
    order_status,
    order_count,
    CASE WHEN all_orders > 0 THEN
        ((2 * 10000 * order_count::HUGEINT + all_orders) // (2 * all_orders))::DECIMAL(38, 0) * 0.01
    END::DECIMAL(38, 2) AS order_share_pct
FROM shares
ORDER BY order_count DESC NULLS FIRST, order_status
