-- Delivery days per customer state with exact median and 90th percentile, slowest first.
, stats AS (
    SELECT
        c.customer_state,
        count(o.order_id) AS delivered_order_count,
        sum(o.delivery_days)::HUGEINT AS days_sum,
        count(o.delivery_days) AS days_count,
        round(quantile_cont(o.delivery_days, 0.5)::DECIMAL(38, 10), 2)::DECIMAL(38, 2) AS median_delivery_days,
        round(quantile_cont(o.delivery_days, 0.9)::DECIMAL(38, 10), 2)::DECIMAL(38, 2) AS p90_delivery_days,
        min(o.delivery_days) AS minimum_delivery_days,
        max(o.delivery_days) AS maximum_delivery_days
    FROM fact_orders AS o
    JOIN dim_customers AS c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.delivery_days IS NOT NULL
    GROUP BY c.customer_state
)
SELECT
    customer_state,
    delivered_order_count,
    (sign(days_sum) * ((2 * 100 * abs(days_sum) + days_count) // (2 * days_count)))::DECIMAL(38, 0)
        * 0.01::DECIMAL(38, 2) AS average_delivery_days,
    median_delivery_days,
    p90_delivery_days,
    minimum_delivery_days,
    maximum_delivery_days
FROM stats
ORDER BY average_delivery_days DESC NULLS FIRST, customer_state
