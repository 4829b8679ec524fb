-- Delivered sales per purchase month with average order value, without the calendar.
, monthly AS (
    SELECT
        date_trunc('month', o.order_purchase_date)::DATE AS order_month,
        count(DISTINCT o.order_id) AS order_count,
        count(i.order_item_key) AS item_count,
        sum(i.price) AS revenue_sum,
        sum(i.freight_value) AS freight_sum,
        sum(i.total_item_value) AS spend_sum
    FROM fact_orders AS o
    JOIN fact_order_items AS i ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1
)
SELECT
    order_month,
    order_count,
    item_count,
    round(revenue_sum, 2)::DECIMAL(38, 2) AS revenue,
    round(freight_sum, 2)::DECIMAL(38, 2) AS freight_value,
    round(spend_sum, 2)::DECIMAL(38, 2) AS customer_spend,
    CASE WHEN order_count > 0 THEN
        (sign(revenue_sum) * ((2 * abs(revenue_sum * 100)::HUGEINT + order_count) // (2 * order_count)))::DECIMAL(38, 0) * 0.01
    END::DECIMAL(38, 2) AS average_order_value
FROM monthly
ORDER BY order_month NULLS LAST
