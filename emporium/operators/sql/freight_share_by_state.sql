-- Per customer state: delivered item value, freight, and freight as a percent of item value.
, states AS (
    SELECT
        c.customer_state,
        count(i.order_item_key) AS item_count,
        sum(i.price) AS price_sum,
        sum(i.freight_value) AS freight_sum
    FROM fact_order_items AS i
    JOIN fact_orders AS o ON i.order_id = o.order_id
    JOIN dim_customers AS c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY c.customer_state
)
SELECT
    customer_state,
    item_count,
    round(price_sum, 2)::DECIMAL(38, 2) AS item_value,
    round(freight_sum, 2)::DECIMAL(38, 2) AS freight_value,
    CASE WHEN price_sum <> 0 THEN
        (sign(freight_sum) * sign(price_sum) * ((2 * 10000 * abs(freight_sum * 100)::HUGEINT + abs(price_sum * 100)::HUGEINT)
            // (2 * abs(price_sum * 100)::HUGEINT)))::DECIMAL(38, 0) * 0.01
    END::DECIMAL(38, 2) AS freight_share_pct
FROM states
ORDER BY freight_share_pct DESC NULLS FIRST, customer_state
