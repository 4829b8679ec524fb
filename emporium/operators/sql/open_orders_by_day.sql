-- Per day: orders purchased and delivered, and orders open, with the carrier and overdue, each counted by looking at every order.
, spans AS (
    SELECT
        order_purchase_timestamp::DATE AS bought,
        CASE WHEN order_delivered_customer_date IS NOT NULL
            THEN greatest(order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) END AS arrived,
        order_delivered_carrier_date::DATE AS shipped,
        order_estimated_delivery_date::DATE AS promised
    FROM stg_orders
    WHERE order_purchase_timestamp IS NOT NULL
        AND (order_delivered_customer_date IS NOT NULL
            OR order_status IS NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable'))
), days AS (
    SELECT unnest(generate_series(min(bought)::TIMESTAMP, greatest(max(bought), max(arrived))::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date_day
    FROM spans
)
SELECT
    d.date_day,
    count(*) FILTER (WHERE s.bought = d.date_day) AS purchased_orders,
    count(*) FILTER (WHERE s.arrived = d.date_day) AS delivered_orders,
    count(*) FILTER (WHERE s.arrived IS NULL OR s.arrived > d.date_day) AS open_orders,
    count(*) FILTER (WHERE (s.arrived IS NULL OR s.arrived > d.date_day) AND s.shipped <= d.date_day) AS with_carrier_orders,
    count(*) FILTER (WHERE (s.arrived IS NULL OR s.arrived > d.date_day) AND s.promised < d.date_day) AS overdue_orders
FROM days AS d
JOIN spans AS s ON s.bought <= d.date_day
GROUP BY d.date_day
