-- Per seller and purchase month: delivered orders, item value and the seller's part of the payments, in whole cents.
, parts AS (
    SELECT
        o.order_id,
        i.seller_id,
        date_trunc('month', o.order_purchase_timestamp)::DATE AS order_month,
        sum((coalesce(i.price, 0) + coalesce(i.freight_value, 0)) * 100)::HUGEINT AS item_cents,
        coalesce((SELECT sum(p.payment_value) * 100 FROM (SELECT DISTINCT * FROM stg_order_payments) AS p WHERE p.order_id = o.order_id), 0)::HUGEINT AS paid_cents
    FROM stg_orders AS o
    JOIN (SELECT DISTINCT * FROM stg_order_items) AS i ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY o.order_id, i.seller_id, o.order_purchase_timestamp
), shares AS (
    SELECT
        *,
        CASE WHEN sum(item_cents) OVER w = 0 THEN paid_cents // count(*) OVER w
            ELSE (paid_cents * item_cents) // (sum(item_cents) OVER w)::HUGEINT END AS share,
        row_number() OVER (PARTITION BY order_id ORDER BY seller_id NULLS LAST) AS place
    FROM parts
    WINDOW w AS (PARTITION BY order_id)
), filled AS (
    SELECT *, share + (place <= paid_cents - sum(share) OVER (PARTITION BY order_id))::INTEGER AS seller_cents
    FROM shares
)
SELECT
    seller_id,
    order_month,
    count(*) AS order_count,
    (sum(item_cents)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS item_value,
    (sum(seller_cents)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS paid_value
FROM filled
GROUP BY seller_id, order_month
