-- Delivered payments per type plus each type's percent of delivered payment value.
, totals AS (
    SELECT
        p.payment_type,
        count(p.payment_key) AS payment_count,
        count(DISTINCT p.order_id) AS order_count,
        sum(p.payment_value) AS value_sum,
        count(p.payment_value) AS value_count,
        sum(p.payment_installments) AS installments_sum,
        count(p.payment_installments) AS installments_count
    FROM fact_payments AS p
    JOIN fact_orders AS o ON p.order_id = o.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY p.payment_type
),
shares AS (
    SELECT *, (value_sum * 100)::HUGEINT AS part_cents, (sum(value_sum) OVER () * 100)::HUGEINT AS whole_cents
    FROM totals
)
SELECT
    payment_type,
    payment_count,
    order_count,
    round(value_sum, 2)::DECIMAL(38, 2) AS total_payment_value,
    CASE WHEN value_count > 0 THEN
        (sign(value_sum) * ((2 * abs(value_sum * 100)::HUGEINT + value_count) // (2 * value_count)))::DECIMAL(38, 0) * 0.01
    END::DECIMAL(38, 2) AS average_payment_value,
    CASE WHEN installments_count > 0 THEN
        (sign(installments_sum) * ((2 * 100 * abs(installments_sum)::HUGEINT + installments_count)
            // (2 * installments_count)))::DECIMAL(38, 0) * 0.01
    END::DECIMAL(38, 2) AS average_installments,
    CASE WHEN whole_cents <> 0 THEN
        (sign(part_cents) * sign(whole_cents) * ((2 * 10000 * abs(part_cents) + abs(whole_cents))
            // (2 * abs(whole_cents))))::DECIMAL(38, 0) * 0.01
    END::DECIMAL(38, 2) AS payment_share_pct
FROM shares
ORDER BY total_payment_value DESC NULLS FIRST, payment_type
