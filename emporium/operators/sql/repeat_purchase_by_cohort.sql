-- Per first-purchase month: buyers and how many bought again within 90 and 180 days.
, purchases AS (
    SELECT DISTINCT c.customer_unique_id, o.order_purchase_timestamp AS purchased_at
    FROM stg_orders AS o
    JOIN stg_customers AS c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
firsts AS (
    SELECT customer_unique_id, min(purchased_at) AS first_at FROM purchases GROUP BY customer_unique_id
),
per_person AS (
    SELECT
        f.customer_unique_id,
        f.first_at,
        bool_or(p.purchased_at > f.first_at AND p.purchased_at <= f.first_at + INTERVAL 90 DAY) AS repeat_90,
        bool_or(p.purchased_at > f.first_at AND p.purchased_at <= f.first_at + INTERVAL 180 DAY) AS repeat_180
    FROM firsts AS f
    JOIN purchases AS p ON p.customer_unique_id = f.customer_unique_id
    GROUP BY f.customer_unique_id, f.first_at
),
cohorts AS (
    SELECT
        date_trunc('month', first_at)::DATE AS cohort_month,
        count(*) AS buyers,
        count(*) FILTER (WHERE repeat_90) AS repeat_90_days,
        count(*) FILTER (WHERE repeat_180) AS repeat_180_days
    FROM per_person
    GROUP BY 1
)
SELECT
    cohort_month,
    buyers,
    repeat_90_days,
    repeat_180_days,
    ((2 * 10000 * repeat_90_days::HUGEINT + buyers) // (2 * buyers))::DECIMAL(38, 0) * 0.01::DECIMAL(38, 2) AS repeat_90_pct,
    ((2 * 10000 * repeat_180_days::HUGEINT + buyers) // (2 * buyers))::DECIMAL(38, 0) * 0.01::DECIMAL(38, 2) AS repeat_180_pct
FROM cohorts
ORDER BY cohort_month NULLS LAST
