-- Per product sold in delivered orders: revenue, rank, running percent of all revenue and class.
, sold AS (
    SELECT i.product_id, sum(coalesce(i.price, 0))::DECIMAL(38, 2) AS revenue
    FROM fact_order_items AS i
    JOIN fact_orders AS o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered' AND i.product_id IS NOT NULL
    GROUP BY i.product_id
), ranked AS (
    SELECT
        product_id,
        revenue,
        row_number() OVER best AS revenue_rank,
        (sum(revenue) OVER best * 100)::HUGEINT AS reached,
        (sum(revenue) OVER () * 100)::HUGEINT AS total
    FROM sold
    WINDOW best AS (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT
    r.product_id,
    coalesce(p.product_category_name_english, 'unknown') AS product_category,
    r.revenue,
    r.revenue_rank,
    CASE WHEN total <> 0 THEN ((2 * 10000 * reached + total) // (2 * total))::DECIMAL(36, 0) * 0.01 END::DECIMAL(38, 2) AS cumulative_pct,
    CASE
        WHEN total = 0 THEN 'C'
        WHEN (reached - (revenue * 100)::HUGEINT) * 100 < 80 * total THEN 'A'
        WHEN (reached - (revenue * 100)::HUGEINT) * 100 < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked AS r
LEFT JOIN dim_products AS p ON r.product_id = p.product_id
