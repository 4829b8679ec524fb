-- Per product category: the 20 words that most exceed their share in reviews with score 1 or 2.
, written AS (
    SELECT row_number() OVER () AS review, order_id, review_score <= 2 AND review_score >= 1 AS low,
        list_distinct(regexp_extract_all(lower(strip_accents(review_comment_message)), '[\p{L}\p{Nd}]+')) AS words
    FROM (SELECT DISTINCT * FROM stg_order_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL)
), placed AS (
    SELECT DISTINCT w.review, w.low, w.words, coalesce(p.product_category_name_english, 'unknown') AS product_category
    FROM written AS w
    JOIN stg_order_items AS i ON i.order_id = w.order_id
    LEFT JOIN dim_products AS p ON p.product_id = i.product_id
), shares AS (
    SELECT product_category, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews
    FROM placed
    GROUP BY product_category
), counted AS (
    SELECT product_category, word, count(*) AS review_count, count(*) FILTER (WHERE low) AS low_count
    FROM (SELECT product_category, low, unnest(words) AS word FROM placed)
    GROUP BY product_category, word
), marked AS (
    SELECT *, low_count::HUGEINT * reviews - review_count::HUGEINT * low_reviews AS beyond
    FROM counted JOIN shares USING (product_category)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY beyond DESC, word) AS rank
    FROM marked
    WHERE beyond > 0
)
SELECT
    product_category,
    rank::INTEGER AS rank,
    word,
    low_count,
    review_count,
    (((2 * 100 * beyond + reviews) // (2 * reviews))::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS excess
FROM ranked
WHERE rank <= 20
