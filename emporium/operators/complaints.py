"""What buyers complain about."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import ratio
from emporium.operators.places import plain_spelling
from emporium.operators.reports import UNKNOWN_CATEGORY


def review_complaint_words(reviews: DataFrame, items: DataFrame, products_dim: DataFrame, k: int = 20) -> DataFrame:
    """Per product category, the ``k`` words that bad reviews (score 1 or 2) use most beyond their share.

    ``excess`` is how many more bad reviews hold the word than would if it were spread evenly over
    the category's reviews.  A review counts once per category of its order's items and once per
    word, repeated review rows count once, and words differ neither by accents nor by case.
    """
    category = f"coalesce(product_category_name_english, '{UNKNOWN_CATEGORY}') AS product_category"
    categories = (
        items.select("order_id", "product_id")
        .distinct()
        .join(products_dim.select("product_id", "product_category_name_english"), "product_id", "left")
        .selectExpr("order_id", category)
        .distinct()
    )
    plain = F.arrow_udf(lambda texts: pa.array([plain_spelling(t) for t in texts.to_pylist()], pa.string()), "string")
    written = (
        reviews.where("review_score IS NOT NULL AND review_comment_message IS NOT NULL")
        .distinct()
        .selectExpr("order_id", "CAST(review_score IN (1, 2) AS int) AS low", "review_comment_message AS message")
    )
    counts = [F.count("*").alias("review_count"), F.sum("low").alias("low_count")]
    all_reviews = written.select("order_id", "low").join(categories, "order_id").groupBy("product_category").agg(*counts)
    words = F.array_distinct(F.regexp_extract_all(plain("message"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    by_word = (
        written.select("order_id", "low", words.alias("words"))
        .join(categories, "order_id")
        .select("product_category", "low", F.explode("words").alias("word"))
        .groupBy("product_category", "word")
        .agg(*counts)
    )
    shares = all_reviews.selectExpr("product_category", "review_count AS reviews", "low_count AS low_reviews")
    # The excess times the number of reviews: a whole number, so ranks don't depend on rounding.
    beyond = "CAST(low_count AS decimal(19,0)) * reviews - CAST(review_count AS decimal(19,0)) * low_reviews"
    marked = by_word.join(shares, "product_category").withColumn("beyond", F.expr(beyond)).where("beyond > 0")
    by_excess = Window.partitionBy("product_category").orderBy(F.desc("beyond"), "word")
    return (
        marked.withColumn("rank", F.row_number().over(by_excess))
        .where(F.col("rank") <= k)
        .selectExpr("product_category", "rank", "word", "low_count", "review_count", f"{ratio('beyond', 'reviews')} AS excess")
    )
