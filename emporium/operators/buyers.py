"""What buying persons are worth, and what they buy together.

A person is a customer_unique_id, over all of its customer ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import percent
from emporium.operators.models import payment_totals
from emporium.operators.reports import delivered_orders


def purchases_by_person(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: date of the latest delivered order, number of delivered orders and their payments.

    Orders are summed per customer id before the customer lookup.
    """
    per_customer = (
        orders.where("order_status = 'delivered'")
        .select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .join(payment_totals(payments), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.max("purchase_date").alias("latest"), F.count("*").alias("orders"), F.sum("total_payment_value").alias("value"))
    )
    known = customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    return (
        per_customer.join(known, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("latest").alias("latest"),
            F.sum("orders").alias("order_count"),
            F.expr("CAST(coalesce(sum(value), 0) AS decimal(38,2)) AS total_value"),
        )
    )


def fifth_of(persons: DataFrame, measure: str) -> Column:
    """Score from 1 to 5 of each person: 1 plus the whole part of 5 times the share who have less of ``measure``.

    Persons are counted per value, and values are ranked within ranges and the ranges among
    themselves, so no task ranks all persons.
    """
    values = persons.groupBy(F.col(measure).alias("value")).agg(F.count("*").alias("n"))
    values = values.withColumn("range", F.floor(F.signum("value") * F.sqrt(F.abs("value"))))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("range").agg(F.sum("n").alias("size"))
    ranges = ranges.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("below"), F.sum("size").over(Window.partitionBy(F.lit(0))).alias("all"))
    inside = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    less = F.col("below") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    scored = values.join(ranges, "range").select("value", (F.floor(5 * less / F.col("all")) + 1).cast("int").alias("score"))
    limits = scored.agg(F.struct(*[F.min(F.when(F.col("score") >= score, F.col("value"))).alias(f"from_{score}") for score in range(2, 6)])).scalar()
    reached = [F.coalesce((F.col(measure) >= limits[f"from_{score}"]).cast("int"), F.lit(0)) for score in range(2, 6)]
    return sum(reached, F.lit(1))


def customer_value_scores(persons: DataFrame) -> DataFrame:
    """Recency, frequency and value of each person of :func:`purchases_by_person`, scored from 1 to 5.

    Equal values share a score.  ``persons`` is read several times, so it should be stored.
    """
    last_day = persons.agg(F.max("latest")).scalar()
    # As a negative number, more is better in this measure too.
    persons = persons.withColumn("days_ago", F.date_diff("latest", last_day))
    return persons.select(
        "customer_unique_id",
        (-F.col("days_ago")).alias("recency_days"),
        "order_count",
        "total_value",
        fifth_of(persons, "days_ago").alias("recency_score"),
        fifth_of(persons, "order_count").alias("frequency_score"),
        fifth_of(persons, "total_value").alias("value_score"),
    )


def bought_together(items: DataFrame, orders: DataFrame, customers: DataFrame, most: int = 5) -> DataFrame:
    """For each product, the ``most`` products that the most of its buyers also bought.

    A person counts once per product.  Each pair of products is counted once and then listed for
    both, and adaptive execution splits the join where one person bought very many products.
    """
    buying = delivered_orders(orders, "customer_id").join(
        customers.where("customer_unique_id IS NOT NULL").select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id"
    )
    bought = items.where("product_id IS NOT NULL").select("order_id", "product_id").join(buying, "order_id").select("person", "product_id").distinct()
    other = bought.withColumnRenamed("product_id", "other_product_id")
    pairs = bought.join(other, "person").where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(F.count("*").alias("shared_buyers"))
    both = pairs.unionByName(pairs.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "shared_buyers"))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "other_product_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return top.join(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), "product_id").selectExpr(
        "product_id", "rank", "other_product_id", "shared_buyers", f"{percent('shared_buyers', 'buyers')} AS buyer_share_pct"
    )
