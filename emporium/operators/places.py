"""Cities under one spelling, and freight by distance."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import exact_mean
from emporium.operators.reports import delivered_orders

EARTH_RADIUS_KM = 6371


def plain_spelling(text: str) -> str:
    """``text`` without accents, in lower case, each run of white space as one space."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", bare.lower())


def city_names_unify(places: DataFrame) -> DataFrame:
    """(state, city, unified_city, row_count) for each spelling in ``places`` (state, city).

    Spellings of one state that differ only in accents, case or white space are one city and take
    its most frequent spelling, the first by code point among equals.  Only distinct spellings are
    compared, however many rows there are.
    """
    plain = F.arrow_udf(lambda cities: pa.array([plain_spelling(c) for c in cities.to_pylist()], pa.string()), "string")
    spellings = places.where("city IS NOT NULL").groupBy("state", "city").agg(F.count("*").alias("row_count"))
    by_use = Window.partitionBy("state", "plain").orderBy(F.desc("row_count"), "city")
    unified = spellings.withColumn("plain", plain("city")).withColumn("unified_city", F.first("city").over(by_use))
    return unified.select("state", "city", "unified_city", "row_count")


def with_unified_city(table: DataFrame, cities: DataFrame, state: str, city: str) -> DataFrame:
    """All rows of ``table``, its column ``city`` in the spelling that ``cities`` gives it."""
    names = cities.select(F.col("state").alias("__state"), F.col("city").alias("__city"), "unified_city")
    joined = table.join(names, F.col(state).eqNullSafe(F.col("__state")) & (F.col(city) == F.col("__city")), "left")
    return joined.withColumn(city, F.col("unified_city")).select(*table.columns)


def zip_positions(geolocation: DataFrame) -> DataFrame:
    """(zip, latitude, longitude): the mean position of each zip prefix over its distinct rows."""
    placed = geolocation.distinct().where("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL")
    return placed.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.expr("CAST(sum(geolocation_lat) AS double) / count(1) AS latitude"),
        F.expr("CAST(sum(geolocation_lng) AS double) / count(1) AS longitude"),
    )


def freight_by_distance(
    items_fact: DataFrame, orders_fact: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Delivered items per distance between seller and customer: count, mean distance, freight and delivery days.

    Items are summed per seller and customer zip before the seller lookup, so a seller with a large
    share of all items has at most one row per zip there.
    """
    sums = ["item_count", "freight_sum", "freight_count", "days_sum", "days_count"]
    added = [F.sum(c).alias(c) for c in sums]
    per_customer = (
        items_fact.select("order_id", "seller_id", "freight_value")
        .join(delivered_orders(orders_fact, "customer_id", "delivery_days"), "order_id")
        .groupBy("seller_id", "customer_id")
        .agg(
            F.expr("count(1) AS item_count"),
            F.expr("sum(freight_value) AS freight_sum"),
            F.expr("count(freight_value) AS freight_count"),
            F.expr("sum(delivery_days) AS days_sum"),
            F.expr("count(delivery_days) AS days_count"),
        )
    )
    to_zip = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip"))
    from_zip = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_zip"))
    per_zip = per_customer.join(to_zip, "customer_id", "left").groupBy("seller_id", "to_zip").agg(*added)
    per_route = per_zip.join(from_zip, "seller_id", "left").groupBy("from_zip", "to_zip").agg(*added)
    positions = zip_positions(geolocation)
    placed = per_route.join(positions.toDF("from_zip", "from_lat", "from_lng"), "from_zip", "left").join(
        positions.toDF("to_zip", "to_lat", "to_lng"), "to_zip", "left"
    )
    half_chord = """pow(sin(radians(to_lat - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lng - from_lng) / 2), 2)"""
    # greatest and least skip NULL, so an unknown position is kept apart.
    distance = f"CASE WHEN from_lat + to_lat IS NOT NULL THEN 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1D, {half_chord}))) END"
    band = """CASE WHEN km IS NULL THEN 'unknown' WHEN km < 100 THEN 'under 100' WHEN km < 500 THEN '100-500'
        WHEN km < 1000 THEN '500-1000' WHEN km < 2000 THEN '1000-2000' ELSE '2000 and more' END"""
    bands = placed.withColumn("km", F.expr(distance)).groupBy(F.expr(band).alias("distance_band")).agg(*added, F.expr("sum(km * item_count) AS km_sum"))
    return bands.selectExpr(
        "distance_band",
        "item_count",
        "km_sum / item_count AS average_distance_km",
        f"{exact_mean('freight_sum', 'freight_count', total_scale=2)} AS average_freight",
        f"{exact_mean('days_sum', 'days_count')} AS average_delivery_days",
    )
