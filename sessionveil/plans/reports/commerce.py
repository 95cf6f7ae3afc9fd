"""Sales reports built from the purchases in session events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    struct,
)

from sessionveil.functions.dimensions import coalesce_unknown
from sessionveil.functions.values import all_not_null, sum_or_zero, whole_number
from sessionveil.operators.ordered import first_per_group
from sessionveil.operators.purchases import frequent_pairs, purchased_units
from sessionveil.sources.tables import read_table


def revenue_by_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, buyers and revenue in micros per visit date and product category.

    Units with a non-numeric price are reported in ``unpriced_units`` and add no revenue.
    """
    units = purchased_units(
        read_table(spark, data_dir, "session_events").filter("visit_date IS NOT NULL"),
        "visit_date",
        "visitor_id",
        coalesce_unknown("purchase.category").alias("category"),
        whole_number("purchase.price").alias("price"),
    )
    return units.groupBy("visit_date", "category").agg(
        count("*").alias("units"),
        count_if(col("price").isNull()).alias("unpriced_units"),
        sum_or_zero("price").alias("revenue_micros"),
        count_distinct("visitor_id").alias("buyers"),
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each country's top products by units sold, with their share of the country total."""
    events = read_table(spark, data_dir, "session_events")
    units = purchased_units(events, "geo.country", "purchase.sku", "visitor_id").filter(
        all_not_null("country", "sku")
    )
    product_totals = units.groupBy("country", "sku").agg(
        count("*").alias("units"), count_distinct("visitor_id").alias("buyers")
    )
    country_totals = units.groupBy("country").agg(count("*").alias("all_units"))
    return (
        first_per_group(product_totals, ["country"], [desc("units"), "sku"], top_n)
        .join(country_totals, "country")
        .selectExpr(
            "country",
            "position",
            "sku",
            "units",
            "buyers",
            "units / all_units AS unit_share",
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A basket is the set of products purchased across all messages of a session.
    """
    basket_items = (
        read_table(spark, data_dir, "session_events")
        .filter(all_not_null("visitor_id", "visit_id"))
        .select(
            struct("visitor_id", "visit_id").alias("basket"),
            explode("purchases.sku").alias("item"),
        )
        .filter("item IS NOT NULL")
    )
    pairs = frequent_pairs(basket_items, min_baskets)
    return pairs.withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})
