"""Product metrics with buyer-level differential privacy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number

from sessionveil.functions import hits
from sessionveil.functions.values import whole_number
from sessionveil.operators.purchases import purchased_units
from sessionveil.privacy import DEFAULT_BUDGET, Budget, Unit, dp_count, dp_sum
from sessionveil.privacy.set_union import dp_set_union
from sessionveil.sources.tables import read_table

BUYER_UNIT = Unit("visitor_id", max_groups=3)
# Clipping bounds for a buyer's spend per category, in currency units.
SPEND_BOUNDS = (0, 200)
PRICE_SCALE = 1_000_000


def dp_revenue_by_category(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return DP revenue by category, capping each buyer at 3 categories and 200 spend in each."""
    units = purchased_units(
        read_table(spark, data_dir, "session_events"),
        "visitor_id",
        "purchase.category",
        whole_number("purchase.price").cast("double").alias("price"),
    )
    spend = units.groupBy("visitor_id", "category").agg(
        (F.sum("price") / PRICE_SCALE).alias("spend")
    )
    revenue = dp_sum(
        spend, ["category"], "spend", SPEND_BOUNDS, budget=budget, unit=BUYER_UNIT
    )
    return revenue.withColumnRenamed("dp_sum", "dp_revenue")


def dp_top_products(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET, top_n: int = 20
) -> DataFrame:
    """Return the top products by DP buyer count, capping each buyer at 3 products."""
    purchases = read_table(spark, data_dir, "session_events").select(
        "visitor_id", explode("purchases.sku").alias("sku")
    )
    order = [desc("dp_count"), "sku"]
    top_skus = (
        dp_count(purchases, ["sku"], budget=budget, unit=BUYER_UNIT)
        .orderBy(*order)
        .limit(top_n)
    )
    return top_skus.select(
        row_number().over(Window.orderBy(*order)).alias("position"),
        "sku",
        col("dp_count").alias("dp_buyers"),
    )


def dp_discover_products(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Release as many observed SKUs as DP set union allows, without a public product catalog."""
    visitor_skus = read_table(spark, data_dir, "raw_sessions").select(
        "visitor_id", explode(hits.products().product_sku).alias("sku")
    )
    return dp_set_union(visitor_skus, "visitor_id", "sku", budget)
