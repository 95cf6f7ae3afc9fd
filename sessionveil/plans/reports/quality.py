"""Reports on message data quality and the feed's sampling bias."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from sessionveil.functions.clock import utc_day
from sessionveil.functions.dimensions import (
    is_valid_city,
    coalesce_unknown,
    public_continent,
    public_device,
)
from sessionveil.functions.values import parse_yyyymmdd
from sessionveil.operators.resampling import CITY_SHARE, rake
from sessionveil.privacy.analyses import TIME_BOUNDS
from sessionveil.sources.tables import read_table, create_small_table
from sessionveil.storage import checkpoint


def session_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day that Silver would drop or that would distort an analysis.

    Redelivered messages are deduplicated, and one message may fail several checks.
    """
    date = col("visit_date")
    time = col("summary.total_time_on_page")
    failure_conditions = {
        "null_date": date.isNull(),
        "bad_date": date.isNotNull() & parse_yyyymmdd(date).isNull(),
        "null_continent": col("geo.continent").isNull(),
        "unlisted_country": col("country").isNotNull() & col("listed").isNull(),
        "no_city": ~is_valid_city(),
        "null_time": time.isNull(),
        "time_out_of_bounds": ~time.between(*TIME_BOUNDS),
    }
    country_lookup = read_table(spark, data_dir, "geo_countries").selectExpr(
        "country", "true AS listed"
    )
    return (
        read_table(spark, data_dir, "session_events")
        .withColumn("country", col("geo.country"))
        .join(country_lookup, "country", "left")
        .groupBy(
            "message_id",
            utc_day("enqueued_at").alias("enqueued_day"),
            *(condition.alias(name) for name, condition in failure_conditions.items()),
        )
        .count()
        .groupBy("enqueued_day")
        .agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("messages"),
            *(count_if(name).alias(name) for name in failure_conditions),
        )
    )


def resample_bias_report(
    spark: SparkSession, data_dir: str, city_share: float = CITY_SHARE
) -> DataFrame:
    """Compare each country's share of the source with its expected share after stratified sampling.

    Sessions are stratified by whether they have a valid city. The expected share is null if either
    stratum is empty, since the feed cannot sample from it.
    """
    has_city = is_valid_city()
    country_counts = checkpoint(
        read_table(spark, data_dir, "raw_sessions")
        .groupBy(coalesce_unknown("geo.country").alias("country"))
        .agg(
            count_if(has_city).alias("with_city"),
            count_if(~has_city).alias("without_city"),
        )
    )
    stratum_sizes = country_counts.agg(
        F.sum("with_city"), F.sum("without_city")
    ).first()
    total_with_city, total_without_city = (
        lit(float(size or 0)) for size in stratum_sizes
    )
    with_city = col("with_city")
    without_city = col("without_city")
    source_share = (with_city + without_city) / (total_with_city + total_without_city)
    share_with_city = try_divide(with_city, total_with_city)
    share_without_city = try_divide(without_city, total_without_city)
    feed_share = city_share * share_with_city + (1 - city_share) * share_without_city
    return country_counts.withColumns(
        {
            "source_share": source_share,
            "feed_share": feed_share,
            "distortion": feed_share / source_share,
        }
    )


def rake_session_weights(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute session weights that match the source marginals for has_city, continent and device.

    Spark aggregates each table to at most 48 cells, then raking (iterative proportional fitting)
    runs on the driver.
    """
    dimensions = [is_valid_city(), public_continent(), public_device()]

    def collect_cell_sizes(table: str) -> dict[tuple, int]:
        rows = read_table(spark, data_dir, table).groupBy(*dimensions).count().collect()
        return {tuple(cell): size for *cell, size in rows}

    feed_sizes = collect_cell_sizes("session_events")
    source_sizes = collect_cell_sizes("raw_sessions")
    target_marginals = [Counter() for _ in dimensions]
    for cell, size in source_sizes.items():
        for marginal, category in zip(target_marginals, cell):
            marginal[category] += (
                size / sum(source_sizes.values()) * sum(feed_sizes.values())
            )
    cells = sorted(feed_sizes)
    sizes = [feed_sizes[cell] for cell in cells]
    return create_small_table(
        spark,
        "has_city boolean, continent string, device string, sessions bigint, weight double",
        has_city=[cell[0] for cell in cells],
        continent=[cell[1] for cell in cells],
        device=[cell[2] for cell in cells],
        sessions=sizes,
        weight=rake(cells, sizes, target_marginals, iterations),
    )
