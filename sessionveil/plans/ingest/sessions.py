"""Individual feed transformations, applied to typed session records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from sessionveil.functions import hits
from sessionveil.functions.dimensions import is_valid_city
from sessionveil.operators.resampling import count_strata, draw_by_city
from sessionveil.operators.sessions import (
    DEVICE_FIELDS,
    GEO_FIELDS,
    ID_FIELDS,
    assign_visit_numbers,
    summarise_sessions,
)
from sessionveil.sources.tables import read_table, create_small_table


def project_session_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the descriptive session fields that the feed is allowed to publish."""
    sessions = summarise_sessions(
        read_table(spark, data_dir, "raw_sessions"), ["arrival_seq"]
    )
    return sessions.select("arrival_seq", *ID_FIELDS, *GEO_FIELDS, *DEVICE_FIELDS)


def has_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each session has a valid city rather than a placeholder."""
    sessions = read_table(spark, data_dir, "raw_sessions")
    return sessions.select("arrival_seq", "geo.city", is_valid_city().alias("has_city"))


def split_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in the feed's two sampling strata. Fails if either is empty."""
    strata = count_strata(read_table(spark, data_dir, "raw_sessions"))
    sizes = {
        "has_city": [True, False],
        "sessions": [strata.with_city, strata.without_city],
    }
    return create_small_table(spark, "has_city boolean, sessions bigint", **sizes)


def resample_by_city(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample sessions with replacement to the input size, stratified so that 80% have a city."""
    sessions = read_table(spark, data_dir, "raw_sessions")
    sample = draw_by_city(sessions, "arrival_seq", count_strata(sessions), seed=seed)
    return sample.select(
        "draw_no", "arrival_seq", "visitor_id", is_valid_city().alias("has_city")
    )


def number_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each visitor's sessions from 1 in order of arrival; null ids share one counter."""
    sessions = read_table(spark, data_dir, "raw_sessions").select(
        "arrival_seq", "visitor_id"
    )
    return assign_visit_numbers(sessions, "arrival_seq")


def count_hits_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total hits, page views and events for each session."""
    return read_table(spark, data_dir, "raw_sessions").select(
        "arrival_seq",
        hits.hit_count().alias("num_hits"),
        hits.count_hits_of_type(hits.PAGE).alias("num_pageviews"),
        hits.count_hits_of_type(hits.EVENT).alias("num_events"),
    )


def sum_hit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each session's numeric hit times. Gold reports this total as the session duration."""
    sessions = read_table(spark, data_dir, "raw_sessions")
    return sessions.select(
        "arrival_seq", hits.total_hit_time().alias("total_time_on_page")
    )


def extract_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchased product, numbered per session in hit and product order."""
    return (
        read_table(spark, data_dir, "raw_sessions")
        .select(
            "arrival_seq",
            "visitor_id",
            posexplode(hits.purchases()).alias("at", "purchase"),
        )
        .selectExpr("arrival_seq", "at + 1L AS purchase_no", "visitor_id", "purchase.*")
    )
