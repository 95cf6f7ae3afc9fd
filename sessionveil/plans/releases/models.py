"""Models and synthetic data with session-level pure differential privacy (no delta)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from sessionveil.functions.dimensions import (
    PUBLIC_CONTINENTS,
    PUBLIC_DEVICES,
    public_continent,
    public_device,
)
from sessionveil.functions.hits import array_size_or_zero
from sessionveil.functions.values import all_not_null, clip
from sessionveil.privacy import PURE_BUDGET
from sessionveil.privacy.analyses import TIME_BOUNDS
from sessionveil.privacy.histograms import dp_synthetic_rows
from sessionveil.privacy.models import Feature, dp_kmeans, fit_exact_and_private
from sessionveil.sources.tables import read_table
from sessionveil.storage import resolve_output_folder

# Upper bounds used to clip engagement metrics and normalize them to [0, 1].
PAGEVIEWS_SCALE = 20
EVENTS_SCALE = 10
TIME_SCALE = TIME_BOUNDS[1]
MILLIS_PER_MINUTE = 60_000

TRAINING_CUTOFF = datetime(2024, 3, 18, tzinfo=timezone.utc)
PURCHASE_FEATURES = (
    Feature("pageviews", "summary.num_pageviews", (1, 2, 3, 4, 6, 8, 12, 18, 27)),
    Feature("hits", "summary.num_hits", (2, 3, 4, 6, 8, 12, 18, 27, 40)),
    Feature("stayed", "summary.total_time_on_page"),
    Feature("on_desktop", "int(device.device_category = 'desktop')"),
    Feature("returning", "visit_number", (2,)),
)


def _purchase_label() -> Column:
    return (array_size_or_zero("purchases.sku") > 0).alias("purchased")


def dp_session_clusters(
    spark: SparkSession,
    data_dir: str,
    epsilon: float = PURE_BUDGET.epsilon,
    clusters: int = 4,
) -> DataFrame:
    """Return DP k-means centroids and cluster sizes for session engagement scaled to [0, 1]."""
    scales = {
        "pageviews": ("summary.num_pageviews", PAGEVIEWS_SCALE),
        "events": ("summary.num_events", EVENTS_SCALE),
        "time_on_page": ("summary.total_time_on_page", TIME_SCALE),
    }
    events = read_table(spark, data_dir, "session_events")
    points = events.filter(
        all_not_null(*(field for field, _ in scales.values()))
    ).select(
        *(
            (clip(field, 0, scale) / scale).alias(name)
            for name, (field, scale) in scales.items()
        )
    )
    # Grid resolution for centroid initialization. Scaled counts fall exactly on grid points.
    resolution = {
        "pageviews": PAGEVIEWS_SCALE,
        "events": EVENTS_SCALE,
        "time_on_page": 24,
    }
    centroids = dp_kmeans(points, resolution, clusters, epsilon)
    return centroids.withColumnRenamed("dp_count", "dp_sessions")


def dp_purchase_model(
    spark: SparkSession,
    data_dir: str,
    epsilon: float = PURE_BUDGET.epsilon,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train non-private and DP purchase models, and score sessions from the cutoff onward.

    The DP model protects its training messages. The scored rows are not protected.
    """
    events = read_table(spark, data_dir, "session_events")
    columns = [
        "message_id",
        _purchase_label(),
        *(feature.level() for feature in PURCHASE_FEATURES),
    ]
    is_training = col("enqueued_at") < training_cutoff
    exact_model, dp_model = fit_exact_and_private(
        events.filter(is_training).select(*columns).distinct(),
        PURCHASE_FEATURES,
        "purchased",
        epsilon,
    )
    holdout = events.filter(~is_training).select(*columns).distinct()
    return holdout.select(
        "message_id",
        "purchased",
        exact_model.probability().alias("raw_probability"),
        dp_model.probability().alias("dp_probability"),
    )


def dp_synthetic_silver(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epsilon: float = PURE_BUDGET.epsilon,
) -> DataFrame:
    """Write a shareable synthetic session table that approximates the real joint distribution."""
    pageviews = coalesce("summary.num_pageviews", lit(0))
    time = coalesce("summary.total_time_on_page", lit(0))
    sessions = read_table(spark, data_dir, "session_events").select(
        public_continent().alias("continent"),
        public_device().alias("device"),
        clip(pageviews, 0, PAGEVIEWS_SCALE).cast("int").alias("pageviews"),
        (clip(time, *TIME_BOUNDS) / MILLIS_PER_MINUTE).cast("int").alias("minutes"),
        _purchase_label(),
    )
    domains = {
        "continent": PUBLIC_CONTINENTS,
        "device": PUBLIC_DEVICES,
        "pageviews": range(PAGEVIEWS_SCALE + 1),
        "minutes": range(TIME_SCALE // MILLIS_PER_MINUTE + 1),
        "purchased": (False, True),
    }
    table = resolve_output_folder(spark, output_dir, "synthetic") / "synthetic_silver"
    return table.write(dp_synthetic_rows(sessions, domains, epsilon))
