"""Scans restricted to the analysis window.

Each filter compares the bare time column with literal bounds, so it reaches the
Parquet reader as ``PushedFilters`` (row-group skipping) and, for tables
partitioned by day, as a partition filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.functions.content import content_completion, program_id, start_video_content_id
from powercohort.functions.periods import Period
from powercohort.functions.platforms import platform_type


def daily_window(daily: DataFrame, as_of=None) -> DataFrame:
    """Daily device rows of the four complete weeks before ``as_of``, repeats kept.

    Adds ``first_exposure_ds`` (E) and ``is_outcome`` (``ds >= E``).
    """
    p = Period.of(as_of)
    return (
        daily.where(p.day_filter("ds"))
        .withColumn("first_exposure_ds", F.lit(p.exposure))
        .withColumn("is_outcome", F.col("ds") >= F.lit(p.exposure))
    )


def hourly_window(hourly: DataFrame, as_of=None) -> DataFrame:
    """Hourly activity rows whose hour start falls in the window, all columns unchanged."""
    return hourly.where(Period.of(as_of).time_filter("hs"))


def events_window(events: DataFrame, as_of=None) -> DataFrame:
    """Events whose client time falls in the window, whatever their load date.

    Adds ``platform_type`` derived from the raw platform.
    """
    return events.where(Period.of(as_of).time_filter("ts")).withColumn("platform_type", platform_type("platform"))


def with_event_fields(events: DataFrame) -> DataFrame:
    """Add the derived event fields that funnel conditions may name."""
    return (
        events.withColumn("content_completion_pct", content_completion())
        .withColumn("program_id", program_id())
        .withColumn("start_video_content_id", start_video_content_id())
    )


def revenue_window(revenue: DataFrame, as_of=None) -> DataFrame:
    """Ad revenue rows in the window; NULL impressions and revenue become 0.0."""
    p = Period.of(as_of)
    return revenue.where(p.day_filter("ds")).select(
        "device_id",
        "ds",
        "device_first_seen_ts",
        "platform",
        F.coalesce(F.col("ad_impression_total_count").cast("double"), F.lit(0.0)).alias("ad_impression_total_count"),
        F.coalesce(F.col("gross_revenue").cast("double"), F.lit(0.0)).alias("gross_revenue"),
        F.lit(p.exposure).alias("first_exposure_ds"),
    )


def recent_event_names(events: DataFrame, as_of=None, days: int = 2) -> DataFrame:
    """Distinct event names loaded on or after ``as_of - days`` (no upper bound), sorted.

    Names are compared exactly; NULL names are excluded.  The distinct runs as a
    partial aggregate, so only one row per name and partition is shuffled.
    """
    import datetime as dt

    p = Period.of(as_of)
    since = p.as_of - dt.timedelta(days=days)
    return (
        events.where((F.col("date") >= F.lit(since)) & F.col("event_name").isNotNull())
        .select("event_name")
        .distinct()
        .orderBy("event_name")
    )
