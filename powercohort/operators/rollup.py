"""Device-day roll-up of the daily facts and the row sets metrics are built on.

``device_days`` is the grain every metric starts from: one row per device,
first-seen stamp, first-view stamp, day, platform type and platform.  The raw
daily rows are hash-partitioned once by (``device_id``, ``ds``); the roll-up and
the per-day windows of the metrics (daily cap, retention marker) group by keys
that contain both, so Spark plans them on that single exchange.  Partitioning by
day as well as device spreads even a device holding a large share of all rows
over as many tasks as it has days; the per-unit aggregation that follows
combines rows on the map side before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.functions.periods import Period
from powercohort.functions.platforms import is_reported, platform_type
from powercohort.functions.timecols import day_start
from powercohort.operators.windows import daily_window, revenue_window

MEASURES = (
    "tvt_sec",
    "linear_tvt_sec",
    "series_tvt_sec",
    "movie_tvt_sec",
    "user_signup_count",
    "device_registration_count",
    "signup_or_registration_activity_count",
    "visit_total_count",
)
DEVICE_DAY_KEYS = ("device_id", "device_first_seen_ts", "device_first_view_ts", "ds", "platform_type", "platform")


def restrict_to_cohort(df: DataFrame, cohort: DataFrame | None, key: str = "device_id") -> DataFrame:
    """Keep rows whose device is in the cohort (a set of ``device_id``); no cohort keeps all.

    A left-semi join: it never multiplies rows, and Spark may broadcast the
    cohort at run time when AQE measures it small; a cohort can hold most
    devices, so no broadcast is forced.
    """
    if cohort is None:
        return df
    return df.join(cohort.select(key), on=key, how="left_semi")


def device_days(daily: DataFrame, as_of=None, cohort: DataFrame | None = None) -> DataFrame:
    """Sum the eight measures per device, stamps, day, type and platform in the window.

    NULLs group with NULLs; a measure is NULL only when all its inputs are NULL;
    negative corrections subtract.  Platform strings are kept as given.
    """
    p = Period.of(as_of)
    rows = restrict_to_cohort(daily_window(daily, p), cohort).repartition("device_id", "ds")
    summed = rows.groupBy(*DEVICE_DAY_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return summed.select(*DEVICE_DAY_KEYS, F.lit(p.exposure).alias("first_exposure_ds"), *MEASURES)


def new_visitor_window(ts: str = "device_first_seen_ts", days: int = 7) -> Column:
    """``day(ts) <= ds`` and ``ds`` (as midnight) ``< ts + days``; a NULL stamp fails.

    The span covers ``days + 1`` calendar days unless ``ts`` is exactly midnight.
    """
    c = F.col(ts)
    return (F.col("ds") >= F.to_date(c)) & (day_start("ds") < c + F.expr(f"INTERVAL {int(days)} DAYS"))


def new_visitor_days(device_days_df: DataFrame, days: int = 7) -> DataFrame:
    """Device-day rows in each device's first week after it was first seen."""
    return device_days_df.where(new_visitor_window("device_first_seen_ts", days))


def new_viewer_days(device_days_df: DataFrame, days: int = 7) -> DataFrame:
    """Device-day rows in each device's first week after its first playback."""
    return device_days_df.where(new_visitor_window("device_first_view_ts", days))


def revenue_by_device_day(revenue: DataFrame, as_of=None) -> DataFrame:
    """Impressions and revenue per device and day in the window, any platform, NULL as 0.

    Summed before any join (partial aggregation on the map side), so a join
    never multiplies the revenue rows.
    """
    return revenue_window(revenue, as_of).groupBy("device_id", "ds").agg(
        F.sum("ad_impression_total_count").alias("day_impressions"),
        F.sum("gross_revenue").alias("day_revenue"),
    )


def device_day_revenue(device_days_df: DataFrame, revenue: DataFrame, as_of=None) -> DataFrame:
    """Attach each day's ad impressions and revenue to every device-day platform row.

    Revenue matches on device and day only, so a device on two platforms gets the
    day's whole impressions on both.  One row per (device, day, platform, type,
    first seen); ``k`` device-day rows sharing that key (differing in first-view
    stamp) each carry the day's figures, hence ``k * S``.  Days without ads get
    0.0 impressions and NULL revenue.
    """
    keys = ["device_id", "ds", "platform", "platform_type", "device_first_seen_ts"]
    grouped = device_days_df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    rev = revenue_by_device_day(revenue, as_of)
    joined = grouped.join(rev, on=["device_id", "ds"], how="left")
    return joined.select(
        *keys,
        F.coalesce(F.col("_k") * F.col("day_impressions"), F.lit(0.0)).alias("ad_impression_total_count"),
        (F.col("_k") * F.col("day_revenue")).alias("gross_revenue"),
    )


def platform_type_map(daily: DataFrame) -> DataFrame:
    """Every raw platform value of the daily facts with its derived type, row count and reported flag."""
    return (
        daily.groupBy("platform")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "platform",
            platform_type("platform").alias("derived_type"),
            "rows",
            is_reported("platform").alias("reported"),
        )
    )
