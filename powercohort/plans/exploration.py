"""Exploration jobs that help choose cohort and funnel settings before sizing a test.

Each answers a "how many devices / sessions if ..." question for several
settings at once.  Where the settings share work, one pass computes all of them
(e.g. session counts for every gap come from one set of pauses;
cohort sizes for every threshold from one set of per-device peaks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powercohort.functions.platforms import platform_type
from powercohort.functions.predicates import Condition
from powercohort.functions.timecols import MICROS_PER_SECOND
from powercohort.operators.cohorts import attribute_cohort, cumulative_measure, metric_threshold
from powercohort.operators.funnels import QUALIFYING_EVENTS, converts, funnel_events, funnel_sessions, step_activity
from powercohort.operators.sessions import activity, merge_activity, pause_before
from powercohort.operators.windows import events_window, hourly_window


def sessions_by_gap(events: DataFrame, as_of=None, gaps_minutes: Sequence[int] = (5, 30, 60, 720)) -> DataFrame:
    """Sessions, devices and events in the window for each gap length.

    A session starts at a device's first event and after every pause longer than the gap.  Chunks no longer than the
    smallest gap hold no such pause, so the pauses between them answer all gaps in one aggregation.
    """
    chunks = activity(events_window(events, as_of), min(gaps_minutes) * 60).withColumn("pause", pause_before())
    first = F.col("pause").isNull()
    after = lambda minutes: F.count_if(first | (F.col("pause") > F.lit(int(minutes * 60 * MICROS_PER_SECOND))))
    counts = chunks.agg(
        F.count_if(first).alias("devices"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.array(*[F.struct(F.lit(int(g)).cast("long").alias("gap_minutes"), after(g).alias("sessions")) for g in gaps_minutes]).alias("gaps"),
    )
    return counts.select(F.inline("gaps"), "devices", "events").select("gap_minutes", "sessions", "devices", "events")


#: Seconds that no pause between two events exceeds: the limit of a funnel without one.
ANY_TIME = 2**60


def funnel_devices_by_limit(events: DataFrame, as_of=None, step1="PageLoadEvent", step2="PlayProgressEvent",
                            gaps_minutes: Sequence[int] = (30, 720), limits_seconds: Sequence[int | None] = (None, 600),
                            condition=None, qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """Funnel cohort size for every (gap, limit) pair.

    The activity of chunks no longer than the smallest gap is computed once and copied for each gap, which is a device key of
    its own; every limit is then one more conditional aggregate of the same sessions.
    """
    chunks = step_activity(funnel_events(events, as_of, condition), step1, step2, min(gaps_minutes) * 60, qualifying)
    gaps = F.array(*[F.lit(int(g)).cast("long") for g in gaps_minutes])
    by = ("device_id", "gap_minutes")
    chunks = chunks.withColumn("gap_minutes", F.explode(gaps)).withColumn("pause", pause_before(by))
    opens = F.coalesce((F.col("pause") > F.col("gap_minutes") * 60 * MICROS_PER_SECOND).cast("long"), F.lit(1))
    so_far = Window.partitionBy(*by).orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    sessions = merge_activity(chunks.withColumn("session_num", F.sum(opens).over(so_far)), *by, "session_num")
    within = lambda limit: converts(F.col("first1"), F.col("first2"), F.col("last2"), ANY_TIME if limit is None else limit)
    devices = sessions.groupBy(*by).agg(
        F.bool_or("qualifying").alias("q"), *[F.bool_or(within(x)).alias(f"l{i}") for i, x in enumerate(limits_seconds)]
    )
    counts = F.array(*[F.struct(F.lit(x).cast("long").alias("limit_sec"), F.count_if(F.col("q") & F.col(f"l{i}")).alias("devices"))
                       for i, x in enumerate(limits_seconds)])
    found = devices.groupBy("gap_minutes").agg(counts.alias("limits"))
    # A gap without any event has no row yet; its counts are zero.
    none = F.array(*[F.struct(F.lit(x).cast("long").alias("limit_sec"), F.lit(0).cast("long").alias("devices")) for x in limits_seconds])
    every = events.sparkSession.range(1).select(F.explode(gaps).alias("gap_minutes"))
    return every.join(found, "gap_minutes", "left").select("gap_minutes", F.inline(F.coalesce("limits", none)))


def metric_cohort_sizes(hourly: DataFrame, daily: DataFrame, as_of=None, measure: str = "tvt_sec", op: str = ">=",
                        thresholds: Sequence[float] = (600, 3600, 36000)) -> DataFrame:
    """Devices passing each usage threshold among devices active in the hourly window.

    Peaks are computed once per device; each threshold is one conditional count.
    """
    for t in thresholds:
        metric_threshold(op, t)
    peaks = cumulative_measure(daily, measure, attribute_cohort(hourly, as_of)).groupBy("device_id").agg(
        F.max("cumul_filter_metric").alias("peak")
    )
    counts = peaks.agg(*[F.count(F.when(Condition("peak", op, t).column(), 1)).alias(f"t{i}")
                         for i, t in enumerate(thresholds)])
    rows = F.array(*[F.struct(F.lit(t).cast("long").alias("threshold"), F.col(f"t{i}").alias("devices"))
                     for i, t in enumerate(thresholds)])
    return counts.select(F.inline(rows))


def event_vs_hourly_device_coverage(events: DataFrame, hourly: DataFrame, as_of=None,
                                    qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """Devices with qualifying events against devices in the hourly table, per platform type and overall."""
    h = hourly_window(hourly, as_of).select("device_id", "platform_type").distinct().withColumn("_h", F.lit(True))
    e = (
        events_window(events, as_of)
        .where(F.col("event_name").isin(*qualifying))
        .select("device_id", platform_type("platform").alias("platform_type"))
        .distinct()
        .withColumn("_e", F.lit(True))
    )
    both = h.join(e, on=["device_id", "platform_type"], how="full_outer").select(
        "device_id", "platform_type", F.coalesce("_h", F.lit(False)).alias("_h"),
        F.coalesce("_e", F.lit(False)).alias("_e"),
    )
    overall = both.groupBy("device_id").agg(F.bool_or("_h").alias("_h"), F.bool_or("_e").alias("_e")).withColumn(
        "platform_type", F.lit("ALL")
    )

    def counts(df: DataFrame) -> DataFrame:
        return df.groupBy("platform_type").agg(
            F.count(F.when(F.col("_h"), 1)).alias("hourly_devices"),
            F.count(F.when(F.col("_e"), 1)).alias("event_devices"),
            F.count(F.when(F.col("_h") & F.col("_e"), 1)).alias("both_devices"),
        )

    return counts(both).unionByName(counts(overall.select("device_id", "platform_type", "_h", "_e")))


def funnel_conversion_daily(events: DataFrame, as_of=None, step1="PageLoadEvent", step2="PlayProgressEvent",
                            gap_seconds: float = 1800, limit_seconds=None, condition=None,
                            qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """Per day of a session's first event: sessions, converting and qualifying sessions, converting devices."""
    chunks = step_activity(funnel_events(events, as_of, condition), step1, step2, gap_seconds, qualifying)
    return funnel_sessions(chunks, gap_seconds, limit_seconds).groupBy(F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("converts"), 1)).alias("converting"),
        F.count(F.when(F.col("qualifying"), 1)).alias("qualifying"),
        F.count_distinct(F.when(F.col("converts"), F.col("device_id"))).alias("converting_devices"),
    )
