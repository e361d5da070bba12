"""The engagement metrics an experiment can be sized on.

A :class:`Metric` says which device-day rows feed it (``rows``), the value of
each such row (``value``) and how a unit's rows are collected (``method``):

* ``SUM`` / ``MAX`` - of the value in the outcome period (0 before it);
* ``AVG`` - mean of the outcome-period values;
* ``SUMGREATERTHAN`` - 1.0 when the outcome-period sum exceeds 1, else 0.0.

The covariate applies the same method to pre-period values; an outcome-period
row adds 0 for devices first seen before the window and NULL for newer ones.

Values are Column expressions over *prepared* device-day rows
(:func:`prepare`), which carry a few helper columns shared by several metrics:
daily watch time, the per-day capped viewing hours, the day's ad impressions
and a retention marker.  Every metric of a request is evaluated in the same pass
over the same rows, and helper columns no requested metric uses are pruned by
Catalyst, so asking for one metric costs no more than computing it alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercohort.functions.timecols import day_start
from powercohort.operators.rollup import new_visitor_window, revenue_by_device_day

METHODS = ("SUM", "MAX", "AVG", "SUMGREATERTHAN")
DAILY_CAP_HOURS = 4.0
SECONDS_PER_HOUR = 3600.0


@dataclass(frozen=True)
class Metric:
    """One metric: emitted name, collection method, row filter, row value."""

    name: str
    method: str
    value: Callable[[], Column]
    rows: Callable[[], Column] | None = None
    needs: frozenset = field(default_factory=frozenset)

    def __post_init__(self):
        if self.method not in METHODS:
            raise ValueError(f"unknown collection method {self.method!r}; expected one of {METHODS}")

    def row_filter(self) -> Column:
        return self.rows() if self.rows is not None else F.lit(True)


def _watch() -> Column:
    """Daily watch seconds: on-demand plus live; NULL if either is NULL."""
    return F.col("_watch")


def _hours(col: str) -> Callable[[], Column]:
    return lambda: F.col(col).cast("double") / F.lit(SECONDS_PER_HOUR)


def _flag(cond: Callable[[], Column]) -> Callable[[], Column]:
    return lambda: F.when(cond(), F.lit(1.0)).otherwise(F.lit(0.0))


def _new_visitor() -> Column:
    """Rows in the device's first week after first seen."""
    return new_visitor_window("device_first_seen_ts")


def _new_viewer() -> Column:
    """Rows in the device's first week after first playback."""
    return new_visitor_window("device_first_view_ts")


def _returned_after_first_view() -> Column:
    later = day_start("ds") > F.col("device_first_view_ts") + F.expr("INTERVAL 1 DAYS")
    return later & (_watch() > 10)


METRICS: dict[str, Metric] = {
    m.name: m
    for m in (
        Metric("tvt", "SUM", lambda: _watch().cast("double") / F.lit(SECONDS_PER_HOUR)),
        Metric("tvt-capped", "SUM", lambda: F.col("_capped_hours"), needs=frozenset({"capped"})),
        Metric(
            "tvt-capped-new_visitors", "SUM", lambda: F.col("_capped_hours_new"), _new_visitor,
            needs=frozenset({"capped_new"}),
        ),
        Metric("registration-did_signup", "MAX", _flag(lambda: F.col("user_signup_count") > 0)),
        Metric("registration-did_activate", "MAX", _flag(lambda: F.col("device_registration_count") > 0)),
        Metric("visit", "SUM", lambda: F.col("visit_total_count").cast("double")),
        Metric("conversion", "MAX", _flag(lambda: _watch() > 10)),
        Metric("conversion-5min", "MAX", _flag(lambda: _watch() > 300)),
        Metric("conversion--new_visitors", "MAX", _flag(lambda: _watch() > 10), _new_visitor),
        Metric("conversion-5min-new_visitors", "MAX", _flag(lambda: _watch() > 300), _new_visitor),
        Metric("retention--new_viewers", "MAX", _flag(_returned_after_first_view), _new_viewer),
        Metric("retention", "SUMGREATERTHAN", lambda: F.lit(1.0), lambda: F.col("_viewing_day"),
               needs=frozenset({"retention"})),
        Metric("ad_impressions", "SUM", lambda: F.col("_day_impressions"), needs=frozenset({"revenue"})),
        Metric("tvt-vod_series", "SUM", _hours("series_tvt_sec")),
        Metric("tvt-vod_movie", "SUM", _hours("movie_tvt_sec")),
        Metric("tvt-avg", "AVG", lambda: _watch().cast("double") / F.lit(SECONDS_PER_HOUR)),
    )
}

# The fifteen metrics a full report covers (the averaging variant is extra).
REPORT_METRICS = (
    "tvt", "tvt-capped", "tvt-capped-new_visitors", "registration-did_signup", "registration-did_activate",
    "visit", "conversion", "conversion-5min", "conversion--new_visitors", "conversion-5min-new_visitors",
    "retention--new_viewers", "retention", "ad_impressions", "tvt-vod_series", "tvt-vod_movie",
)


def get_metric(metric: str | Metric) -> Metric:
    if isinstance(metric, Metric):
        return metric
    try:
        return METRICS[metric]
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; known: {sorted(METRICS)}") from None


def resolve(metrics: str | Metric | Iterable[str | Metric]) -> list[Metric]:
    if isinstance(metrics, (str, Metric)):
        metrics = [metrics]
    out = [get_metric(m) for m in metrics]
    if not out:
        raise ValueError("no metric requested")
    return out


def needs_revenue(metrics) -> bool:
    return any("revenue" in m.needs for m in resolve(metrics))


def prepare(device_days: DataFrame, metrics, revenue: DataFrame | None = None, as_of=None) -> DataFrame:
    """Add the helper columns the requested metrics read.

    * ``_watch``: ``tvt_sec + linear_tvt_sec`` (NULL if either is NULL);
    * ``_capped_hours``: the device-day-platform's summed watch hours, capped at
      4; every row of that group carries it, so a group of ``k`` rows counts it
      ``k`` times (``_capped_hours_new``: the same over first-week rows only);
    * ``_day_impressions``: the device-day's ad impressions on any platform, 0.0
      without ads (revenue is summed per device-day before the join);
    * ``_viewing_day``: marks one row per (device, day, type, platform, first
      seen) with more than 10 watch seconds.

    The windows partition by keys that contain ``device_id`` and ``ds``; the
    input is already clustered on both, so they add no exchange.
    """
    ms = resolve(metrics)
    needs = set().union(*[m.needs for m in ms])
    df = device_days.withColumn("_watch", F.col("tvt_sec") + F.col("linear_tvt_sec"))
    day = Window.partitionBy("device_id", "ds", "platform")
    cap = F.lit(DAILY_CAP_HOURS)
    if "capped" in needs:
        h = F.sum("_watch").over(day).cast("double") / F.lit(SECONDS_PER_HOUR)
        df = df.withColumn("_capped_hours", F.when(h > cap, cap).otherwise(h))
    if "capped_new" in needs:
        hn = F.sum(F.when(_new_visitor(), F.col("_watch"))).over(day).cast("double") / F.lit(SECONDS_PER_HOUR)
        df = df.withColumn("_capped_hours_new", F.when(hn > cap, cap).otherwise(hn))
    if "retention" in needs:
        w = Window.partitionBy("device_id", "ds", "platform_type", "platform", "device_first_seen_ts").orderBy(
            F.when(F.col("_watch") > 10, F.lit(0)).otherwise(F.lit(1)), F.col("device_first_view_ts")
        )
        df = df.withColumn("_viewing_day", (F.row_number().over(w) == 1) & F.coalesce(F.col("_watch") > 10, F.lit(False)))
    if "revenue" in needs:
        if revenue is None:
            raise ValueError("the ad_impressions metric needs the revenue table")
        rev = revenue_by_device_day(revenue, as_of).select("device_id", "ds", "day_impressions")
        df = df.join(rev, on=["device_id", "ds"], how="left").withColumn(
            "_day_impressions", F.coalesce(F.col("day_impressions"), F.lit(0.0))
        )
    return df


def metric_rows(prepared: DataFrame, metric: str | Metric) -> DataFrame:
    """Long-format metric rows of one metric: device-day keys, name, method and value."""
    m = get_metric(metric)
    return prepared.where(m.row_filter()).select(
        "device_id", "ds", "platform_type", "platform", "device_first_seen_ts", "first_exposure_ds",
        F.lit(m.name).alias("metric_name"),
        F.lit(m.method).alias("metric_collection_method"),
        m.value().cast("double").alias("metric_value"),
    )
