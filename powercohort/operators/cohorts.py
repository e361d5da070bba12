"""Cohorts: the set of devices an experiment would target.

A cohort is a one-column DataFrame of distinct ``device_id``; reports apply it
with a left-semi join, so a device selected through one platform contributes
all of its platforms.

* :func:`attribute_cohort` - devices with a matching hourly row in the window;
* :func:`cumulative_measure` / :func:`metric_cohort` - devices whose peak
  per-platform running total of a daily measure (over all history) passes a
  threshold;
* :func:`attribute_metric_cohort` - the two chained;
* :func:`combined_cohort` - any number of attribute, usage and event filters at once, in one scan of each table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from powercohort.functions.predicates import Condition, as_condition
from powercohort.operators.funnels import events_cohort
from powercohort.operators.rollup import MEASURES, restrict_to_cohort
from powercohort.operators.windows import hourly_window

METRIC_OPERATORS = ("=", "<>", ">", "<", ">=", "<=", "BETWEEN")
MEASURE_SUFFIXES = ("_count", "_sec")


def measure_columns(daily: DataFrame) -> list[str]:
    """Integer measures a usage threshold can use: columns ending in ``_count`` or ``_sec``."""
    return [
        f.name for f in daily.schema.fields
        if f.name.endswith(MEASURE_SUFFIXES) and isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType))
    ]


def attribute_cohort(hourly: DataFrame, as_of=None, condition: Condition | tuple | None = None) -> DataFrame:
    """Distinct devices with at least one hourly row in the window satisfying ``condition``.

    With no condition every device with any hourly row in the window qualifies;
    viewing is not required.  ``tvt_sec`` is compared per row, not as a total.
    The distinct is a partial aggregate, so each task ships one row per device.
    """
    rows = hourly_window(hourly, as_of)
    cond = as_condition(condition)
    if cond is not None:
        rows = cond.apply(rows)
    return rows.select("device_id").distinct()


def cumulative_measure(daily: DataFrame, measure: str = "tvt_sec", candidates: DataFrame | None = None) -> DataFrame:
    """Per device, type, platform and day over all history: the day's total and its running total.

    Output: device_id, platform_type, platform, ds, daily_filter_metric,
    cumul_filter_metric.  No date bound applies.  Daily totals are aggregated
    first (map-side partial aggregation, so a device with very many rows is
    combined before the shuffle); the running sum is then a window per
    (device, type, platform) ordered by day over one row per day.  Candidates
    restrict the daily totals, of which each device has few, by a join that Spark plans by their size.
    """
    if measure not in measure_columns(daily):
        raise ValueError(f"unknown measure {measure!r}; expected one of {measure_columns(daily)}")
    keys = ["device_id", "platform_type", "platform", "ds"]

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum(measure).alias("daily_filter_metric"))

    if candidates is None:
        day = totals(daily)
    else:
        day = totals(daily).join(candidates.select("device_id"), on="device_id", how="left_semi")
    w = Window.partitionBy("device_id", "platform_type", "platform").orderBy("ds").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return day.withColumn("cumul_filter_metric", F.sum("daily_filter_metric").over(w))


def metric_threshold(op: str, value) -> Condition:
    cond = Condition("peak", op, value).validate()
    if cond.operator not in METRIC_OPERATORS:
        raise ValueError(f"operator {op!r} is not a threshold comparison; expected one of {METRIC_OPERATORS}")
    return cond


def metric_cohort(daily: DataFrame, op: str, value, measure: str = "tvt_sec",
                  candidates: DataFrame | None = None) -> DataFrame:
    """Devices whose peak per-platform running total of ``measure`` compares true with ``value``.

    The peak is the largest running total over all platforms and days, not the
    device's total (2000 s on each of two platforms peaks at 2000).  A NULL peak,
    or a candidate without daily rows, never qualifies, even for ``<``.
    """
    cond = metric_threshold(op, value)
    peaks = cumulative_measure(daily, measure, candidates).groupBy("device_id").agg(
        F.max("cumul_filter_metric").alias("peak")
    )
    return cond.apply(peaks).select("device_id")


def attribute_metric_cohort(hourly: DataFrame, daily: DataFrame, op: str, value, as_of=None,
                            condition: Condition | tuple | None = None, measure: str = "tvt_sec") -> DataFrame:
    """Devices matching an hourly attribute condition that then pass a usage threshold."""
    return metric_cohort(daily, op, value, measure, attribute_cohort(hourly, as_of, condition))


def usage_cohort(daily: DataFrame, filters: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Devices whose peak per-platform running total meets its comparison for every (measure, operator, value).

    Each measure has its own peak, on whatever platform and day; all are found in one pass over the daily facts.
    """
    conditions = [metric_threshold(op, value) for _, op, value in filters]
    measures = list(dict.fromkeys(measure for measure, _, _ in filters))
    if unknown := set(measures) - set(measure_columns(daily)):
        raise ValueError(f"unknown measures {sorted(unknown)}; expected some of {measure_columns(daily)}")
    keys = ["device_id", "platform_type", "platform"]
    days = daily.groupBy(*keys, "ds").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.partitionBy(*keys).orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select("device_id", *[F.sum(m).over(so_far).alias(m) for m in measures])
    peaks = running.groupBy("device_id").agg(*[F.max(m).alias(m) for m in measures])
    for (measure, _, _), c in zip(filters, conditions, strict=True):
        peaks = Condition(measure, c.op, c.value).apply(peaks)
    return peaks.select("device_id")


def combined_cohort(hourly: DataFrame, daily: DataFrame, events: DataFrame, as_of=None, attributes: Sequence = (),
                    usage: Sequence[tuple[str, str, object]] = (), steps: Sequence = ()) -> DataFrame:
    """Devices that pass all filters, whose order doesn't matter.

    One hourly row of the window meets all ``attributes``; ``usage`` is as in :func:`usage_cohort`; and the device is in the
    event cohort of each of ``steps``, maybe in different sessions.  A table is read once however many filters
    it has, and not at all without any.
    """
    passed = []
    if attributes:
        rows = hourly_window(hourly, as_of)
        for condition in attributes:
            rows = as_condition(condition).apply(rows)
        passed.append(rows.select("device_id").distinct())
    if usage:
        passed.append(usage_cohort(daily, usage))
    if steps:
        passed.append(events_cohort(events, steps, as_of))
    if not passed:
        raise ValueError("no filter given")
    # Each table names a device at most once, so the devices named by all of them passed everything.
    named = reduce(DataFrame.unionAll, passed)
    return named.groupBy("device_id").agg(F.count("*").alias("n")).where(F.col("n") == len(passed)).select("device_id")


__all__ = [
    "MEASURES",
    "attribute_cohort",
    "attribute_metric_cohort",
    "combined_cohort",
    "cumulative_measure",
    "measure_columns",
    "metric_cohort",
    "usage_cohort",
]
