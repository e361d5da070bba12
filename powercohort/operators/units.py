"""Reduce device-day metric values to experiment units.

A unit is one (device, platform) with any input row for the metric in the
window.  ``metric_result`` collects the outcome period (``ds >= E``) and
``metric_covariate`` the pre-period, the covariate CUPED regresses on.

All requested metrics are reduced together, with two conditional aggregates per
metric evaluated in the same aggregation pass; the wide result is then stacked
into long form with ``inline``.  Both aggregation levels combine rows on the map
side before they shuffle, so a device with very many rows costs no single task
more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.functions.periods import Period
from powercohort.functions.timecols import day_start
from powercohort.operators.metrics import Metric, needs_revenue, prepare, resolve
from powercohort.operators.rollup import device_days as build_device_days

UNIT_COLUMNS = ("device_id", "platform", "platform_type", "metric_name", "metric_result", "metric_covariate")


def _post() -> Column:
    return F.col("ds") >= F.col("first_exposure_ds")


def result_term(m: Metric) -> Column:
    """Per-row contribution to the result: the value in the outcome period, 0 before it (AVG: NULL)."""
    r, v = m.row_filter(), m.value().cast("double")
    if m.method == "AVG":
        return F.when(r & _post(), v)
    return F.when(r, F.when(_post(), v).otherwise(F.lit(0.0)))


def covariate_term(m: Metric, old_device: Column) -> Column:
    """Per-row contribution to the covariate: the pre-period value; an outcome row adds 0
    for devices first seen before the window and NULL otherwise."""
    r, v = m.row_filter(), m.value().cast("double")
    return F.when(r, F.when(~_post(), v).when(old_device, F.lit(0.0)))


def _partials(m: Metric, i: int, old_device: Column) -> list[Column]:
    """First-level aggregates of one metric, per (device, platform, type)."""
    out = []
    for tag, term in (("r", result_term(m)), ("c", covariate_term(m, old_device))):
        if m.method == "MAX":
            out.append(F.max(term).alias(f"{tag}{i}"))
        else:
            out.append(F.sum(term).alias(f"{tag}{i}"))
            if m.method == "AVG":
                out.append(F.count(term).alias(f"{tag}{i}_n"))
    out.append(F.count(F.when(m.row_filter(), F.lit(1))).alias(f"n{i}"))
    return out


def _merged(m: Metric, i: int, tag: str) -> Column:
    """Second-level merge of the first-level aggregates into the unit value."""
    col = f"{tag}{i}"
    if m.method == "MAX":
        return F.max(col)
    if m.method == "SUM":
        return F.sum(col)
    if m.method == "AVG":
        return F.try_divide(F.sum(col), F.sum(f"{col}_n").cast("double"))
    return F.when(F.sum(col) > 1, F.lit(1.0)).otherwise(F.lit(0.0))


def type_columns(metrics) -> list[str]:
    """The column of :func:`wide_units` that holds each metric's platform type: metrics with the same row filter share one."""
    filters = [m.rows for m in resolve(metrics)]
    return [f"t{filters.index(rows)}" for rows in filters]


def wide_units(prepared: DataFrame, metrics, as_of=None) -> DataFrame:
    """One row per device and platform, with the values of the metric at position ``i`` in ``r<i>`` (result), ``c<i>``
    (covariate) and ``n<i>`` (input rows; 0 where the metric has no such unit), and its type as :func:`type_columns` says.

    Two levels: a hash aggregation by (device, platform, type) with fixed-width
    buffers, then a merge by (device, platform) over that much smaller table,
    which also picks the unit's type when rows disagree (the non-NULL maximum
    over the metric's own input rows).  Each level pre-aggregates on the map side.
    """
    ms = resolve(metrics)
    # Devices first seen before the period that precedes the exposure get a zero, not NULL, missing covariate.
    old = F.col("device_first_seen_ts") < day_start(F.date_sub("first_exposure_ds", 7 * Period.of(as_of).outcome_weeks))
    first = prepared.groupBy("device_id", "platform", "platform_type").agg(
        *[c for i, m in enumerate(ms) for c in _partials(m, i, old)]
    )
    merged = []
    types = type_columns(ms)
    for i, m in enumerate(ms):
        merged += [
            _merged(m, i, "r").alias(f"r{i}"),
            _merged(m, i, "c").alias(f"c{i}"),
            F.sum(f"n{i}").alias(f"n{i}"),
        ]
        if types[i] == f"t{i}":
            # A set of at most a few types per unit; an object-hash aggregate, so no sort is needed.
            merged.append(
                F.array_max(F.collect_set(F.when(F.col(f"n{i}") > 0, F.col("platform_type")))).alias(f"t{i}")
            )
    return first.groupBy("device_id", "platform").agg(*merged)


def stack_units(wide: DataFrame, metrics) -> DataFrame:
    """The rows of :func:`wide_units` in long form (see ``UNIT_COLUMNS``)."""
    ms = resolve(metrics)
    stacked = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("metric_name"),
                F.col(f"r{i}").alias("metric_result"),
                F.col(f"c{i}").alias("metric_covariate"),
                F.col(f"n{i}").alias("_rows"),
                F.col(kind).alias("platform_type"),
            )
            for i, (m, kind) in enumerate(zip(ms, type_columns(ms)))
        ]
    )
    return (
        wide.select("device_id", "platform", F.inline(stacked))
        .where(F.col("_rows") > 0)
        .select(*UNIT_COLUMNS)
    )


def unit_values(prepared: DataFrame, metrics, as_of=None) -> DataFrame:
    """Units of every requested metric in long form (see ``UNIT_COLUMNS``)."""
    return stack_units(wide_units(prepared, metrics, as_of), metrics)


def units(daily: DataFrame, metrics, as_of=None, cohort: DataFrame | None = None,
          revenue: DataFrame | None = None) -> DataFrame:
    """Units of the requested metrics from raw daily facts (optionally restricted to a cohort).

    Every metric is computed per device, so restricting rows to the cohort before
    the roll-up or restricting units after it gives the same units.  The units are
    restricted, as a device has few of them whatever its raw rows.
    """
    ms = resolve(metrics)
    if needs_revenue(ms) and revenue is None:
        raise ValueError("the ad_impressions metric needs the revenue table")
    every = unit_values(prepare(build_device_days(daily, as_of), ms, revenue, as_of), ms, as_of)
    return every if cohort is None else every.join(cohort.select("device_id"), on="device_id", how="left_semi")
