"""Rates whose denominator varies between devices, such as revenue per second watched.

The mean of a rate's units is no rate, so each unit's value is linearised around its segment's rate (the delta method):
the values then average to the rate, and their deviation is that of the rate's estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.functions.predicates import EventSpec
from powercohort.operators.cuped import SEGMENT_KEYS, adjusted_statistics, counted_segments
from powercohort.operators.custom_metrics import Definition, custom_units
from powercohort.operators.joins import join_small
from powercohort.session import materialize


@dataclass(frozen=True)
class Rate:
    """A rate's name and its two parts, each a source of self-defined metrics."""

    name: str
    numerator: str | EventSpec
    denominator: str | EventSpec


def rate_units(daily: DataFrame, rates: Sequence[Rate], as_of=None, revenue: DataFrame | None = None,
               events: DataFrame | None = None) -> DataFrame:
    """Units with the numerator in ``metric_result`` and ``metric_covariate``, the denominator in ``base_result`` and
    ``base_covariate``.  Units without a result for both parts are left out."""
    parts = [Definition(part + rate.name, source) for rate in rates
             for part, source in (("n", rate.numerator), ("d", rate.denominator))]
    units = custom_units(daily, parts, as_of, revenue, events)
    name = F.col("metric_name")
    value = lambda part, column: F.max(F.when(name.startswith(part), F.col(column)))
    both = units.groupBy("device_id", "platform", "platform_type", F.expr("substring(metric_name, 2)").alias("rate")).agg(
        value("n", "metric_result").alias("metric_result"), value("n", "metric_covariate").alias("metric_covariate"),
        value("d", "metric_result").alias("base_result"), value("d", "metric_covariate").alias("base_covariate"),
    )
    return both.withColumnRenamed("rate", "metric_name").where("metric_result IS NOT NULL AND base_result IS NOT NULL")


def rate_segments(units: DataFrame) -> DataFrame:
    """Devices, and raw and CUPED-adjusted mean and deviation of each segment's rate.

    A segment whose denominators add up to 0 has no rate: all its figures but the devices are NULL.
    """
    segments = counted_segments(materialize(units), keep=("base_result", "base_covariate"))
    rates = segments.groupBy(*SEGMENT_KEYS).agg(
        F.try_divide(F.sum("metric_result"), F.sum("base_result")).alias("rate"), F.avg("base_result").alias("base")
    )
    apart = lambda part: F.col(f"metric_{part}") - F.col("rate") * F.col(f"base_{part}")
    linear = join_small(segments, materialize(rates), list(SEGMENT_KEYS)).withColumns({
        "metric_result": F.col("rate") + F.try_divide(apart("result"), F.col("base")),
        "metric_covariate": apart("covariate"),
    })
    return adjusted_statistics(linear, SEGMENT_KEYS, F.col("counts"))
