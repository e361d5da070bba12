"""Sample-size reports: cohort -> units -> CUPED -> baseline -> t-test size and duration.

Every report is one plan that computes the units once: a single aggregation gives
the segments' adjusted statistics, from which designs are sized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.functions.periods import Period
from powercohort.functions.predicates import as_condition
from powercohort.operators.cohorts import attribute_cohort, metric_cohort
from powercohort.operators.cuped import (
    SEGMENT_KEYS, counted_segments, cuped_adjusted_units, cuped_segments, segment_baseline,
)
from powercohort.operators.custom_metrics import Definition, custom_units
from powercohort.operators.funnels import funnel_cohort
from powercohort.operators.joint_covariates import joint_statistics
from powercohort.operators.metrics import REPORT_METRICS, prepare, resolve
from powercohort.operators.power import Design, design_grid, detectable_effect, sample_size_exact, weeks_required
from powercohort.operators.rates import Rate, rate_segments, rate_units
from powercohort.operators.rollup import device_days
from powercohort.operators.sessions import DEFAULT_GAP_SECONDS
from powercohort.operators.splits import false_positives
from powercohort.operators.titles import WATCHED_SHARE, title_audience, title_segments
from powercohort.operators.units import stack_units, units as build_units, wide_units
from powercohort.plans.output import publish_for_as_of, write_for_as_of
from powercohort.session import materialize

REPORT_COLUMNS = (
    "metric_name", "level", "platform", "observations", "avg_cuped_result", "std_cuped_result",
    "sample_required", "weeks_required",
)
EVENT_SAMPLE_MULTIPLIER = 1000.0


@dataclass(frozen=True)
class FunnelSpec:
    """An event-funnel cohort: steps, session gap, time limit and an optional row condition."""

    step2: object
    step1: object = None
    gap_seconds: float = DEFAULT_GAP_SECONDS
    limit_seconds: float | None = None
    condition: object = None

    def validate(self) -> "FunnelSpec":
        if self.step2 is None:
            raise ValueError("a funnel cohort needs a step-2 (primary) event")
        return self


@dataclass(frozen=True)
class Threshold:
    """A cumulative-usage cohort: measure, comparison and value(s)."""

    op: str
    value: object
    measure: str = "tvt_sec"


def baseline_from_units(units: DataFrame, multiplier: float = 1.0) -> DataFrame:
    """CUPED-adjusted segment baseline of a unit table."""
    return segment_baseline(cuped_segments(units), multiplier)


def size_baseline(baseline: DataFrame, design: Design = Design()) -> DataFrame:
    """Exact sample size and weeks for one design, in report columns."""
    design.validate()
    sized = weeks_required(sample_size_exact(baseline, design), design.allocation)
    return sized.select(*REPORT_COLUMNS)


def report_from_units(units: DataFrame, design: Design = Design(), multiplier: float = 1.0) -> DataFrame:
    return size_baseline(baseline_from_units(units, multiplier), design)


def cohort_for(hourly=None, daily=None, events=None, as_of=None, attribute=None, threshold: Threshold | None = None,
               funnel: FunnelSpec | None = None) -> DataFrame | None:
    """The cohort a report is restricted to, or None for every device.

    * attribute only: devices with a matching hourly row in the window;
    * threshold: devices passing it, among the attribute cohort (any hourly row
      in the window when no attribute is given);
    * funnel: the funnel (or event) cohort, then the threshold if given; an
      attribute condition then applies to the event rows.
    """
    cond = as_condition(attribute)
    if funnel is not None:
        funnel.validate()
        if cond is not None and funnel.condition is not None:
            raise ValueError("give an attribute or the funnel's own condition, not both")
        cohort = funnel_cohort(events, funnel.step1, funnel.step2, as_of, funnel.gap_seconds, funnel.limit_seconds,
                               cond if cond is not None else funnel.condition)
        if threshold is not None:
            cohort = metric_cohort(daily, threshold.op, threshold.value, threshold.measure, cohort)
        return cohort
    if threshold is not None:
        return metric_cohort(daily, threshold.op, threshold.value, threshold.measure,
                             attribute_cohort(hourly, as_of, cond))
    if cond is not None:
        return attribute_cohort(hourly, as_of, cond)
    return None


def sample_size_report(daily: DataFrame, metrics=("tvt",), as_of=None, design: Design = Design(),
                       cohort: DataFrame | None = None, revenue: DataFrame | None = None,
                       multiplier: float = 1.0) -> DataFrame:
    """Per metric and segment: devices, adjusted mean and deviation, devices needed per arm, weeks.

    Each metric fits its own CUPED coefficients; all metrics are reduced to units
    in one pass over the daily facts.
    """
    design.validate()
    ms = resolve(metrics)
    units = build_units(daily, ms, as_of, cohort, revenue)
    return report_from_units(units, design, multiplier)


def all_metrics_report(daily: DataFrame, revenue: DataFrame, as_of=None, design: Design = Design(),
                       cohort: DataFrame | None = None, multiplier: float = 1.0) -> DataFrame:
    """The report for all fifteen metrics over one cohort."""
    return sample_size_report(daily, REPORT_METRICS, as_of, design, cohort, revenue, multiplier)


def design_grid_report(daily: DataFrame, scenarios: DataFrame, metrics=("tvt",), as_of=None,
                       cohort: DataFrame | None = None, revenue: DataFrame | None = None,
                       multiplier: float = 1.0) -> DataFrame:
    """Every segment baseline against every valid design scenario."""
    base = baseline_from_units(build_units(daily, resolve(metrics), as_of, cohort, revenue), multiplier)
    grid = design_grid(base, scenarios, exact=True)
    return grid.select(
        "metric_name", "level", "platform", "scenario_id", "observations", "avg_cuped_result",
        "std_cuped_result", "sample_required", "weeks_required",
    )


def detectable_effect_report(daily: DataFrame, revenue: DataFrame, as_of=None, design: Design = Design(),
                             weeks: Sequence[int] = (1, 2, 4, 8), metrics=REPORT_METRICS) -> DataFrame:
    """Per metric, segment and test length: the smallest relative change that a test can detect."""
    base = baseline_from_units(build_units(daily, metrics, as_of, revenue=revenue))
    return detectable_effect(base, weeks, design).select(
        "metric_name", "level", "platform", "weeks", "first_arm", "detectable_d", "detectable_effect_relative"
    )


def aa_test_report(daily: DataFrame, as_of=None, metric="tvt", alpha: float = 0.05, revenue: DataFrame | None = None) -> DataFrame:
    """Per segment: how often a test without any change would have reported a difference on past data."""
    return false_positives(cuped_adjusted_units(build_units(daily, metric, as_of, revenue=revenue)), alpha)


def title_audience_report(events: DataFrame, daily: DataFrame, as_of=None, metric="tvt", design: Design = Design(),
                          share: float = WATCHED_SHARE, multiplier: float = EVENT_SAMPLE_MULTIPLIER,
                          revenue: DataFrame | None = None) -> DataFrame:
    """Per title: its audience, and the devices and weeks that a test on that audience needs."""
    segments = title_segments(build_units(daily, metric, as_of, revenue=revenue), title_audience(events, as_of, share))
    base = segments.withColumn("observations", F.col("observations") * F.lit(float(multiplier)))
    return weeks_required(sample_size_exact(base, design), design.allocation).select(
        "content_id", "observations", "avg_cuped_result", "std_cuped_result", "sample_required", "weeks_required"
    )


def custom_metrics_report(daily: DataFrame, definitions: Sequence[Definition], as_of=None, design: Design = Design(),
                          revenue: DataFrame | None = None, events: DataFrame | None = None) -> DataFrame:
    """The report for metrics that users define themselves."""
    return report_from_units(custom_units(daily, definitions, as_of, revenue, events), design)


def rate_metrics_report(daily: DataFrame, rates: Sequence[Rate], as_of=None, design: Design = Design(),
                        revenue: DataFrame | None = None, events: DataFrame | None = None) -> DataFrame:
    """The report for rates whose denominator varies between devices."""
    return size_baseline(segment_baseline(rate_segments(rate_units(daily, rates, as_of, revenue, events))), design)


def joint_covariates_report(daily: DataFrame, revenue: DataFrame, as_of=None, design: Design = Design(),
                            metrics=REPORT_METRICS) -> DataFrame:
    """The report with each metric's variance reduced by the earlier values of all ``metrics`` together."""
    wide = materialize(wide_units(prepare(device_days(daily, as_of), metrics, revenue, as_of), metrics, as_of))
    devices = counted_segments(stack_units(wide, metrics)).groupBy(*SEGMENT_KEYS).agg(
        F.count_if(F.col("counts") & F.col("device_id").isNotNull()).alias("observations")
    )
    return size_baseline(segment_baseline(devices.join(joint_statistics(wide, metrics), list(SEGMENT_KEYS))), design)


def publish_report(units: DataFrame, path: str, as_of, design: Design = Design(), multiplier: float = 1.0,
                   partition_by=()) -> DataFrame:
    """Size a unit table, write the report for ``as_of`` (replacing an earlier copy) and return it.

    The returned table reads the written files.
    """
    return publish_for_as_of(report_from_units(units, design, multiplier), path, Period.of(as_of).as_of, partition_by)


def write_report(report: DataFrame, path: str, as_of, partition_by=("metric_name",)) -> None:
    """Write a report for ``as_of``, replacing any earlier copy of that day (and metric)."""
    write_for_as_of(report, path, Period.of(as_of).as_of, partition_by)


def run_report(daily: DataFrame, path: str, metrics=("tvt",), as_of=None, design: Design = Design(),
               cohort: DataFrame | None = None, revenue: DataFrame | None = None, multiplier: float = 1.0) -> None:
    """Compute and write a report."""
    write_report(sample_size_report(daily, metrics, as_of, design, cohort, revenue, multiplier), path, as_of)

