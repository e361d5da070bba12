"""Standard runs of every job over one data folder, with documented defaults.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame with the job's
columns.  Defaults: ``as_of`` 2024-04-03 (window 2024-03-04 .. 2024-03-31,
exposure 2024-03-18), the ``tvt`` metric, a 1% relative effect, one treatment,
half the traffic, power 0.8, alpha 0.05, equal arms, a two-sided test; funnels
go from ``PageLoadEvent`` to ``PlayProgressEvent`` with a 30-minute session gap;
usage cohorts need at least 3,600 viewing seconds.  Jobs that persist results
(loads, history, samples) write under the session's checkpoint folder and
return the table they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powercohort.functions.periods import DEFAULT_AS_OF
from powercohort.functions.predicates import Condition, EventSpec
from powercohort.operators import (
    accounts, cohorts, cuped, enrollment, exposures, funnels, power, rollup, sessions, sketches, windows,
)
from powercohort.operators.custom_metrics import Definition, custom_units
from powercohort.operators.metrics import REPORT_METRICS
from powercohort.operators.rates import Rate
from powercohort.operators.units import units as build_units
from powercohort.plans import exploration, history, reports, sampled
from powercohort.plans.output import publish_for_as_of
from powercohort.session import materialize, table_path
from powercohort.sources.loads import load_table
from powercohort.sources.tables import Tables

AS_OF = DEFAULT_AS_OF
STEP1 = "PageLoadEvent"
STEP2 = "PlayProgressEvent"
ATTRIBUTE = Condition("country", "=", "US")
THRESHOLD = reports.Threshold(">=", 3600)
#: Attributes of one hourly row, peaks of daily measures, and events: a device passes all of them.
COMBINED_FILTERS = (
    (Condition("platform", "IN", ("ROKU", "AMAZON")), Condition("country", "=", "US")),
    (("tvt_sec", ">=", 3600), ("visit_total_count", ">=", 3)),
    (EventSpec(("SearchEvent",)), EventSpec(("PlayProgressEvent",), Condition("content_completion_pct", ">=", 0.7))),
)
CUSTOM_METRICS = (
    Definition("revenue", "gross_revenue"),
    Definition("account-success", EventSpec(("AccountEvent",), Condition("status", "=", "SUCCESS")), "MAX"),
    Definition("search-days", EventSpec(("SearchEvent",))),
    Definition("account-activity", "signup_or_registration_activity_count"),
)
RATES = (
    Rate("account-success-rate", EventSpec(("AccountEvent",), Condition("status", "=", "SUCCESS")), EventSpec(("AccountEvent",))),
    Rate("revenue-per-second", "gross_revenue", "tvt_sec"),
)
UNIT_COLUMNS = ["device_id", "platform", "platform_type", "metric_name", "metric_result", "metric_covariate"]


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _out(spark: SparkSession, root: str, name: str) -> str:
    """The job's output table for one data folder: reruns replace their day, other folders stay apart."""
    digest = hashlib.sha1(str(root).rstrip("/").encode()).hexdigest()[:12]
    return table_path(spark, f"{name}-{digest}")


# ---- windows and roll-ups -------------------------------------------------

def daily_window(spark, root) -> DataFrame:
    return windows.daily_window(_t(spark, root).daily, AS_OF).select(
        "device_id", "ds", "platform", "tvt_sec", "first_exposure_ds", "is_outcome"
    )


def hourly_window(spark, root) -> DataFrame:
    return windows.hourly_window(_t(spark, root).hourly, AS_OF).select("device_id", "hs", "platform", "tvt_sec")


def events_window(spark, root) -> DataFrame:
    return windows.events_window(_t(spark, root).events, AS_OF).select(
        "event_id", "device_id", "ts", "event_name", "platform", "platform_type"
    )


def revenue_window(spark, root) -> DataFrame:
    return windows.revenue_window(_t(spark, root).revenue, AS_OF)


def recent_event_names(spark, root) -> DataFrame:
    return windows.recent_event_names(_t(spark, root).events, AS_OF, 2)


def device_days(spark, root) -> DataFrame:
    return rollup.device_days(_t(spark, root).daily, AS_OF).select(
        *rollup.DEVICE_DAY_KEYS, "first_exposure_ds", *rollup.MEASURES
    )


def platform_type_map(spark, root) -> DataFrame:
    return rollup.platform_type_map(_t(spark, root).daily)


def event_content_fields(spark, root) -> DataFrame:
    ev = windows.with_event_fields(windows.events_window(_t(spark, root).events, AS_OF))
    return ev.dropDuplicates(["event_id"]).select(
        "event_id", "content_completion_pct", "program_id", "start_video_content_id"
    )


def new_visitor_days(spark, root) -> DataFrame:
    return rollup.new_visitor_days(rollup.device_days(_t(spark, root).daily, AS_OF)).select(*rollup.DEVICE_DAY_KEYS)


def new_viewer_days(spark, root) -> DataFrame:
    return rollup.new_viewer_days(rollup.device_days(_t(spark, root).daily, AS_OF)).select(*rollup.DEVICE_DAY_KEYS)


def device_day_revenue(spark, root) -> DataFrame:
    t = _t(spark, root)
    return rollup.device_day_revenue(rollup.device_days(t.daily, AS_OF), t.revenue, AS_OF)


# ---- units ----------------------------------------------------------------

def metric_units(spark, root, metric: str) -> DataFrame:
    """Units of one metric over all devices."""
    t = _t(spark, root)
    return build_units(t.daily, metric, AS_OF, revenue=t.revenue).select(*UNIT_COLUMNS)


def units_tvt(spark, root):
    return metric_units(spark, root, "tvt")


def units_tvt_capped(spark, root):
    return metric_units(spark, root, "tvt-capped")


def units_tvt_capped_new_visitors(spark, root):
    return metric_units(spark, root, "tvt-capped-new_visitors")


def units_did_signup(spark, root):
    return metric_units(spark, root, "registration-did_signup")


def units_did_activate(spark, root):
    return metric_units(spark, root, "registration-did_activate")


def units_visits(spark, root):
    return metric_units(spark, root, "visit")


def units_conversion(spark, root):
    return metric_units(spark, root, "conversion")


def units_conversion_5min(spark, root):
    return metric_units(spark, root, "conversion-5min")


def units_conversion_new_visitors(spark, root):
    return metric_units(spark, root, "conversion--new_visitors")


def units_conversion_5min_new_visitors(spark, root):
    return metric_units(spark, root, "conversion-5min-new_visitors")


def units_retention_new_viewers(spark, root):
    return metric_units(spark, root, "retention--new_viewers")


def units_retention(spark, root):
    return metric_units(spark, root, "retention")


def units_ad_impressions(spark, root):
    return metric_units(spark, root, "ad_impressions")


def units_tvt_vod_series(spark, root):
    return metric_units(spark, root, "tvt-vod_series")


def units_tvt_vod_movie(spark, root):
    return metric_units(spark, root, "tvt-vod_movie")


def units_tvt_daily_average(spark, root):
    return metric_units(spark, root, "tvt-avg")


def unit_table(spark, root) -> DataFrame:
    """All fifteen metrics' units, computed in one pass."""
    t = _t(spark, root)
    return build_units(t.daily, REPORT_METRICS, AS_OF, revenue=t.revenue).select(
        "metric_name", "device_id", "platform_type", "platform", "metric_result", "metric_covariate"
    )


def unit_table_build(spark, root) -> DataFrame:
    """Write the unit table for the default day under the checkpoint folder and read it back."""
    t = _t(spark, root)
    path = _out(spark, root, "unit_table")
    return history.build_unit_table(spark, t.daily, t.revenue, path, AS_OF)


# ---- CUPED and sizing -----------------------------------------------------

def segment_moments(spark, root):
    return cuped.segment_moments(units_tvt(spark, root))


def cuped_theta(spark, root):
    return cuped.cuped_theta(units_tvt(spark, root))


def cuped_adjusted_units(spark, root):
    return cuped.cuped_adjusted_units(units_tvt(spark, root))


def cuped_segments(spark, root):
    return cuped.cuped_segments(units_tvt(spark, root))


def segment_baseline(spark, root):
    return reports.baseline_from_units(units_tvt(spark, root))


def sample_size_exact_t(spark, root):
    sized = power.sample_size_exact(segment_baseline(spark, root), power.Design())
    return sized.select("metric_name", "level", "platform", "d", "sample_required_raw", "sample_required")


def sample_size_fast(spark, root):
    grid = power.design_grid(segment_baseline(spark, root), _t(spark, root).scenarios, exact=False)
    return grid.select(
        "metric_name", "level", "platform", "scenario_id", "d", "sample_required_raw", "sample_required"
    )


def weeks_required(spark, root):
    design = power.Design()
    sized = power.sample_size_exact(segment_baseline(spark, root), design)
    return power.weeks_required(sized, design.allocation).select(
        "metric_name", "level", "platform", "observations", "sample_required", "weeks_required"
    )


def cuped_variance_reduction(spark, root):
    t = _t(spark, root)
    units = build_units(t.daily, REPORT_METRICS, AS_OF, revenue=t.revenue)
    return cuped.cuped_variance_reduction(cuped.cuped_segments(units))


def segment_device_count_approx(spark, root):
    return sketches.segment_device_count_approx(units_tvt(spark, root))


def unit_result_quantiles_approx(spark, root):
    return sketches.unit_result_quantiles_approx(units_tvt(spark, root))


# ---- reports --------------------------------------------------------------

def _publish(spark, root: str, name: str, units: DataFrame, multiplier: float = 1.0, partition_by=()) -> DataFrame:
    """Size the units with the default design, write the report for the default day, return it."""
    return reports.publish_report(units, _out(spark, root, name), AS_OF, power.Design(), multiplier, partition_by)


def _cohort_units(t: Tables, cohort, metrics=("tvt",)) -> DataFrame:
    return build_units(t.daily, list(metrics), AS_OF, cohort=cohort, revenue=t.revenue)


def sample_size_report(spark, root):
    return _publish(spark, root, "sample_size_report", _cohort_units(_t(spark, root), None))


def all_metrics_report(spark, root):
    return _publish(spark, root, "all_metrics_report", _cohort_units(_t(spark, root), None, REPORT_METRICS),
                    partition_by=["metric_name"])


def attribute_cohort_report(spark, root):
    t = _t(spark, root)
    cohort = reports.cohort_for(hourly=t.hourly, as_of=AS_OF, attribute=ATTRIBUTE)
    return _publish(spark, root, "attribute_cohort_report", _cohort_units(t, cohort))


def metric_threshold_report(spark, root):
    t = _t(spark, root)
    cohort = reports.cohort_for(hourly=t.hourly, daily=t.daily, as_of=AS_OF, threshold=THRESHOLD)
    return _publish(spark, root, "metric_threshold_report", _cohort_units(t, cohort))


def funnel_cohort_report(spark, root):
    t = _t(spark, root)
    cohort = reports.cohort_for(events=t.events, as_of=AS_OF, funnel=reports.FunnelSpec(STEP2, STEP1))
    return _publish(spark, root, "funnel_cohort_report", _cohort_units(t, cohort), reports.EVENT_SAMPLE_MULTIPLIER)


def funnel_metric_cohort_report(spark, root):
    t = _t(spark, root)
    cohort = reports.cohort_for(daily=t.daily, events=t.events, as_of=AS_OF, threshold=THRESHOLD,
                                funnel=reports.FunnelSpec(STEP2, STEP1))
    return _publish(spark, root, "funnel_metric_cohort_report", _cohort_units(t, cohort), reports.EVENT_SAMPLE_MULTIPLIER)


def design_grid_report(spark, root):
    t = _t(spark, root)
    publish_for_as_of(power.scenario_checks(t.scenarios).where("NOT valid"), _out(spark, root, "rejected_scenarios"),
                      AS_OF)
    grid = reports.design_grid_report(t.daily, t.scenarios, ["tvt"], AS_OF, revenue=t.revenue)
    return publish_for_as_of(grid, _out(spark, root, "design_grid_report"), AS_OF)


def combined_filter_report(spark, root):
    """Report for devices that pass attribute, usage and event filters at once."""
    t = _t(spark, root)
    cohort = materialize(cohorts.combined_cohort(t.hourly, t.daily, t.events, AS_OF, *COMBINED_FILTERS))
    return _publish(spark, root, "combined_filter_report", _cohort_units(t, cohort), reports.EVENT_SAMPLE_MULTIPLIER)


def custom_metrics_report(spark, root):
    """Report for revenue, successful account actions, days with a search, and account activity."""
    t = _t(spark, root)
    units = custom_units(t.daily, CUSTOM_METRICS, AS_OF, t.revenue, t.events)
    return _publish(spark, root, "custom_metrics_report", units)


def rate_metrics_report(spark, root):
    """Report for the share of account actions that succeed, and for revenue per second watched."""
    t = _t(spark, root)
    report = reports.rate_metrics_report(t.daily, RATES, AS_OF, revenue=t.revenue, events=t.events)
    return publish_for_as_of(report, _out(spark, root, "rate_metrics_report"), AS_OF)


def joint_covariates_report(spark, root):
    """Report for all fifteen metrics, with variance reduced by the earlier values of all of them together."""
    t = _t(spark, root)
    report = reports.joint_covariates_report(t.daily, t.revenue, AS_OF)
    return publish_for_as_of(report, _out(spark, root, "joint_covariates_report"), AS_OF)


def own_exposure_report(spark, root):
    """Report for tests that each device enters on the day of its own first exposure event."""
    t = _t(spark, root)
    exposed = materialize(exposures.first_exposures(t.events, as_of=AS_OF))
    units = exposures.exposed_units(t.daily, exposed, "tvt", AS_OF)
    return _publish(spark, root, "own_exposure_report", units, reports.EVENT_SAMPLE_MULTIPLIER)


def shared_account_report(spark, root):
    """Report for tests that assign all devices of an account together."""
    t = _t(spark, root)
    units = accounts.grouped_units(build_units(t.daily, "tvt", AS_OF), accounts.account_groups(t.hourly), "tvt")
    return _publish(spark, root, "shared_account_report", units)


def detectable_effect_report(spark, root):
    """Smallest change that tests of one to eight weeks can detect, for all fifteen metrics."""
    t = _t(spark, root)
    return reports.detectable_effect_report(t.daily, t.revenue, AS_OF)


def aa_test_report(spark, root):
    """How often tests without any change would have reported a difference in viewing hours."""
    return reports.aa_test_report(_t(spark, root).daily, AS_OF)


def title_audience_report(spark, root):
    """Sizing for the audience of every title."""
    t = _t(spark, root)
    return reports.title_audience_report(t.events, t.daily, AS_OF)


def enrollment_curve(spark, root):
    """Devices that a test would have reached by each day of the window."""
    return enrollment.enrollment_curve(_t(spark, root).daily, AS_OF)


def report_history_upsert(spark, root):
    t = _t(spark, root)
    path = _out(spark, root, "report_history")
    return history.report_history(spark, t.daily, t.revenue, path, history.DEFAULT_HISTORY_DAYS)


# ---- cohorts, sessions and funnels ---------------------------------------

def attribute_cohort(spark, root):
    return cohorts.attribute_cohort(_t(spark, root).hourly, AS_OF)


def cumulative_measure(spark, root):
    return cohorts.cumulative_measure(_t(spark, root).daily, "tvt_sec")


def metric_cohort(spark, root):
    t = _t(spark, root)
    return cohorts.metric_cohort(t.daily, THRESHOLD.op, THRESHOLD.value, THRESHOLD.measure,
                                 cohorts.attribute_cohort(t.hourly, AS_OF))


def attribute_metric_cohort(spark, root):
    t = _t(spark, root)
    return cohorts.attribute_metric_cohort(t.hourly, t.daily, THRESHOLD.op, THRESHOLD.value, AS_OF, ATTRIBUTE)


def event_sessions(spark, root):
    return funnels.session_events(_t(spark, root).events, AS_OF).select("event_id", "device_id", "ts", "session_num")


def session_gaps(spark, root):
    """Each event with the time of the device's next one, and whether the session ends in between."""
    gaps = sessions.session_gaps(funnels.funnel_events(_t(spark, root).events, AS_OF))
    return gaps.select("event_id", "device_id", "ts", F.col("next_ts").alias("next_time"),
                       F.col("session_counter").cast("long").alias("session_counter"))


def _states(spark, root) -> DataFrame:
    return funnels.funnel_event_states(funnels.funnel_events(_t(spark, root).events, AS_OF), STEP1, STEP2)


def funnel_event_states(spark, root):
    return _states(spark, root).drop("event_name")


def session_summary(spark, root):
    return funnels.session_summary(_states(spark, root))


def funnel_step_distances(spark, root):
    """How many events sessions take from a page to playback, to choose a limit in steps."""
    return funnels.step_distances(_states(spark, root))


def funnel_cohort(spark, root):
    return funnels.funnel_cohort(_t(spark, root).events, STEP1, STEP2, AS_OF)


def event_cohort(spark, root):
    return funnels.event_cohort(_t(spark, root).events, STEP2, AS_OF)


def event_metric_cohort(spark, root):
    t = _t(spark, root)
    return funnels.event_metric_cohort(t.events, t.daily, STEP1, STEP2, THRESHOLD.op, THRESHOLD.value, AS_OF,
                                       THRESHOLD.measure)


def funnel_devices_by_limit(spark, root):
    return exploration.funnel_devices_by_limit(_t(spark, root).events, AS_OF, STEP1, STEP2)


def sessions_by_gap(spark, root):
    return exploration.sessions_by_gap(_t(spark, root).events, AS_OF)


def metric_cohort_sizes(spark, root):
    t = _t(spark, root)
    return exploration.metric_cohort_sizes(t.hourly, t.daily, AS_OF)


def event_vs_hourly_device_coverage(spark, root):
    t = _t(spark, root)
    return exploration.event_vs_hourly_device_coverage(t.events, t.hourly, AS_OF)


def funnel_conversion_daily(spark, root):
    return exploration.funnel_conversion_daily(_t(spark, root).events, AS_OF, STEP1, STEP2)


# ---- samples --------------------------------------------------------------

def event_sample_thousandth(spark, root):
    path = _out(spark, root, "event_sample")
    sampled.write_event_sample(_t(spark, root).events, path)
    return sampled.read_event_sample(spark, path)[0].select("event_id", "device_id", "ts", "event_name")


def sampled_funnel_report(spark, root):
    t = _t(spark, root)
    path = _out(spark, root, "event_sample")
    sampled.write_event_sample(t.events, path)
    return sampled.sampled_funnel_report(spark, path, t.daily, STEP1, STEP2, AS_OF, revenue=t.revenue)


# ---- loads ----------------------------------------------------------------

def _load(spark, root, name, columns) -> DataFrame:
    raw = _t(spark, root).get(name)
    base = _out(spark, root, f"{name}_load")
    return load_table(spark, raw, name, f"{base}/table", f"{base}/quarantine").select(*columns)


def device_daily_load(spark, root):
    return _load(spark, root, "device_daily", [
        "device_id", "ds", "device_first_seen_ts", "device_first_view_ts", "platform", "platform_type",
        *rollup.MEASURES,
    ])


def device_hourly_load(spark, root):
    from powercohort.sources.tables import DEVICE_HOURLY

    return _load(spark, root, "device_hourly", [f.name for f in DEVICE_HOURLY.fields])


def app_events_load(spark, root):
    return _load(spark, root, "app_events", ["event_id", "device_id", "user_id", "ts", "date", "event_name", "platform"])


def ad_revenue_load(spark, root):
    return _load(spark, root, "ad_revenue_daily", [
        "device_id", "ds", "device_first_seen_ts", "platform", "ad_impression_total_count", "gross_revenue",
    ])
