"""Physical-plan checks: pushed time filters, pruned scans, no Python on the hot path, few exchanges."""

from powercohort.operators.cohorts import attribute_cohort
from powercohort.operators.funnels import session_events
from powercohort.operators.units import units
from powercohort.sources.tables import Tables


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_unit_plan_pushes_window_prunes_columns_and_shuffles_raw_rows_once(spark, sf001):
    t = Tables(spark, sf001)
    p = plan(units(t.daily, "tvt", "2024-04-03"))
    assert "GreaterThanOrEqual(ds,2024-03-04)" in p and "LessThan(ds,2024-04-01)" in p
    read = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read and all("movie_tvt_sec" not in line and "visit_total_count" not in line for line in read)
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    exchanges = [line for line in p.splitlines() if line.startswith("Arguments: hashpartitioning")]
    # Raw rows are shuffled once, by device and day; later exchanges follow map-side partial aggregation.
    assert "device_id" in exchanges[0] and "ds" in exchanges[0]
    assert sum(1 for line in exchanges if "ds" in line) == 1
    assert p.count("partial_sum") >= 1


def test_hourly_and_event_scans_push_time_bounds(spark, sf001):
    t = Tables(spark, sf001)
    assert "GreaterThanOrEqual(hs,2024-03-04T00:00)" in plan(attribute_cohort(t.hourly, "2024-04-03"))
    p = plan(session_events(t.events, "2024-04-03"))
    assert "GreaterThanOrEqual(ts,2024-03-04T00:00)" in p and "LessThan(ts,2024-04-01T00:00)" in p


def test_cohorts_and_session_counts_read_events_once_and_never_sort_them(spark, sf001):
    from powercohort.plans import jobs

    for name in ("funnel_cohort", "event_cohort", "sessions_by_gap", "funnel_conversion_daily", "funnel_devices_by_limit"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert p.count("\nLocation:") == 1, name
        # Every window works on activity, which only comes out of an aggregate.
        orders = [line for line in p.splitlines() if "windowspecdefinition" in line]
        assert orders and all("chunk#" in line and "ts#" not in line for line in orders), name


def test_no_job_plans_a_single_partition_window(spark, sf001):
    from powercohort.plans import jobs

    for name in ("units_tvt_capped", "units_retention", "cumulative_measure", "event_sessions",
                 "funnel_event_states", "session_summary", "funnel_cohort", "sessions_by_gap"):
        p = plan(getattr(jobs, name)(spark, sf001))
        windows = [line for line in p.splitlines() if line.startswith("Arguments: [") and "windowspecdefinition" in line]
        assert windows, name
        for line in windows:
            assert "], [], [" not in line, f"{name}: window without partition keys: {line}"


def test_reports_compute_units_once(spark, sf001):
    from powercohort.plans import jobs

    for name in ("segment_baseline", "cuped_segments"):
        p = plan(getattr(jobs, name)(spark, sf001))
        assert p.count("\nLocation:") == 1, name


def test_design_grid_reads_the_daily_facts_once(spark, sf001):
    from powercohort.plans import jobs

    scans = [line for line in plan(jobs.sample_size_fast(spark, sf001)).splitlines() if line.startswith("Location:")]
    assert sum("device_daily" in line for line in scans) == 1, scans
