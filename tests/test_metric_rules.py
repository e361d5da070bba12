"""Hand-built device-day rows for the metric, window and cohort rules (as_of 2024-04-03:
window 2024-03-04 .. 2024-03-31, exposure 2024-03-18)."""

import pytest

from powercohort.operators.cohorts import metric_cohort
from powercohort.operators.rollup import device_day_revenue, device_days, new_visitor_days
from powercohort.operators.units import units
from powercohort.operators.windows import daily_window
from tests.builders import D, T, daily, revenue

AS_OF = D(2024, 4, 3)
OLD = T(2023, 12, 1)


def row(device, ds, platform="ROKU", tvt=0, linear=0, seen=OLD, **kw):
    return dict(device_id=device, ds=ds, platform=platform, platform_type="MOBILE" if platform == "IPHONE" else "OTT",
                device_first_seen_ts=seen, device_first_view_ts=seen, tvt_sec=tvt, linear_tvt_sec=linear, **kw)


def unit_map(df):
    return {(r["device_id"], r["platform"]): (r["metric_result"], r["metric_covariate"]) for r in df.collect()}


def test_window_bounds_are_half_open(spark):
    df = daily(spark, [row(1, D(2024, 3, 4)), row(1, D(2024, 4, 1)), row(1, D(2024, 3, 3))])
    got = [(r["ds"], r["is_outcome"]) for r in daily_window(df, AS_OF).collect()]
    assert got == [(D(2024, 3, 4), False)]


def test_daily_cap_and_null_watch(spark):
    df = daily(spark, [row(1, D(2024, 3, 20), tvt=5 * 3600), row(2, D(2024, 3, 20), tvt=100, linear=None),
                       row(3, D(2024, 3, 20), tvt=2 * 3600), row(3, D(2024, 3, 20), tvt=3 * 3600)])
    got = unit_map(units(df, "tvt-capped", AS_OF))
    assert got[(1, "ROKU")][0] == 4.0
    assert got[(2, "ROKU")][0] is None
    # Two rows of one device-day (repeats sum in the roll-up) give 5 h, capped once.
    assert got[(3, "ROKU")][0] == 4.0


def test_conversion_thresholds_are_strict(spark):
    df = daily(spark, [row(1, D(2024, 3, 20), tvt=10), row(2, D(2024, 3, 20), tvt=300), row(3, D(2024, 3, 20), tvt=301)])
    conv = unit_map(units(df, "conversion", AS_OF))
    five = unit_map(units(df, "conversion-5min", AS_OF))
    assert conv[(1, "ROKU")][0] == 0.0 and conv[(2, "ROKU")][0] == 1.0
    assert five[(2, "ROKU")][0] == 0.0 and five[(3, "ROKU")][0] == 1.0


def test_impressions_match_on_device_and_day_only(spark):
    df = daily(spark, [row(4, D(2024, 3, 20), "ROKU"), row(4, D(2024, 3, 20), "IPHONE")])
    rev = revenue(spark, [dict(device_id=4, ds=D(2024, 3, 20), platform="roku", ad_impression_total_count=3,
                               gross_revenue=None)])
    got = unit_map(units(df, "ad_impressions", AS_OF, revenue=rev))
    assert got[(4, "ROKU")][0] == 3.0 and got[(4, "IPHONE")][0] == 3.0
    per_day = device_day_revenue(device_days(df, AS_OF), rev, AS_OF).collect()
    assert {r["gross_revenue"] for r in per_day} == {0.0}


def test_missing_covariate_is_zero_for_old_and_null_for_new_devices(spark):
    df = daily(spark, [row(5, D(2024, 3, 20), tvt=60), row(6, D(2024, 3, 20), tvt=60, seen=T(2024, 3, 16))])
    got = unit_map(units(df, "tvt", AS_OF))
    assert got[(5, "ROKU")] == (60 / 3600, 0.0)
    assert got[(6, "ROKU")] == (60 / 3600, None)


def test_first_week_spans_eight_calendar_days(spark):
    seen = T(2024, 3, 15, 6)
    df = daily(spark, [row(7, D(2024, 3, d), seen=seen, tvt=60) for d in range(14, 25)])
    kept = sorted(r["ds"].day for r in new_visitor_days(device_days(df, AS_OF)).collect())
    assert kept == list(range(15, 23))


def test_retention_needs_two_viewing_days_after_exposure(spark):
    df = daily(spark, [row(8, D(2024, 3, 20), tvt=60), row(8, D(2024, 3, 10), tvt=60),
                       row(9, D(2024, 3, 20), tvt=60), row(9, D(2024, 3, 21), tvt=60), row(9, D(2024, 3, 22), tvt=5)])
    got = unit_map(units(df, "retention", AS_OF))
    assert got[(8, "ROKU")][0] == 0.0 and got[(9, "ROKU")][0] == 1.0


def test_average_metric_ignores_pre_period_in_result(spark):
    df = daily(spark, [row(10, D(2024, 3, 10), tvt=3600), row(10, D(2024, 3, 20), tvt=7200),
                       row(10, D(2024, 3, 21), tvt=0)])
    got = unit_map(units(df, "tvt-avg", AS_OF))
    # Outcome rows of an old device add zeros to the covariate mean.
    assert got[(10, "ROKU")] == (pytest.approx(1.0), pytest.approx(1.0 / 3))


def test_threshold_uses_peak_per_platform_not_device_total(spark):
    df = daily(spark, [row(11, D(2024, 3, 20), "ROKU", tvt=2000), row(11, D(2024, 3, 20), "IPHONE", tvt=2000),
                       row(12, D(2024, 3, 20), tvt=2000), row(12, D(2024, 3, 21), tvt=2000),
                       row(13, D(2024, 3, 20), tvt=5000), row(13, D(2024, 3, 21), tvt=-2000)])
    got = sorted(r["device_id"] for r in metric_cohort(df, ">=", 3600).collect())
    assert got == [12, 13]
    less = sorted(r["device_id"] for r in metric_cohort(df, "<", 3600).collect())
    assert less == [11]


def test_unknown_metric_is_rejected(spark):
    df = daily(spark, [row(1, D(2024, 3, 20))])
    with pytest.raises(ValueError):
        units(df, "no-such-metric", AS_OF)
