"""Reports for rates, joint covariates, own exposure days and shared accounts, by hand or against plain NumPy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from powercohort.operators.accounts import account_groups, grouped_units
from powercohort.operators.cuped import cuped_segments, segment_units
from powercohort.operators.exposures import exposed_units, first_exposures
from powercohort.operators.joint_covariates import fitted_deviation, joint_statistics
from powercohort.operators.metrics import REPORT_METRICS, prepare
from powercohort.operators.rates import Rate, rate_segments, rate_units
from powercohort.operators.rollup import device_days
from powercohort.operators.units import stack_units, units, wide_units
from powercohort.plans import jobs, reports
from powercohort.sources.tables import Tables
from tests.builders import D, T, daily, events, hourly, revenue

AS_OF = "2024-04-03"


def day(device, ds, seconds, platform="ROKU", seen=T(2024, 1, 1), **more):
    return dict(device_id=device, ds=ds, platform=platform, platform_type="OTT", device_first_seen_ts=seen,
                tvt_sec=seconds, linear_tvt_sec=0, **more)


def test_rates_by_hand(spark):
    """Device 3 has no revenue rows, and its NULL seconds leave it out; the web segment has nothing to divide by."""
    web = dict(platform="WEB", platform_type="WEB")
    rows = [day(1, D(2024, 3, 20), 10), day(1, D(2024, 3, 6), 4), day(2, D(2024, 3, 21), 30), day(3, D(2024, 3, 21), None),
            day(4, D(2024, 3, 21), 0) | web]
    money = [dict(device_id=d, ds=ds, gross_revenue=x) for d, ds, x in
             ((1, D(2024, 3, 20), 6.0), (1, D(2024, 3, 6), 1.0), (2, D(2024, 3, 21), 10.0), (4, D(2024, 3, 21), 1.0))]
    rate = [Rate("paid", "gross_revenue", "tvt_sec")]
    found = rate_units(daily(spark, rows), rate, AS_OF, revenue(spark, money))
    values = {r.device_id: (r.metric_result, r.base_result, r.metric_covariate, r.base_covariate) for r in found.collect()}
    assert values == {1: (6.0, 10.0, 1.0, 4.0), 2: (10.0, 30.0, 0.0, 0.0), 4: (1.0, 0.0, 0.0, 0.0)}
    segments = {(r.level, r.platform): r for r in rate_segments(found).collect()}
    ott = segments["TYPE", "OTT"]
    assert ott.observations == 2 and ott.avg_cuped_result == pytest.approx(0.4)
    # Linearised results 0.4 + 2 / 20 and 0.4 - 2 / 20; covariates 1 - 0.4 * 4 and 0.
    assert ott.result_std == pytest.approx(0.2 / np.sqrt(2))
    theta = (-0.3 * 0.1 + 0.3 * -0.1) / (2 * 0.18)
    assert ott.std_cuped_result == pytest.approx(abs(0.2 + 0.6 * theta) / np.sqrt(2))
    nothing = segments["TYPE", "WEB"]
    assert (nothing.observations, nothing.avg_cuped_result, nothing.std_cuped_result) == (1, None, None)


def test_average_of_rate_units_is_the_rate(spark, sf001):
    t = Tables(spark, sf001)
    found = rate_units(t.daily, jobs.RATES, AS_OF, t.revenue, t.events)
    sums = segment_units(found, keep=("base_result",)).toPandas().groupby(["metric_name", "level", "platform"])[["metric_result", "base_result"]].sum()
    segments = rate_segments(found).collect()
    assert len(segments) == len(sums) > 20
    for r in segments:
        part = sums.loc[(r.metric_name, r.level, r.platform)]
        expected = part.metric_result / part.base_result if part.base_result else None
        assert r.avg_cuped_result == pytest.approx(expected, abs=1e-12)


def test_joint_fit_equals_least_squares(spark, sf001):
    """Per metric and segment, NumPy's least squares on the collected units leaves the same deviation."""
    t = Tables(spark, sf001)
    wide = wide_units(prepare(device_days(t.daily, AS_OF), REPORT_METRICS, t.revenue, AS_OF), REPORT_METRICS, AS_OF).cache()
    found = {(r.metric_name, r.level, r.platform): r for r in joint_statistics(wide, REPORT_METRICS).collect()}
    long = stack_units(wide, REPORT_METRICS)
    named = long.fillna("none", "platform").toPandas()
    covariates = named.pivot_table("metric_covariate", ["device_id", "platform"], "metric_name", dropna=False)
    own = {(r.metric_name, r.level, r.platform): r for r in cuped_segments(long).collect()}
    assert set(found) == set(own)
    compared = 0
    for key, rows in segment_units(long).fillna("none", "unit_platform").toPandas().groupby(["metric_name", "level", "platform"]):
        x = covariates.reindex([(r.device_id, r.unit_platform) for r in rows.itertuples()]).to_numpy(float)
        known = ~np.isnan(x)
        means = np.where(known, x, 0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
        y = rows.metric_result.to_numpy(float)
        design = np.column_stack([np.ones(len(y)), np.where(known, x, means)])[~np.isnan(y)]
        y = y[~np.isnan(y)]
        assert found[key].avg_cuped_result == (pytest.approx(y.mean()) if len(y) else None)
        if len(y) < 160:
            assert found[key].std_cuped_result is None
            continue
        left = y - design @ np.linalg.lstsq(design, y, rcond=1e-10)[0]
        assert found[key].std_cuped_result == pytest.approx(left.std(ddof=1), rel=1e-7, abs=1e-9), key
        assert found[key].std_cuped_result <= own[key].std_cuped_result + 1e-9
        compared += 1
    assert compared >= 15


def test_joint_fit_of_dependent_missing_and_constant_values():
    rng = np.random.default_rng(1)
    x = rng.normal(5, 2, (400, 2))
    x = np.column_stack([x, x[:, 0] - 2 * x[:, 1], np.full(400, np.nan)])  # a dependent covariate, and one without values
    noise = rng.normal(0, 1, 400)

    def deviation(y):
        known = ~np.isnan(x)
        v = np.column_stack([np.ones(400), known, np.where(known, x, 0), y])
        return fitted_deviation(np.concatenate([(v.T @ v).ravel(), v[:, 1:-1].sum(axis=0)]), 4)

    design = np.column_stack([np.ones(400), x[:, :2]])
    y = 3 * x[:, 0] + noise
    left = y - design @ np.linalg.lstsq(design, y)[0]
    assert deviation(y) == pytest.approx((y.mean(), left.std(ddof=1)))
    assert deviation(np.ones(400)) == (1.0, 0.0)
    assert np.isnan(fitted_deviation(np.zeros(100 + 8), 4)).all()


def test_own_exposures_by_hand(spark):
    """The window of device 1 starts before the usual one; device 2 enters too late; device 3 has no such event."""
    event = lambda i, device, ts, name="ExposureEvent": dict(event_id=i, device_id=device, ts=ts, date=D(2024, 3, 30), event_name=name)
    log = [event(1, 1, T(2024, 3, 6, 9)), event(1, 1, T(2024, 3, 6, 9)), event(2, 1, T(2024, 3, 9)), event(3, 2, T(2024, 3, 18)),
           event(4, 3, T(2024, 3, 6), "exposureevent"), event(5, 4, T(2024, 3, 17, 23)), event(6, 1, T(2024, 3, 3))]
    first = first_exposures(events(spark, log), as_of=AS_OF)
    assert {tuple(r) for r in first.collect()} == {(1, D(2024, 3, 6)), (4, D(2024, 3, 17))}
    hour = 3600
    rows = [day(1, D(2024, 2, 20), hour), day(1, D(2024, 2, 21), 2 * hour), day(1, D(2024, 3, 5), 4 * hour), day(1, D(2024, 3, 6), 8 * hour),
            day(1, D(2024, 3, 19), 16 * hour), day(1, D(2024, 3, 20), 32 * hour), day(2, D(2024, 3, 20), hour),
            day(4, D(2024, 3, 31), hour), day(4, D(2024, 3, 30), hour, "VIZIO", T(2024, 3, 3)), day(4, D(2024, 3, 30), hour, "IPAD", T(2024, 3, 2))]
    found = {(r.device_id, r.platform): (r.metric_result, r.metric_covariate) for r in exposed_units(daily(spark, rows), first, "tvt", AS_OF).collect()}
    assert found == {(1, "ROKU"): (24.0, 6.0), (4, "VIZIO"): (1.0, None), (4, "IPAD"): (1.0, 0.0)}


def test_shared_accounts_by_hand(spark):
    """Devices 1, 2 and 3 belong together by a chain of two accounts; device 4 has an account of its own, 5 has none."""
    use = lambda device, user: dict(device_id=device, user_id=user, hs=T(2023, 1, 1))
    uses = [use(1, 10), use(2, 10), use(2, 11), use(3, 11), use(3, 11), use(4, 12), use(5, None), use(None, 12), use(None, 10)]
    groups = account_groups(hourly(spark, uses)).cache()
    assert {tuple(r) for r in groups.where("device_id <> group_id").collect()} == {(2, 1), (3, 1)}
    rows = [("m", d, p, k, r, c) for d, p, k, r, c in (
        (1, "A", "OTT", 1.0, None), (3, "A", "WEB", 1.0, 2.0), (2, None, None, None, None), (3, None, None, None, None),
        (4, "A", "OTT", 5.0, 1.0), (5, "A", "OTT", 7.0, 1.0))]
    schema = "metric_name string, device_id bigint, platform string, platform_type string, metric_result double, metric_covariate double"
    for metric, merged in (("tvt", (2.0, 2.0)), ("conversion", (1.0, 2.0)), ("retention", (1.0, 2.0))):
        given = spark.createDataFrame([(metric, *r[1:]) for r in rows], schema)
        found = {(r.device_id, r.platform): (r.platform_type, r.metric_result, r.metric_covariate) for r in grouped_units(given, groups, metric).collect()}
        assert found == {(1, "A"): ("WEB", *merged), (1, None): (None, None, None), (4, "A"): ("OTT", 5.0, 1.0), (5, "A"): ("OTT", 7.0, 1.0)}


def test_without_shared_accounts_the_report_is_the_usual_one(spark, sf001):
    t = Tables(spark, sf001)
    alone = account_groups(t.hourly.withColumn("user_id", F.col("device_id")))
    usual = units(t.daily, "tvt", AS_OF)
    expected = {r[:3]: r for r in map(tuple, reports.report_from_units(usual).collect())}
    for row in map(tuple, reports.report_from_units(grouped_units(usual, alone, "tvt")).collect()):
        assert row == pytest.approx(expected.pop(row[:3]))
    assert not expected
