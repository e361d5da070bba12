"""Reports that go beyond one sizing, against plain Python versions over the same rows or rows worked out by hand."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from powercohort.functions.power_math import p_value, solve_effect, solve_n, ttest_power
from powercohort.functions.predicates import Condition, EventSpec
from powercohort.operators.cohorts import attribute_cohort, combined_cohort, metric_cohort
from powercohort.operators.cuped import cuped_adjusted_units
from powercohort.operators.custom_metrics import Definition, custom_units
from powercohort.operators.enrollment import enrollment_curve
from powercohort.operators.funnels import event_cohort
from powercohort.operators.power import Design, detectable_effect
from powercohort.operators.splits import false_positives
from powercohort.operators.titles import title_audience, title_segments
from powercohort.operators.units import units
from powercohort.plans import jobs, reports
from powercohort.sources.tables import Tables
from tests.builders import D, T, daily, events, revenue

AS_OF = "2024-04-03"


def test_effect_is_the_inverse_of_the_size():
    assert solve_effect([63.7656, 1570.7330], 0.05, 0.8) == pytest.approx([0.5, 0.1], rel=1e-6)
    n = np.array([2.0, 2.5, 7.0, 300.0, 1e7])
    for alpha, power, ratio in ((0.05, 0.8, 1.0), (0.01, 0.95, 3.0), (0.2, 0.25, 0.5)):
        d = solve_effect(n, alpha, power, ratio)
        usable = n * (1 + ratio) > 2.1
        assert ttest_power(d[usable], n[usable], alpha, ratio) == pytest.approx(power, abs=1e-9)
        assert solve_n(d[usable], alpha, power, ratio) == pytest.approx(n[usable], rel=1e-6)
    assert math.isnan(solve_effect(1.0, 0.05, 0.8)) and math.isnan(solve_effect(10.0, 0.8, 0.5))


def test_p_values_equal_table_values():
    assert p_value([12.706, -2.228, 1.96, 0.0], [1, 10, 1e7, 5]) == pytest.approx([0.05, 0.05, 0.05, 1.0], abs=2e-5)


def test_detectable_effects_of_degenerate_rows(spark):
    rows = [("a", 1000.0, 2.0, 4.0), ("b", 1.0, 2.0, 4.0), ("c", 1000.0, 0.0, 4.0), ("d", 1000.0, 2.0, None), ("e", 1000.0, -2.0, 0.0)]
    base = spark.createDataFrame(rows, "platform string, observations double, avg_cuped_result double, std_cuped_result double")
    found = {(r.platform, r.weeks): r for r in detectable_effect(base, [1, 8], Design(treatments=2, allocation=0.4)).collect()}
    first = found["a", 1]
    assert first.first_arm == 200.0 and first.detectable_effect_relative == pytest.approx(2 * first.detectable_d)
    assert solve_n(first.detectable_d, 0.025, 0.8) == pytest.approx(200.0)
    assert found["a", 8].detectable_d < first.detectable_d and found["b", 8].detectable_d is None
    assert [found[p, 1].detectable_effect_relative for p in "bcde"] == [None] * 4
    assert [found[p, 1].detectable_d for p in "cde"] == pytest.approx([first.detectable_d] * 3)


def test_splits_equal_a_test_per_split(spark, sf001):
    """128 separate t-tests over collected units find the same false positives as the byte tables."""
    t = Tables(spark, sf001)
    adjusted = cuped_adjusted_units(units(t.daily, "visit", AS_OF)).where("level <> 'TYPE'")
    found = {r.platform: r for r in false_positives(adjusted).collect()}
    rows = adjusted.toPandas()
    digests = {i: format(int(hashlib.md5(str(i).encode()).hexdigest(), 16), "0128b") for i in rows.device_id.unique()}
    assert set(found) == set(rows.platform)
    total = 0
    for platform, unit in rows.groupby("platform"):
        bits = np.array([list(digests[i]) for i in unit.device_id]) == "1"
        y, tested, positive = unit.cuped_result.to_numpy(), 0, 0
        for arm in bits.T:
            a, b = y[arm], y[~arm]
            if min(len(a), len(b)) >= 2 and (a.var() > 0 or b.var() > 0):
                pooled = (a.var() * len(a) + b.var() * len(b)) / (len(y) - 2)
                statistic = (a.mean() - b.mean()) / math.sqrt(pooled * (1 / len(a) + 1 / len(b)))
                tested, positive = tested + 1, positive + int(p_value([statistic], [len(y) - 2])[0] < 0.05)
        assert (found[platform].splits_tested, found[platform].false_positives) == (tested, positive), platform
        total += positive
    assert total > 0


def test_titles_equal_a_report_per_title(spark, sf001):
    t = Tables(spark, sf001)
    audience = title_audience(t.events, AS_OF).cache()
    assert audience.count() == audience.distinct().count()
    report = {r.content_id: r for r in reports.title_audience_report(t.events, t.daily, AS_OF).collect()}
    for (title,) in audience.groupBy("content_id").count().orderBy(F.desc("count"), "content_id").limit(2).select("content_id").collect():
        cohort = audience.where(F.col("content_id") == title).select("device_id")
        alone = reports.sample_size_report(t.daily, ["tvt"], AS_OF, cohort=cohort, multiplier=1000.0).where("level = 'ALL'").first()
        assert (report[title].observations, report[title].sample_required) == (alone.observations, alone.sample_required)
        assert report[title].std_cuped_result == pytest.approx(alone.std_cuped_result)
    again = title_segments(units(t.daily, "tvt", AS_OF), title_audience(t.events.union(t.events), AS_OF))
    assert again.agg(F.sum("observations")).first()[0] * 1000 == sum(r.observations for r in report.values())


def test_combined_filters_are_the_common_devices(spark, sf001):
    t = Tables(spark, sf001)
    attributes, usage, steps = jobs.COMBINED_FILTERS
    devices = lambda df: {r.device_id for r in df.collect()}
    both = t.hourly.where("platform IN ('ROKU', 'AMAZON')")
    parts = [devices(attribute_cohort(both, AS_OF, Condition("country", "=", "US")))]
    parts += [devices(metric_cohort(t.daily, op, value, measure)) for measure, op, value in usage]
    parts += [devices(event_cohort(t.events, step, AS_OF)) for step in steps]
    found = devices(combined_cohort(t.hourly, t.daily, t.events, AS_OF, attributes, usage, steps))
    assert found == set.intersection(*parts) and 0 < len(found) < min(map(len, parts))
    turned = combined_cohort(t.hourly, t.daily, t.events, AS_OF, attributes[::-1], usage[::-1], steps[::-1])
    assert devices(turned) == found
    assert devices(combined_cohort(t.hourly, t.daily, t.events, AS_OF, usage=usage[:1])) == parts[1]
    with pytest.raises(ValueError):
        combined_cohort(t.hourly, t.daily, t.events, AS_OF)


def test_combined_filters_read_each_table_once(spark, sf001):
    t = Tables(spark, sf001)
    cohort = combined_cohort(t.hourly, t.daily, t.events, AS_OF, *jobs.COMBINED_FILTERS)
    plan = cohort._sc._jvm.PythonSQLUtils.explainString(cohort._jdf.queryExecution(), "formatted")
    assert plan.count("\nLocation:") == 3


def test_custom_metrics_by_hand(spark):
    """Device 1 has two platforms on its first outcome day; revenue and events count on both, and repeats don't matter."""
    seen = T(2024, 1, 1)
    day = lambda device, d, platform, n=None: dict(
        device_id=device, ds=D(2024, 3, d), platform=platform, platform_type="OTT", device_first_seen_ts=seen,
        signup_or_registration_activity_count=n)
    facts = daily(spark, [day(1, 5, "ROKU", 4), day(1, 20, "ROKU", 1), day(1, 20, "ROKU", 2), day(1, 20, "VIZIO"), day(2, 21, "ROKU")])
    money = revenue(spark, [dict(device_id=1, ds=D(2024, 3, 20), gross_revenue=x) for x in (1.5, 2.0, None)]
                    + [dict(device_id=1, ds=D(2024, 3, 5), gross_revenue=0.25)])
    event = lambda i, device, d, name, status=None: dict(
        event_id=i, device_id=device, ts=T(2024, 3, d, 9), date=D(2024, 3, d), event_name=name, status=status)
    log = events(spark, [event(1, 1, 20, "AccountEvent", "SUCCESS"), event(1, 1, 20, "AccountEvent", "SUCCESS"),
                         event(2, 1, 5, "SearchEvent"), event(3, 1, 20, "SearchEvent"), event(4, 2, 22, "SearchEvent"),
                         event(5, 2, 21, "AccountEvent", "FAIL")])
    found = {(r.metric_name, r.device_id, r.platform): (r.metric_result, r.metric_covariate)
             for r in custom_units(facts, jobs.CUSTOM_METRICS, AS_OF, money, log).collect()}
    assert found == {
        ("revenue", 1, "ROKU"): (3.5, 0.25), ("revenue", 1, "VIZIO"): (3.5, 0.0), ("revenue", 2, "ROKU"): (0.0, 0.0),
        ("account-success", 1, "ROKU"): (1.0, 0.0), ("account-success", 1, "VIZIO"): (1.0, 0.0), ("account-success", 2, "ROKU"): (0.0, 0.0),
        ("search-days", 1, "ROKU"): (1.0, 1.0), ("search-days", 1, "VIZIO"): (1.0, 0.0), ("search-days", 2, "ROKU"): (0.0, 0.0),
        ("account-activity", 1, "ROKU"): (3.0, 4.0), ("account-activity", 1, "VIZIO"): (None, 0.0), ("account-activity", 2, "ROKU"): (None, 0.0),
    }
    with pytest.raises(ValueError):
        Definition("x", "no_such_measure")
    with pytest.raises(ValueError):
        custom_units(facts, [Definition("x", "tvt_sec"), Definition("x", EventSpec(("SearchEvent",)))], AS_OF, money, log)


def test_custom_revenue_and_measures_equal_built_in_metrics(spark, sf001):
    t = Tables(spark, sf001)
    own = custom_units(t.daily, [Definition("visit", "visit_total_count")], AS_OF)
    assert own.exceptAll(units(t.daily, "visit", AS_OF)).count() == 0 < own.count()


def test_enrollment_by_hand(spark):
    day = lambda device, d, platform, kind="OTT": dict(device_id=device, ds=D(2024, 3, d), platform=platform, platform_type=kind)
    rows = [day(1, 5, "ROKU"), day(1, 5, "ROKU"), day(1, 4, "IPAD", "MOBILE"), day(2, 31, "ROKU"), day(3, 6, "roku", None), day(4, 3, "ROKU")]
    found = {(r.level, r.platform, r.ds.day): (r.new_devices, r.enrolled_devices) for r in enrollment_curve(daily(spark, rows), AS_OF).collect()}
    assert len(found) == 5 * 28  # everything, two types, two platforms
    assert [found["ALL", "ALL", d] for d in (4, 5, 6, 30, 31)] == [(1, 1), (0, 1), (1, 2), (0, 2), (1, 3)]
    assert [found["TYPE", "OTT", d] for d in (4, 5, 31)] == [(0, 0), (1, 1), (1, 2)]
    assert found["PLATFORM", "ROKU", 31] == (1, 2) and found["PLATFORM", "IPAD", 31] == (0, 1)
