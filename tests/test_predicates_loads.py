import datetime as dt

import pytest

from powercohort.functions.predicates import Condition, EventSpec, event_predicate
from powercohort.operators.cohorts import attribute_cohort
from powercohort.sources.loads import load_table
from powercohort.sources.tables import SchemaMismatch
from tests.builders import D, T, daily, events, hourly

AS_OF = D(2024, 4, 3)


def hrow(device, country, tvt=0, city=None):
    return dict(device_id=device, hs=T(2024, 3, 20, 5), country=country, tvt_sec=tvt, city=city)


@pytest.mark.parametrize("cond,expected", [
    (("country", "=", "US"), {1}),
    (("country", "<>", "US"), {2}),
    (("country", "IN", ["US", "CA"]), {1, 2}),
    (("country", "IS NULL"), {3}),
    (("country", "IS NOT NULL"), {1, 2}),
    (("tvt_sec", ">", 10), {2}),
    (("tvt_sec", "BETWEEN", (5, 10)), {1}),
    (("tvt_sec", "<=", 5), {3}),
    (("city", "=", "Montréal"), {2}),
])
def test_attribute_comparisons_follow_sql_null_rules(spark, cond, expected):
    rows = [hrow(1, "US", 10, "montreal"), hrow(2, "CA", 20, "Montréal"), hrow(3, None, 0)]
    got = {r["device_id"] for r in attribute_cohort(hourly(spark, rows), AS_OF, cond).collect()}
    assert got == expected


def test_unknown_fields_and_operators_are_rejected(spark):
    h = hourly(spark, [hrow(1, "US")])
    with pytest.raises(ValueError):
        attribute_cohort(h, AS_OF, ("no_such_field", "=", 1))
    with pytest.raises(ValueError):
        attribute_cohort(h, AS_OF, ("country", "LIKE", "U%"))
    with pytest.raises(ValueError):
        Condition("country", "IN", "US").validate()
    with pytest.raises(ValueError):
        event_predicate([], Condition("query", "=", "x"))
    with pytest.raises(ValueError):
        EventSpec(())


def test_event_names_match_exactly(spark):
    rows = [dict(event_id=i, device_id=1, ts=T(2024, 3, 20), date=D(2024, 3, 20), event_name=n)
            for i, n in enumerate(["PlayProgressEvent", "playprogressevent", " PlayProgressEvent"])]
    df = events(spark, rows)
    assert df.where(EventSpec.of("PlayProgressEvent").column()).count() == 1


def test_load_keeps_repeats_quarantines_null_keys_and_reruns_idempotently(spark, tmp_path):
    rows = [dict(device_id=1, ds=D(2024, 3, 20), platform="ROKU ", tvt_sec=5)] * 2 + [
        dict(device_id=None, ds=D(2024, 3, 20)), dict(device_id=2, ds=None)]
    raw = daily(spark, rows)
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    for _ in range(2):
        out = load_table(spark, raw, "device_daily", table, quarantine)
        assert out.count() == 2
        assert {r["platform"] for r in out.collect()} == {"ROKU "}
        assert spark.read.parquet(quarantine).count() == 2


def test_load_rejects_mistyped_or_missing_columns(spark, tmp_path):
    bad = spark.createDataFrame([(1, "2024-03-20")], "device_id bigint, ds string")
    with pytest.raises(SchemaMismatch):
        load_table(spark, bad, "device_daily", str(tmp_path / "t"), str(tmp_path / "q"))


def test_event_load_removes_redelivered_copies(spark, tmp_path):
    row = dict(event_id=9, device_id=1, ts=T(2024, 3, 20, 1), date=D(2024, 3, 21), event_name="PageLoadEvent")
    late = dict(row, event_id=10, date=D(2024, 3, 24))
    raw = events(spark, [row, row, late, dict(row, event_id=11, ts=None)])
    out = load_table(spark, raw, "app_events", str(tmp_path / "t"), str(tmp_path / "q"))
    assert sorted(r["event_id"] for r in out.collect()) == [9, 10]
    assert {r["date"] for r in out.collect()} == {dt.date(2024, 3, 21), dt.date(2024, 3, 24)}


def test_funnel_settings_that_would_be_ignored_are_rejected(spark):
    from powercohort.operators.funnels import funnel_cohort
    from powercohort.plans.reports import FunnelSpec, cohort_for

    ev = events(spark, [dict(event_id=1, device_id=1, ts=T(2024, 3, 20), date=D(2024, 3, 20),
                             event_name="PageLoadEvent")])
    with pytest.raises(ValueError):
        cohort_for(events=ev, as_of=AS_OF, funnel=FunnelSpec(None, "PageLoadEvent"))
    with pytest.raises(ValueError):
        funnel_cohort(ev, "PageLoadEvent", None, AS_OF)
    with pytest.raises(ValueError):
        EventSpec.of({"names": [], "where": ("query", "=", "x")})


def test_metric_cohort_rejects_non_threshold_operators(spark):
    from powercohort.operators.cohorts import metric_cohort

    d = daily(spark, [dict(device_id=1, ds=D(2024, 3, 20), tvt_sec=10)])
    for op in ("IN", "IS NULL", "LIKE"):
        with pytest.raises(ValueError):
            metric_cohort(d, op, [1])


def test_usage_thresholds_accept_only_integer_measures(spark):
    from powercohort.operators.cohorts import cumulative_measure, measure_columns

    d = daily(spark, [dict(device_id=1, ds=D(2024, 3, 20), tvt_sec=10)])
    assert {"tvt_sec", "visit_total_count", "user_signup_count"} <= set(measure_columns(d))
    assert "platform" not in measure_columns(d) and "ds" not in measure_columns(d)
    with pytest.raises(ValueError):
        cumulative_measure(d, "platform")


def test_is_with_a_value_tells_null_from_false(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "k int, b boolean")
    kept = lambda *cond: {r["k"] for r in Condition(*cond).apply(df).collect()}
    assert kept("b", "IS", True) == {1} and kept("b", "IS NOT", True) == {2, 3}
    assert kept("b", "IS") == {3} and kept("b", "IS NOT") == {1, 2}
    with pytest.raises(ValueError):
        Condition("b", "IS NULL", True).validate()


def test_two_conditions_for_one_funnel_are_rejected(spark):
    from powercohort.plans.reports import FunnelSpec, cohort_for

    with pytest.raises(ValueError):
        cohort_for(events=events(spark, []), as_of=AS_OF, attribute=("platform", "=", "ROKU"),
                   funnel=FunnelSpec("PlayProgressEvent", "PageLoadEvent", condition=("query", "=", "x")))
