"""Reports against an independent path: DuckDB segment baselines sized by the scalar solver."""

import math

import pytest

from powercohort.functions.power_math import solve_n
from powercohort.operators.power import Design
from powercohort.operators.units import units
from powercohort.plans import reports
from powercohort.plans.oracles import reference_sql
from powercohort.sources.tables import Tables
from tests.frames import assert_same_rows, duckdb_result


def expected_rows(root, design: Design):
    base = duckdb_result(root, reference_sql()["segment_baseline"])
    out = {}
    for r in base.itertuples(index=False):
        mean, std = r.avg_cuped_result, r.std_cuped_result
        d = None
        if std is not None and not math.isnan(std) and std != 0 and mean is not None:
            d = abs(mean * design.effect_relative) / std
        n = solve_n(d, design.corrected_alpha, design.power, design.ratio) if d else math.nan
        size = None if math.isnan(n) else round(n)
        weeks = None if size is None or r.observations == 0 else size / (r.observations * 0.5 * design.allocation)
        out[(r.level, r.platform)] = (r.observations, size, weeks, n)
    return out


def test_design_grid_covers_valid_scenarios_only(spark, sf001):
    t = Tables(spark, sf001)
    grid = reports.design_grid_report(t.daily, t.scenarios, ["tvt"], "2024-04-03")
    scen = {r["scenario_id"]: r for r in t.scenarios.collect()}
    got = grid.collect()
    ids = {r["scenario_id"] for r in got}
    for sid in ids:
        s = scen[sid]
        assert s["effect_relative"] not in (None, 0) and s["treatments"] >= 1 and 0 < s["allocation"] <= 1
        assert 0 < s["power"] < 1 and 0 < s["alpha"] < 1 and s["ratio"] > 0
    invalid = {sid for sid, s in scen.items() if s["effect_relative"] in (None, 0.0) or s["treatments"] < 1
               or not (0 < s["allocation"] <= 1) or not (0 < s["power"] < 1)}
    assert not ids & invalid and ids | invalid == set(scen)
    for r in got[:40]:
        s = scen[r["scenario_id"]]
        if r["sample_required"] is None:
            continue
        d = abs(r["avg_cuped_result"] * s["effect_relative"]) / r["std_cuped_result"]
        n = solve_n(d, s["alpha"] / s["treatments"], s["power"], s["ratio"])
        assert abs(r["sample_required"] - n) <= 0.5 + 1e-3


def test_report_units_restricted_to_cohort_keep_all_platforms(spark, sf001):
    t = Tables(spark, sf001)
    cohort = reports.cohort_for(hourly=t.hourly, as_of="2024-04-03", attribute=("platform", "=", "ROKU"))
    u = units(t.daily, "tvt", "2024-04-03", cohort=cohort)
    platforms = {r["platform"] for r in u.select("platform").distinct().collect()}
    assert "ROKU" in platforms and len(platforms) > 1


def test_fast_sizes_stay_within_the_stated_error_of_exact(spark, sf001):
    from powercohort.plans import jobs

    t = Tables(spark, sf001)
    scen = {r["scenario_id"]: r for r in t.scenarios.collect()}
    rows = jobs.sample_size_fast(spark, sf001).collect()
    assert rows
    for r in rows:
        if r["d"] is None:
            assert r["sample_required_raw"] is None
            continue
        s = scen[r["scenario_id"]]
        exact = solve_n(r["d"], s["alpha"] / s["treatments"], s["power"], s["ratio"])
        assert abs(r["sample_required_raw"] - exact) <= 1.2 / exact + 0.001


def test_sampled_funnel_report_at_full_rate_equals_the_unsampled_report(spark, sf001, tmp_path):
    from powercohort.plans.sampled import sampled_funnel_report, write_event_sample

    t = Tables(spark, sf001)
    path = str(tmp_path / "sample")
    write_event_sample(t.events, path, rate=1.0, seed=3)
    sampled = sampled_funnel_report(spark, path, t.daily, "PageLoadEvent", "PlayProgressEvent", "2024-04-03",
                                    revenue=t.revenue)
    cohort = reports.cohort_for(events=t.events, as_of="2024-04-03",
                                funnel=reports.FunnelSpec("PlayProgressEvent", "PageLoadEvent"))
    direct = reports.sample_size_report(t.daily, ["tvt"], "2024-04-03", cohort=cohort, revenue=t.revenue)
    assert_same_rows([tuple(r) for r in sampled.collect()], [tuple(r) for r in direct.collect()],
                     rel=1e-9, abs_=1e-9)


def test_event_sample_keeps_whole_devices_and_records_its_rate(spark, sf001, tmp_path):
    from powercohort.plans.sampled import read_event_sample, write_event_sample

    t = Tables(spark, sf001)
    path = str(tmp_path / "sample")
    write_event_sample(t.events, path, rate=0.2, seed=5)
    sample, rate = read_event_sample(spark, path)
    assert rate == 0.2
    kept = {r["device_id"] for r in sample.select("device_id").distinct().collect()}
    per_device = dict(t.events.groupBy("device_id").count().collect())
    got = dict(sample.groupBy("device_id").count().collect())
    assert got == {d: per_device[d] for d in kept}
    n = len(per_device)
    assert abs(len(kept) - 0.2 * n) <= 4 * (n * 0.2) ** 0.5 + 1
