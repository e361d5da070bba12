import random
from statistics import fmean, stdev

import pytest

from powercohort.operators.cuped import cuped_adjusted_units, cuped_segments, cuped_theta, segment_moments

UNITS = "device_id bigint, platform string, platform_type string, metric_name string, " \
        "metric_result double, metric_covariate double"


def test_theta_uses_all_units_in_denominator(spark):
    units = spark.createDataFrame(
        [(1, "ROKU", "OTT", "m", 2.0, 1.0), (2, "ROKU", "OTT", "m", 4.0, 2.0), (3, "ROKU", "OTT", "m", 6.0, 3.0),
         (4, "ROKU", "OTT", "m", 8.0, None)], UNITS,
    )
    th = {r["level"]: r for r in cuped_theta(units).collect()}
    assert set(th) == {"ALL", "TYPE", "PLATFORM"}
    assert th["ALL"]["theta"] == pytest.approx(1.0)
    assert th["ALL"]["covariate_mean"] == pytest.approx(2.0)
    adj = sorted(r["cuped_result"] for r in cuped_adjusted_units(units).where("level = 'ALL'").collect())
    assert adj == pytest.approx([3.0, 4.0, 5.0, 8.0])


def test_constant_covariate_leaves_result_unchanged(spark):
    units = spark.createDataFrame([(1, "X", "OTT", "m", 2.0, 5.0), (2, "X", "OTT", "m", 3.0, 5.0)], UNITS)
    assert all(r["theta"] is None for r in cuped_theta(units).collect())
    assert sorted(r["cuped_result"] for r in cuped_adjusted_units(units).collect()) == [2.0, 2.0, 3.0, 3.0]


def test_segments_count_devices_once_and_skip_null_types(spark):
    units = spark.createDataFrame(
        [(1, "ROKU", "OTT", "m", 1.0, 1.0), (1, "IPHONE", "MOBILE", "m", 3.0, 2.0),
         (2, "odd ", None, "m", 5.0, 3.0)], UNITS,
    )
    segs = {(r["level"], r["platform"]): r for r in cuped_segments(units).collect()}
    assert segs[("ALL", "ALL")]["observations"] == 2
    assert segs[("ALL", "ALL")]["result_avg"] == pytest.approx(3.0)
    assert ("TYPE", None) not in segs and ("PLATFORM", "odd ") not in segs
    assert segs[("PLATFORM", "ROKU")]["result_std"] is None
    m = {(r["level"], r["platform"]): r for r in segment_moments(units).collect()}
    assert m[("ALL", "ALL")]["units"] == 3


def test_segment_statistics_match_the_adjusted_units(spark):
    """Null covariates and results, a constant result, a metric without covariates and devices on several platforms."""
    pick = random.Random(5)
    rows = []
    for device in range(60):
        for platform, kind in pick.sample([("ROKU", "OTT"), ("FIRETV", "OTT"), ("IPHONE", "MOBILE"), ("x", None)], 2):
            x = pick.choice([None, pick.gauss(50, 9)])
            y = pick.choice([None, 1e4, 1e4 + 3 * (x or 0) + pick.gauss(0, 2)])
            rows += [(device, platform, kind, "mixed", y, x), (device, platform, kind, "constant", 7.0, x),
                     (device, platform, kind, "no covariate", y, None), (device, platform, kind, "no result", None, x)]
    units = spark.createDataFrame(rows, UNITS).repartition(3)
    key = lambda r: (r["metric_name"], r["level"], r["platform"])
    groups = {}
    for r in cuped_adjusted_units(units).collect():
        groups.setdefault(key(r), []).append(r)
    found = {key(r): r for r in cuped_segments(units).collect()}
    assert found.keys() == groups.keys()
    for k, members in groups.items():
        adjusted = [r["cuped_result"] for r in members if r["cuped_result"] is not None]
        assert found[k]["observations"] == len({r["device_id"] for r in members})
        assert found[k]["avg_cuped_result"] == (pytest.approx(fmean(adjusted)) if adjusted else None)
        assert found[k]["std_cuped_result"] == (pytest.approx(stdev(adjusted), abs=1e-9) if len(adjusted) > 1 else None)
