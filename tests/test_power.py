import math

import numpy as np
import pytest

from powercohort.functions import power_math
from powercohort.functions.power_math import closed_form_n, normal_design_constants, solve_n
from powercohort.operators.power import Design, sample_size_exact, sample_size_fast, scenario_checks, weeks_required

# d, alpha, power, ratio, exact first-arm size, closed form
GOLDEN = [
    (2.0, 0.05, 0.8, 1.0, 5.0900, 4.8848),
    (1.0, 0.05, 0.8, 1.0, 16.7147, 16.6581),
    (0.8, 0.05, 0.8, 1.0, 25.5246, 25.4881),
    (0.5, 0.05, 0.8, 1.0, 63.7656, 63.7512),
    (0.2, 0.05, 0.8, 1.0, 393.4057, 393.4034),
    (0.1, 0.05, 0.8, 1.0, 1570.7330, 1570.7325),
    (0.01, 0.05, 0.8, 1.0, 156978.1706, 156978.1706),
    (0.1, 0.05 / 3, 0.9, 1.0, 2703.3394, 2703.3389),
    (0.1, 0.05, 0.8, 2.0, 1177.9697, 1177.9693),
]


@pytest.mark.parametrize("d,alpha,power,ratio,exact,closed", GOLDEN)
def test_exact_and_closed_form_sizes(d, alpha, power, ratio, exact, closed):
    assert solve_n(d, alpha, power, ratio) == pytest.approx(exact, abs=6e-5)
    z, delta = normal_design_constants(alpha, power)
    assert closed_form_n(d, z, delta, ratio) == pytest.approx(closed, abs=6e-5)
    assert abs(closed - exact) <= 1.2 / exact + 0.001


def test_undefined_effect_gives_nan():
    assert math.isnan(solve_n(0.0, 0.05, 0.8))
    assert math.isnan(solve_n(float("inf"), 0.05, 0.8))


def test_size_falls_with_effect_and_rises_with_power():
    assert solve_n(0.3, 0.05, 0.8) < solve_n(0.2, 0.05, 0.8)
    assert solve_n(0.2, 0.05, 0.9) > solve_n(0.2, 0.05, 0.8)
    assert solve_n(0.2, 0.05 / 3, 0.8) > solve_n(0.2, 0.05, 0.8)


def _baseline(spark, rows):
    return spark.createDataFrame(
        rows, "metric_name string, level string, platform string, observations double, "
              "avg_cuped_result double, std_cuped_result double",
    )


def test_exact_sizes_round_half_to_even_and_null_for_degenerate(spark):
    base = _baseline(spark, [
        ("m", "ALL", "ALL", 4000.0, 80.0, 1.0),  # d = 0.8 -> 25.5246 -> 26
        ("m", "TYPE", "OTT", 10.0, 0.0, 1.0),  # zero mean: d = 0
        ("m", "TYPE", "WEB", 10.0, 1.0, 0.0),  # zero deviation
        ("m", "TYPE", "MOBILE", 10.0, 1.0, None),
    ])
    out = {r["platform"]: r for r in sample_size_exact(base, Design(effect_relative=0.01)).collect()}
    assert out["ALL"]["sample_required"] == 26
    assert out["ALL"]["sample_required_raw"] == pytest.approx(25.5246, abs=1e-4)
    for p in ("OTT", "WEB", "MOBILE"):
        assert out[p]["d"] is None and out[p]["sample_required"] is None


def test_fast_sizes_within_stated_error(spark):
    base = _baseline(spark, [("m", "ALL", "ALL", 1.0, 100.0, 1.0 / d) for d in (1.0, 0.5, 0.2, 0.1)])
    rows = sample_size_fast(base, Design(effect_relative=0.01)).collect()
    for r in rows:
        exact = solve_n(r["d"], 0.05, 0.8)
        assert abs(r["sample_required_raw"] - exact) <= 1.2 / exact + 0.001


def test_weeks_use_rounded_size_and_fixed_half(spark):
    df = spark.createDataFrame([(1000, 4000.0), (1000, 0.0), (None, 10.0)],
                               "sample_required bigint, observations double")
    out = [r["weeks_required"] for r in weeks_required(df, 0.5).collect()]
    assert out == [1.0, None, None]


def test_invalid_designs_are_rejected(spark):
    for bad in (Design(effect_relative=0), Design(treatments=0), Design(allocation=0), Design(power=1.2),
                Design(alpha=0), Design(ratio=0)):
        with pytest.raises(ValueError):
            bad.validate()
    sc = spark.createDataFrame(
        [(1, 0.01, 1, 0.5, 0.8, 0.05, 1.0), (2, 0.0, 1, 0.5, 0.8, 0.05, 1.0), (3, None, 0, 0.0, 1.2, 0.05, 1.0)],
        "scenario_id bigint, effect_relative double, treatments bigint, allocation double, power double, "
        "alpha double, ratio double",
    )
    got = {r["scenario_id"]: (r["valid"], r["reason"]) for r in scenario_checks(sc).collect()}
    assert got[1] == (True, None)
    assert got[2][0] is False and "effect" in got[2][1]
    assert got[3][0] is False and got[3][1].count(";") == 3


@pytest.mark.parametrize("d", [1e-5, 3.0, 10.0, 50.0, 1000.0])
def test_extreme_effects_still_reach_the_target_power(d):
    from powercohort.functions.power_math import ttest_power

    n = solve_n(d, 0.05, 0.8)
    assert n > 1.0
    assert ttest_power(d, n, 0.05) == pytest.approx(0.8, abs=1e-6)


@pytest.mark.parametrize("d", [1e-4, 2e-5])
def test_sizes_above_a_billion_are_exact_to_the_unit(d):
    closed = closed_form_n(d, *normal_design_constants(0.05, 0.8))
    assert closed > 1e9
    assert solve_n(d, 0.05, 0.8) == pytest.approx(closed, rel=0, abs=0.01 * closed / 1e9)


def test_sizes_already_found_take_no_part_in_later_steps(monkeypatch):
    """Sizing many groups together costs no more than sizing the easy and the hard ones apart."""
    evaluated, upper_normal = [], power_math._upper_normal

    def counted(x):
        evaluated.append(x.size)
        return upper_normal(x)

    def cost(effects):
        evaluated.clear()
        sizes = power_math.solve_n(effects, 0.05, 0.8)
        return sum(evaluated), sizes

    monkeypatch.setattr(power_math, "_upper_normal", counted)
    easy, hard = np.linspace(0.01, 0.1, 40), np.array([3.0, 25.0])
    (apart_1, sizes_1), (apart_2, sizes_2), (together, sizes) = cost(easy), cost(hard), cost(np.concatenate([easy, hard]))
    assert together <= 1.01 * (apart_1 + apart_2)
    np.testing.assert_allclose(sizes, np.concatenate([sizes_1, sizes_2]), rtol=1e-10)
