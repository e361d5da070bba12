import math

from powercohort.operators.sampling import device_in_sample, sample_devices
from powercohort.operators.sketches import segment_device_count_approx, unit_result_quantiles_approx


def test_sample_keeps_whole_devices_with_the_expected_share(spark):
    n = 200_000
    devices = spark.range(n).withColumnRenamed("id", "device_id")
    rate = 0.01
    chosen = devices.where(device_in_sample(rate, seed=7)).count()
    assert abs(chosen - n * rate) <= 4 * math.sqrt(n * rate) + 1
    again = devices.where(device_in_sample(rate, seed=7)).count()
    assert again == chosen
    ev = spark.range(3000).selectExpr("id AS event_id", "id % 300 AS device_id")
    kept = sample_devices(ev, 0.2, seed=1)
    per_device = {r["device_id"]: r["count"] for r in kept.groupBy("device_id").count().collect()}
    assert all(c == 10 for c in per_device.values())


def test_sketches_within_stated_error(spark):
    units = spark.range(50_000).selectExpr(
        "id AS device_id", "CASE WHEN id % 3 = 0 THEN 'ROKU' ELSE 'IPHONE' END AS platform",
        "CASE WHEN id % 3 = 0 THEN 'OTT' ELSE 'MOBILE' END AS platform_type", "'m' AS metric_name",
        "CAST(id % 1000 AS DOUBLE) AS metric_result", "CAST(NULL AS DOUBLE) AS metric_covariate",
    )
    exact = {r["platform"]: r["n"] for r in units.groupBy("platform").agg({"device_id": "count"})
             .withColumnRenamed("count(device_id)", "n").collect()}
    approx = {(r["level"], r["platform"]): r["approx_devices"] for r in segment_device_count_approx(units).collect()}
    assert abs(approx[("ALL", "ALL")] - 50_000) <= 0.05 * 50_000
    assert abs(approx[("PLATFORM", "ROKU")] - exact["ROKU"]) <= 0.05 * exact["ROKU"]
    q = unit_result_quantiles_approx(units).where("level = 'ALL'").first()
    values = sorted(i % 1000 for i in range(50_000))
    for p, v in ((0.5, q["p50"]), (0.9, q["p90"]), (0.99, q["p99"])):
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= p * len(values) + 0.01 * len(values)
        assert at_or_below >= p * len(values) - 0.01 * len(values)
