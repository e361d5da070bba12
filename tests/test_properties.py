"""Properties: results do not depend on partitioning, row order or arrival order."""

from datetime import timedelta
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.operators.sessions import activity, merge_activity, sessions_of
from powercohort.operators.units import units
from powercohort.sources.tables import Tables
from tests.builders import T, events
from tests.frames import assert_same_rows


def test_units_ignore_shuffle_partitioning_and_row_order(spark, sf001):
    t = Tables(spark, sf001)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in units(t.daily, ["tvt", "tvt-capped", "retention"], "2024-04-03").collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        shuffled = t.daily.repartition(7).orderBy("tvt_sec")
        many = [tuple(r) for r in units(shuffled, ["tvt", "tvt-capped", "retention"], "2024-04-03").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows(many, one, rel=1e-9, abs_=1e-9)


def test_session_merge_is_independent_of_arrival_order(spark):
    """Events of many devices arrive in random parts; the merged activity of the parts gives the sessions of the whole."""
    rng = np.random.default_rng(6)
    log = [dict(event_id=i, device_id=int(rng.integers(60)), ts=T(2024, 3, 5) + timedelta(seconds=int(rng.integers(50_000))))
           for i in range(2000)]
    whole = events(spark, log).withColumn("part", F.pmod(F.xxhash64("event_id"), F.lit(6)))
    parts = reduce(DataFrame.unionByName, [activity(whole.where(F.col("part") == i)) for i in range(6)])
    sessions = lambda chunks: sorted(map(tuple, sessions_of(chunks).collect()))
    merged = sessions(merge_activity(parts, "device_id", "chunk"))
    assert merged == sessions(activity(whole)) and len(merged) > 60
    assert sum(row[-1] for row in merged) == len(log)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from powercohort.plans import jobs

    names = ["event_sessions", "new_visitor_days", "funnel_cohort", "units_retention_new_viewers",
             "session_summary", "hourly_window", "funnel_conversion_daily"]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = {n: sorted(map(repr, getattr(jobs, n)(spark, sf001).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for n in names:
        assert results["UTC"][n] == results["America/Los_Angeles"][n], n


def test_a_cohort_restricts_units_and_usage_to_its_devices(spark, sf001):
    from powercohort.operators.cohorts import attribute_cohort, cumulative_measure

    t = Tables(spark, sf001)
    cohort = attribute_cohort(t.hourly, "2024-04-03", ("country", "=", "US"))
    devices = {r[0] for r in cohort.collect()}
    metrics = ["tvt", "retention", "ad_impressions"]
    some = units(t.daily, metrics, "2024-04-03", cohort=cohort, revenue=t.revenue)
    every = units(t.daily, metrics, "2024-04-03", revenue=t.revenue).where(F.col("device_id").isin(devices))
    assert_same_rows([tuple(r) for r in some.collect()], [tuple(r) for r in every.collect()], rel=1e-9, abs_=1e-9)
    some, every = cumulative_measure(t.daily, "tvt_sec", cohort), cumulative_measure(t.daily, "tvt_sec")
    assert sorted(map(repr, some.collect())) == sorted(map(repr, every.where(F.col("device_id").isin(devices)).collect()))
