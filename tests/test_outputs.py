"""Written outputs replace their own partitions: reruns and repeated days leave one copy."""

import datetime as dt

from powercohort.plans.history import report_history
from powercohort.plans.output import publish_for_as_of
from powercohort.sources.tables import AD_REVENUE_DAILY
from tests.frames import assert_same_rows
from tests.builders import D, T, daily


def test_publish_twice_keeps_one_copy_per_day(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    path = str(tmp_path / "out")
    for _ in range(2):
        publish_for_as_of(df, path, dt.date(2024, 4, 3))
    publish_for_as_of(df.limit(1), path, dt.date(2024, 3, 27))
    assert spark.read.parquet(path).count() == 3
    again = publish_for_as_of(df.where("k = 'b'"), path, dt.date(2024, 4, 3))
    assert [r["k"] for r in again.collect()] == ["b"]


def test_history_with_repeated_days_equals_single_runs(spark, tmp_path):
    rows = []
    for dev in range(1, 7):
        for day in range(1, 31):
            rows.append(dict(device_id=dev, ds=D(2024, 3, day), platform="ROKU" if dev % 2 else "IPHONE",
                             platform_type="OTT" if dev % 2 else "MOBILE", device_first_seen_ts=T(2024, 1, 1),
                             device_first_view_ts=T(2024, 1, 2), tvt_sec=(dev * day * 37) % 5000,
                             linear_tvt_sec=dev * 11, visit_total_count=day % 3))
    dd = daily(spark, rows)
    rev = spark.createDataFrame([], AD_REVENUE_DAILY)
    days = [D(2024, 3, 27), D(2024, 4, 3), D(2024, 3, 27)]
    hist = report_history(spark, dd, rev, str(tmp_path / "h"), days)
    keys = [(r["as_of"], r["metric_name"], r["level"], r["platform"]) for r in hist.collect()]
    assert len(keys) == len(set(keys))
    once = report_history(spark, dd, rev, str(tmp_path / "h2"), [D(2024, 3, 27), D(2024, 4, 3)])
    assert_same_rows([tuple(r) for r in hist.collect()], [tuple(r) for r in once.collect()], rel=1e-9, abs_=1e-9)


def test_report_jobs_keep_data_folders_apart(spark, data_root):
    from powercohort.plans import jobs, reports
    from powercohort.sources.tables import Tables

    for folder in ("sf0.01", "odd", "sf0.01"):
        root = str(data_root / folder)
        t = Tables(spark, root)
        written = jobs.all_metrics_report(spark, root)
        direct = reports.all_metrics_report(t.daily, t.revenue, jobs.AS_OF)
        assert_same_rows([tuple(r) for r in written.collect()], [tuple(r) for r in direct.collect()],
                         rel=1e-9, abs_=1e-9, label=folder)


def test_a_rerun_drops_what_it_no_longer_produces(spark, tmp_path):
    df = spark.createDataFrame([("tvt", 1.0), ("retention", 2.0)], "metric string, v double")
    path, day = str(tmp_path / "out"), dt.date(2024, 4, 3)
    publish_for_as_of(df, path, day, ["metric"])
    assert publish_for_as_of(df.where("metric = 'tvt'"), path, day, ["metric"]).count() == 1
    assert publish_for_as_of(df.where("false"), path, day, ["metric"]).count() == 0
    assert publish_for_as_of(df.where("false"), str(tmp_path / "new"), day).count() == 0


def test_files_per_partition_do_not_grow_with_tasks(spark, tmp_path):
    from powercohort.plans.output import write_partitions

    rows = spark.range(0, 1000, 1, 50).selectExpr("id", "id % 3 AS day")
    write_partitions(rows, str(tmp_path / "t"), ["day"])
    assert len(list((tmp_path / "t").glob("day=*/*.parquet"))) == 3


def test_an_empty_event_sample_reads_back(spark, tmp_path):
    from powercohort.plans.sampled import read_event_sample, write_event_sample
    from tests.builders import events

    write_event_sample(events(spark, []), str(tmp_path / "s"))
    sample, rate = read_event_sample(spark, str(tmp_path / "s"))
    assert sample.count() == 0 and rate == 0.001


def test_rows_without_a_key_are_kept_aside_by_the_merge(spark, tmp_path):
    from powercohort.plans.upserts import merge_daily_batch, read_device_days

    rows = [dict(device_id=1, ds=D(2024, 3, 1), tvt_sec=5), dict(device_id=None, ds=D(2024, 3, 1), tvt_sec=7)]
    staging, table, keyless = (str(tmp_path / x) for x in ("staging", "table", "keyless"))
    for _ in range(2):
        merge_daily_batch(spark, daily(spark, rows), "b", staging, table, keyless)
    assert [r["tvt_sec"] for r in read_device_days(spark, table).collect()] == [5]
    assert [r["tvt_sec"] for r in spark.read.parquet(keyless).collect()] == [7]
