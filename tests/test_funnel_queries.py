"""Session and funnel jobs on a small event log whose results are worked out by hand.

Device 1: a page at 10:00, play at 10:05, and play at 11:00 (a new session).  Device 2: play at 10:00, then a page at
10:10.  Device 3: a page at 10:00 and play at 10:30, exactly the gap, delivered twice.
"""

import pytest

from powercohort.plans import jobs
from tests.builders import D, T, events

PAGE, PLAY = "PageLoadEvent", "PlayProgressEvent"
LOG = [(1, 1, 0, PAGE), (2, 1, 5, PLAY), (3, 1, 60, PLAY), (4, 2, 0, PLAY), (5, 2, 10, PAGE), (6, 3, 0, PAGE),
       (7, 3, 30, PLAY), (7, 3, 30, PLAY)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("log")
    rows = [dict(event_id=i, device_id=d, ts=T(2024, 3, 20, 10 + m // 60, m % 60), date=D(2024, 3, 20), event_name=n,
                 platform="ROKU") for i, d, m, n in LOG]
    events(spark, rows).write.parquet(f"{path}/app_events.parquet")
    return str(path)


def got(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_sessions(spark, folder):
    expected = [(1, 1), (2, 1), (3, 2), (4, 1), (5, 1), (6, 1), (7, 1), (7, 1)]
    assert got(jobs.event_sessions(spark, folder), "event_id", "session_num") == expected
    assert got(jobs.session_gaps(spark, folder), "event_id", "session_counter") == [
        (1, 0), (2, 1), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (7, 0)]
    nexts = {r["event_id"]: r["next_time"] for r in jobs.session_gaps(spark, folder).where("event_id < 7").collect()}
    assert nexts == {1: T(2024, 3, 20, 10, 5), 2: T(2024, 3, 20, 11), 3: None, 4: T(2024, 3, 20, 10, 10), 5: None,
                     6: T(2024, 3, 20, 10, 30)}


def test_funnel_cohorts(spark, folder):
    assert got(jobs.funnel_cohort(spark, folder), "device_id") == [(1,), (3,)]
    assert got(jobs.event_cohort(spark, folder), "device_id") == [(1,), (2,), (3,)]
    assert got(jobs.funnel_devices_by_limit(spark, folder).fillna(-1), "gap_minutes", "limit_sec", "devices") == [
        (30, -1, 2), (30, 600, 1), (720, -1, 2), (720, 600, 1)]
    summary = jobs.session_summary(spark, folder).where("converts")
    assert got(summary, "device_id", "session_num") == [(1, 1), (3, 1)]
