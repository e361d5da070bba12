"""The event stream keeps every event once, however late it comes and whatever is delivered or run again."""

from powercohort.plans import jobs
from powercohort.streaming.ingest import IngestPaths, ingest_available, ingest_batch, read_events_table
from powercohort.streaming.sessions import FunnelCohortTable, SessionTable
from tests.builders import D, T, events


def event(i, day):
    return dict(event_id=i, device_id=1, ts=T(2024, 3, day, 1), date=D(2024, 3, day), event_name="PageLoadEvent")


def test_late_and_redelivered_events_are_kept_once(spark, tmp_path):
    paths = IngestPaths(*(str(tmp_path / x) for x in ("in", "table", "bad", "checkpoint")))
    deliveries = [[event(1, 20), event(1, 20), dict(event(9, 20), ts=None)], [event(2, 10), event(1, 20)], [event(3, 21)]]
    for rows in deliveries:
        events(spark, rows).write.mode("append").parquet(paths.source)
        ingest_available(spark, paths)
    ingest_available(spark, paths)
    assert sorted(r["event_id"] for r in read_events_table(spark, paths.table).collect()) == [1, 2, 3]
    assert [r["event_id"] for r in spark.read.parquet(paths.quarantine).collect()] == [9]
    ingest_batch(events(spark, deliveries[1]), 1, paths)  # as after a stop between writing and committing
    assert sorted(r["event_id"] for r in read_events_table(spark, paths.table).collect()) == [1, 2, 3]


def deliver(spark, paths, rows, *followers):
    events(spark, rows).write.mode("append").parquet(paths.source)
    ingest_available(spark, paths, followers=followers)


def test_first_batch_without_complete_rows(spark, tmp_path):
    paths = IngestPaths(*(str(tmp_path / x) for x in ("in", "table", "bad", "checkpoint")))
    sessions = SessionTable(str(tmp_path / "sessions"))
    deliver(spark, paths, [dict(event(1, 20), ts=None)], sessions)
    assert read_events_table(spark, paths.table).count() == sessions.read(spark).count() == 0
    deliver(spark, paths, [event(2, 20)], sessions)
    assert [r["event_id"] for r in read_events_table(spark, paths.table).collect()] == [2]
    assert sessions.read(spark).count() == 1


def test_sessions_and_cohort_follow_the_stream(spark, tmp_path):
    """A play joins two sessions late, a device leaves the cohort again, and a repeated batch changes nothing."""
    paths = IngestPaths(*(str(tmp_path / x) for x in ("in", "table", "bad", "checkpoint")))
    sessions = SessionTable(str(tmp_path / "sessions"))
    cohort = FunnelCohortTable(str(tmp_path / "funnel"), "PageLoadEvent", "PlayProgressEvent", "2024-04-03", limit_seconds=600)

    def at(i, device, hour, minute, name):
        return dict(event_id=i, device_id=device, ts=T(2024, 3, 20, hour, minute), date=D(2024, 3, 20), event_name=name)

    page, play = "PageLoadEvent", "PlayProgressEvent"
    first = [at(1, 1, 10, 0, page), at(2, 1, 10, 50, play), at(3, 2, 10, 20, page), at(4, 2, 10, 25, play)]
    deliver(spark, paths, first, sessions, cohort)
    spans = lambda: sorted((r[0], r[1].hour * 60 + r[1].minute, r[2].hour * 60 + r[2].minute, r[3]) for r in sessions.read(spark).collect())
    assert spans() == [(1, 600, 600, 1), (1, 650, 650, 1), (2, 620, 625, 2)]
    assert [r[0] for r in cohort.read(spark).collect()] == [2]
    late = [at(5, 1, 10, 25, "DialogEvent"), at(6, 2, 10, 0, page), at(4, 2, 10, 25, play)]
    deliver(spark, paths, late, sessions, cohort)
    after = [(1, 600, 650, 3), (2, 600, 625, 3)]
    assert spans() == after and cohort.read(spark).count() == 0  # both first plays now come too late
    ingest_batch(events(spark, late), 1, paths, [sessions, cohort])
    ingest_batch(events(spark, first), 0, paths, [sessions, cohort])
    assert spans() == after
    read_events_table(spark, paths.table).write.parquet(str(tmp_path / "app_events.parquet"))
    assert jobs.event_sessions(spark, str(tmp_path)).select("device_id", "session_num").distinct().count() == len(after)
