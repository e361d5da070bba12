"""Sessions and funnels against brute-force Python versions on small built event logs."""

import datetime as dt
import random

import pytest

from powercohort.operators.funnels import (
    QUALIFYING_EVENTS, cohort_of, funnel_event_states, funnel_sessions, session_summary, step_activity, step_distances,
)
from powercohort.operators.sessions import sessionize
from tests.builders import T, events

BASE = T(2024, 3, 10)


def ev(i, device, seconds, name="PlayProgressEvent"):
    return dict(event_id=i, device_id=device, ts=BASE + dt.timedelta(seconds=seconds), date=BASE.date(),
                event_name=name, platform="ROKU")


def cohort_within(log, step1, step2, limit):
    sessions = funnel_sessions(step_activity(log, step1, step2), limit_seconds=limit)
    return {r["device_id"] for r in cohort_of(sessions).collect()}


def brute_sessions(rows, gap):
    out = {}
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r["device_id"], []).append(r)
    for dev, rs in by_dev.items():
        rs = sorted(rs, key=lambda r: r["ts"])
        s, prev = 0, None
        for r in rs:
            if prev is None or (r["ts"] - prev).total_seconds() > gap:
                s += 1
            prev = r["ts"]
            out[r["event_id"]] = s
    return out


def test_exact_gap_stays_and_ties_share(spark):
    rows = [ev(1, 7, 0), ev(2, 7, 1800), ev(3, 7, 3601), ev(4, 7, 3601), ev(5, 8, 10)]
    got = {r["event_id"]: r["session_num"] for r in sessionize(events(spark, rows), 1800).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 1}


@pytest.mark.parametrize("seed", [7, 60])
def test_sessions_match_brute_force_across_chunk_borders(spark, seed):
    rnd = random.Random(seed)
    rows, i = [], 0
    for dev in range(6):
        t = rnd.randint(0, 500)
        for _ in range(rnd.randint(1, 60)):
            t += rnd.choice([0, 1, 5, 29, 30, 31, 200, 2000])
            i += 1
            rows.append(ev(i, dev, t))
    got = {r["event_id"]: r["session_num"] for r in sessionize(events(spark, rows), 30).collect()}
    assert got == brute_sessions(rows, 30)


def brute_states(rows, s1, s2):
    """Per event: (has1, ts1, has2, ts2, has12) by scanning the session's rows so far."""
    out = {}
    for r in rows:
        so_far = [q for q in rows if q["device_id"] == r["device_id"] and q["session"] == r["session"] and q["ts"] <= r["ts"]]
        m1 = [q["ts"] for q in so_far if s1(q)]
        m2 = [q["ts"] for q in so_far if s2(q)]
        first1 = min(m1) if m1 else None
        both = any(s2(q) and first1 is not None and first1 <= q["ts"] for q in so_far)
        out[r["event_id"]] = (1 if m1 else None, first1, 1 if m2 else None, min(m2) if m2 else None, 1 if both else None)
    return out


def test_funnel_states_and_summary_match_brute_force(spark):
    rnd = random.Random(3)
    names = ["PageLoadEvent", "PlayProgressEvent", "DialogEvent"]
    rows, i = [], 0
    for dev in range(5):
        t = 0
        for _ in range(40):
            t += rnd.choice([0, 3, 20, 700, 4000])
            i += 1
            rows.append(ev(i, dev, t, rnd.choice(names)))
    log = events(spark, rows)
    sess = sessionize(log, 1800)
    num = {r["event_id"]: r["session_num"] for r in sess.collect()}
    for r in rows:
        r["session"] = num[r["event_id"]]

    def s1(q):
        return q["event_name"] == "PageLoadEvent"

    def s2(q):
        return q["event_name"] == "PlayProgressEvent"

    expected = brute_states(rows, s1, s2)
    states = funnel_event_states(log, "PageLoadEvent", "PlayProgressEvent")
    got = {r["event_id"]: (r["has_condition1"], r["ts_condition1"], r["has_condition2"], r["ts_condition2"],
                           r["has_condition1_condition2"]) for r in states.collect()}
    assert got == expected
    summary = {(r["device_id"], r["session_num"]): r for r in session_summary(states, limit_seconds=60).collect()}
    for (dev, s), r in summary.items():
        rs = [q for q in rows if q["device_id"] == dev and q["session"] == s]
        e = [expected[q["event_id"]] for q in rs]
        assert r["sum_both_conditions"] == sum(1 for x in e if x[4])
        f1 = min((q["ts"] for q in rs if s1(q)), default=None)
        f2 = min((q["ts"] for q in rs if s2(q)), default=None)
        conv = any(x[4] for x in e) and (int(f2.timestamp()) - int(f1.timestamp())) <= 60
        assert r["converts"] == conv
    cohort = cohort_within(log, "PageLoadEvent", "PlayProgressEvent", 60)
    conv_dev = {d for (d, _), r in summary.items() if r["converts"]}
    qual_dev = {d for (d, _), r in summary.items() if r["qualifying"]}
    assert cohort == conv_dev & qual_dev


def test_funnel_order_and_limit_examples(spark):
    # Step 2 then step 1: no conversion.  Step 2 at 0 s, step 1 at 10 s, step 2 at 900 s, limit 60: converts.
    rows = [ev(1, 1, 0, "PlayProgressEvent"), ev(2, 1, 10, "PageLoadEvent"),
            ev(3, 2, 0, "PlayProgressEvent"), ev(4, 2, 10, "PageLoadEvent"), ev(5, 2, 900, "PlayProgressEvent")]
    assert cohort_within(events(spark, rows), "PageLoadEvent", "PlayProgressEvent", 60) == {2}


def test_converting_session_without_qualifying_activity_is_not_eligible(spark):
    rows = [ev(1, 1, 0, "DialogEvent"), ev(2, 1, 5, "NavigateToPageEvent")]
    assert cohort_within(events(spark, rows), "DialogEvent", "NavigateToPageEvent", None) == set()
    assert "DialogEvent" not in QUALIFYING_EVENTS


def test_session_gaps_match_brute_force(spark):
    from powercohort.operators.sessions import session_gaps

    rnd = random.Random(12)
    rows, i = [], 0
    for dev in range(4):
        t = 0
        for _ in range(30):
            t += rnd.choice([1, 4, 30, 31, 100])  # distinct times, so the next event is unique
            i += 1
            rows.append(ev(i, dev, t))
    got = {r["event_id"]: (r["next_ts"], r["session_counter"])
           for r in session_gaps(events(spark, rows), 30).collect()}
    for r in rows:
        later = sorted(q["ts"] for q in rows if q["device_id"] == r["device_id"] and q["ts"] > r["ts"])
        nxt = later[0] if later else None
        flag = 1 if nxt is not None and (nxt - r["ts"]).total_seconds() > 30 else 0
        assert got[r["event_id"]] == (nxt, flag)


def test_step_distances(spark):
    """A step, another event and a step are two apart; steps at one time are not apart; a lone step has no distance."""
    page, other, play = "PageLoadEvent", "DialogEvent", "PlayProgressEvent"
    log = [(1, 0, page), (1, 5, other), (1, 9, play), (1, 12, play), (1, 9000, page), (1, 9000, play), (2, 0, page), (2, 0, play),
           (3, 0, play), (3, 4, page), (4, 0, play), (4, 1, page), (4, 1300, other), (4, 1300, other), (4, 1500, play)]
    rows = [ev(i, device, seconds, name) for i, (device, seconds, name) in enumerate(log)]
    found = step_distances(funnel_event_states(events(spark, rows), page, play))
    assert {tuple(r) for r in found.collect()} == {(2, 1, 1), (0, 2, 2), (3, 1, 1)}
