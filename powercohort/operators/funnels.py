"""In-session event funnels and the cohorts built from them.

Step specs (:class:`~powercohort.functions.predicates.EventSpec`) select the
events of step 1 and step 2.  A session *converts* when some step-2 event
happens at or after its first step-1 event and the session's first step-2 time
minus its first step-1 time, in whole seconds (both truncated to the second),
is at most the time limit (999,999 s when none is given; a negative difference
passes).  Without step 1 (an *event cohort*) step 1 is the session's first
event.  A device enters the cohort with a converting session and a session with
qualifying activity.  An optional attribute condition filters event rows before
sessions are cut, so it can split sessions.

Cohorts need only the step times of each session, which merge from the activity of
time chunks (:mod:`~powercohort.operators.sessions`): events are read once, aggregated
before they are shuffled, and never sorted.  The row-level states
(:func:`funnel_event_states`) use running windows per (device, time chunk) plus what
earlier chunks of the same session carry in, so a very busy device is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercohort.functions.predicates import Condition, EventSpec, as_condition
from powercohort.functions.timecols import epoch_seconds
from powercohort.operators.sessions import DEFAULT_GAP_SECONDS, activity, chunk_of, number_sessions, sessionize, sessions_of
from powercohort.operators.windows import events_window, with_event_fields

# Events that show the device was really in use (exact names).
QUALIFYING_EVENTS = (
    "PlayProgressEvent", "StartVideoEvent", "StartTrailerEvent", "PageLoadEvent", "AccountEvent", "ActiveEvent",
    "StartAdEvent", "FinishAdEvent", "SubtitlesToggleEvent", "SearchEvent", "SeekEvent", "ResumeAfterBreakEvent",
    "PauseToggleEvent", "CastEvent", "LivePlayProgressEvent", "StartLiveVideoEvent", "BookmarkEvent",
)
NO_LIMIT_SECONDS = 999_999


def _steps(step1, step2) -> tuple[EventSpec | None, EventSpec]:
    s1, s2 = EventSpec.of(step1), EventSpec.of(step2)
    if s2 is None:
        raise ValueError("a funnel needs a step-2 (primary) event; a step 1 alone is not a funnel")
    return s1, s2


def funnel_events(events: DataFrame, as_of=None, condition: Condition | tuple | None = None) -> DataFrame:
    """Events of the window with derived fields, filtered by an optional attribute condition."""
    ev = with_event_fields(events_window(events, as_of))
    cond = as_condition(condition)
    return cond.apply(ev) if cond is not None else ev


def session_events(events: DataFrame, as_of=None, gap_seconds: float = DEFAULT_GAP_SECONDS, condition=None) -> DataFrame:
    """Window events (after the condition) numbered into sessions."""
    return sessionize(funnel_events(events, as_of, condition), gap_seconds)


def _step_col(spec: EventSpec | None, columns) -> Column:
    return F.lit(True) if spec is None else F.coalesce(spec.column(columns), F.lit(False))


def _limit(limit_seconds) -> int:
    return NO_LIMIT_SECONDS if limit_seconds is None else int(limit_seconds)


def converts(first1: Column, first2: Column, last2: Column, limit_seconds=None) -> Column:
    """Session conversion from its first step-1, first step-2 and last step-2 times."""
    within = (epoch_seconds(first2) - epoch_seconds(first1)) <= F.lit(_limit(limit_seconds))
    return F.coalesce(first1.isNotNull() & (last2 >= first1) & within, F.lit(False))


def step_activity(events: DataFrame, step1, step2, gap_seconds: float = DEFAULT_GAP_SECONDS,
                  qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """Activity per device and time chunk with ``first1``, ``first2``, ``last2`` (step times) and ``qualifying``."""
    s1, s2 = _steps(step1, step2)
    c1, c2 = _step_col(s1, events.columns), _step_col(s2, events.columns)
    return activity(
        events, gap_seconds, first1=F.when(c1, F.col("ts")), first2=F.when(c2, F.col("ts")), last2=F.when(c2, F.col("ts")),
        qualifying=F.coalesce(F.col("event_name").isin(*qualifying), F.lit(False)),
    )


def funnel_sessions(chunks: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS, limit_seconds=None) -> DataFrame:
    """One row per session of :func:`step_activity`, with whether it ``converts`` within the limit."""
    converted = converts(F.col("first1"), F.col("first2"), F.col("last2"), limit_seconds)
    return sessions_of(chunks, gap_seconds).withColumn("converts", converted)


def cohort_of(sessions: DataFrame) -> DataFrame:
    """Devices with a converting session and a qualifying session (maybe another one)."""
    per_device = sessions.groupBy("device_id").agg(F.bool_or("converts").alias("c"), F.bool_or("qualifying").alias("q"))
    return per_device.where("c AND q").select("device_id")


def funnel_cohort(events: DataFrame, step1, step2, as_of=None, gap_seconds: float = DEFAULT_GAP_SECONDS,
                  limit_seconds=None, condition=None, qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """Devices that completed the step-1 -> step-2 funnel within the limit in a session.

    ``step1=None`` gives the event cohort: step 1 is each session's first event.
    """
    chunks = step_activity(funnel_events(events, as_of, condition), step1, step2, gap_seconds, qualifying)
    return cohort_of(funnel_sessions(chunks, gap_seconds, limit_seconds))


def event_cohort(events: DataFrame, step, as_of=None, gap_seconds: float = DEFAULT_GAP_SECONDS,
                 limit_seconds=None, condition=None, qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """Devices whose primary event came within the limit of a session's first event."""
    return funnel_cohort(events, None, step, as_of, gap_seconds, limit_seconds, condition, qualifying)


def events_cohort(events: DataFrame, steps: Sequence, as_of=None, gap_seconds: float = DEFAULT_GAP_SECONDS,
                  limit_seconds=None, qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """Devices that are in the event cohort of every one of ``steps``, found in one pass over the events."""
    window = funnel_events(events, as_of)
    seen = [_step_col(EventSpec.of(s), window.columns) for s in steps]
    chunks = activity(
        window, gap_seconds, qualifying=F.coalesce(F.col("event_name").isin(*qualifying), F.lit(False)),
        **{f"first_of_{i}": F.when(c, F.col("ts")) for i, c in enumerate(seen)},
        **{f"last_of_{i}": F.when(c, F.col("ts")) for i, c in enumerate(seen)},
    )
    done = [F.bool_or(converts(F.col("start"), F.col(f"first_of_{i}"), F.col(f"last_of_{i}"), limit_seconds)) for i in range(len(seen))]
    devices = sessions_of(chunks, gap_seconds).groupBy("device_id").agg(
        F.bool_or("qualifying").alias("q"), *[d.alias(f"d{i}") for i, d in enumerate(done)]
    )
    return devices.where(" AND ".join(["q", *(f"d{i}" for i in range(len(seen)))])).select("device_id")


def event_metric_cohort(events: DataFrame, daily: DataFrame, step1, step2, op: str, value, as_of=None,
                        measure: str = "tvt_sec", gap_seconds: float = DEFAULT_GAP_SECONDS, limit_seconds=None,
                        condition=None, qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """Devices of the funnel (or, without step 1, event) cohort that also pass a usage threshold."""
    from powercohort.operators.cohorts import metric_cohort

    cohort = funnel_cohort(events, step1, step2, as_of, gap_seconds, limit_seconds, condition, qualifying)
    return metric_cohort(daily, op, value, measure, cohort)


def funnel_event_states(events: DataFrame, step1, step2, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per event: its session, and whether step 1, step 2 and step 2 after step 1 have happened so far in it.

    'So far' means rows of the same device and session with ``ts`` up to the
    event's own (ties included).  ``has_*`` are 1 or NULL; ``ts_condition*`` are
    the earliest matching times.  Activity is read once for session numbers and
    for what earlier chunks carry in, and events once for the rows themselves.
    """
    s1, s2 = _steps(step1, step2)
    c1, c2 = _step_col(s1, events.columns), _step_col(s2, events.columns)
    earlier = Window.partitionBy("device_id", "session_num").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = number_sessions(step_activity(events, step1, step2, gap_seconds), gap_seconds).select(
        "device_id", "chunk", "session_num", F.min("first1").over(earlier).alias("_p1"),
        F.min("first2").over(earlier).alias("_p2"), F.max("last2").over(earlier).alias("_pm"),
    )
    run = Window.partitionBy("device_id", "chunk").orderBy("ts")  # RANGE frame: ties see each other
    in_chunk = events.withColumn("chunk", chunk_of("ts", gap_seconds)).withColumns({
        "_r1": F.min(F.when(c1, F.col("ts"))).over(run), "_r2": F.min(F.when(c2, F.col("ts"))).over(run),
        "_rm": F.max(F.when(c2, F.col("ts"))).over(run),
    })
    t1, t2, m2 = F.least("_p1", "_r1"), F.least("_p2", "_r2"), F.greatest("_pm", "_rm")
    return in_chunk.join(carried, ["device_id", "chunk"]).select(
        "event_id", "device_id", "session_num", "ts",
        F.when(t1.isNotNull(), 1).alias("has_condition1"), t1.alias("ts_condition1"),
        F.when(t2.isNotNull(), 1).alias("has_condition2"), t2.alias("ts_condition2"),
        F.when(m2 >= t1, 1).alias("has_condition1_condition2"), "event_name",
    )


def step_distances(states: DataFrame) -> DataFrame:
    """Sessions and devices by the number of events from step 1 to the first step 2 that follows it.

    The distance is a session's rows from its first step 1 on, less those from the first ordered step 2 on: two counts of
    running states, so no event needs its place in the session.  Steps at the same time are 0 apart.
    """
    each = states.groupBy("device_id", "session_num").agg(
        F.count("has_condition1").alias("_from1"), F.count("has_condition1_condition2").alias("_from2")
    ).where("_from2 > 0")
    return each.groupBy((F.col("_from1") - F.col("_from2")).alias("condition_difference")).agg(
        F.count("*").alias("sessions"), F.count_distinct("device_id").alias("devices")
    )


def session_summary(states: DataFrame, limit_seconds=None, qualifying=QUALIFYING_EVENTS) -> DataFrame:
    """One row per session: qualifying activity, step row counts and conversion within the limit.

    ``sum_condition1`` / ``sum_condition2`` count rows from the first match on
    (NULL with no match); ``sum_both_conditions`` counts rows from the first
    ordered match (0 if none).
    """
    agg = states.groupBy("device_id", "session_num").agg(
        F.bool_or(F.coalesce(F.col("event_name").isin(*qualifying), F.lit(False))).alias("qualifying"),
        F.sum("has_condition1").cast("long").alias("sum_condition1"),
        F.sum("has_condition2").cast("long").alias("sum_condition2"),
        F.count("has_condition1_condition2").alias("sum_both_conditions"),
        F.min("ts_condition1").alias("_f1"),
        F.min("ts_condition2").alias("_f2"),
    )
    within = (epoch_seconds("_f2") - epoch_seconds("_f1")) <= F.lit(_limit(limit_seconds))
    conv = F.coalesce((F.col("sum_both_conditions") > 0) & within, F.lit(False))
    return agg.select(
        "device_id", "session_num", "qualifying", "sum_condition1", "sum_condition2", "sum_both_conditions",
        conv.alias("converts"),
    )
