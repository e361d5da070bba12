"""Sessions: bursts of a device's events separated by gaps longer than a limit.

A new session starts at an event whose previous event of the same device is
more than ``gap`` earlier; a gap of exactly ``gap`` stays in the session, events
with equal timestamps always share one, and sessions span platforms.

Everything rests on *activity*: one row per device and time chunk, where a chunk
is shorter than the gap.  All events of a chunk then belong to one session, so
no event is ever sorted.  Activity rows merge: an event is an activity row of
one event, rows of a chunk make the chunk's row, and chunks make sessions, always
by the same aggregates (:data:`MERGES`).  Map-side aggregation reduces a busy
device to its active chunks before anything is shuffled, and only these few
rows are ordered per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercohort.functions.timecols import MICROS_PER_SECOND, epoch_micros

DEFAULT_GAP_SECONDS = 30 * 60
LONGEST_CHUNK_SECONDS = 15 * 60

#: How activity rows merge, by how a measure's name begins: first and last times, event counts, and flags.
MERGES = {"start": F.min, "first": F.min, "end": F.max, "last": F.max, "events": F.sum, "qualifying": F.bool_or}


def chunk_of(ts, gap_seconds: float) -> Column:
    """Number of the time chunk that ``ts`` lies in; chunks are no longer than the gap."""
    length = max(1, int(min(gap_seconds, LONGEST_CHUNK_SECONDS) * MICROS_PER_SECOND))
    return F.floor(epoch_micros(ts) / F.lit(length)).cast("long")


def merge_activity(rows: DataFrame, *by: str) -> DataFrame:
    """Merge activity rows that agree in ``by``; columns other than measures are left out."""
    measures = [(c, merge) for c in rows.columns for name, merge in MERGES.items() if c.startswith(name)]
    return rows.groupBy(*by).agg(*[merge(c).alias(c) for c, merge in measures])


def activity(events: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS, by: tuple[str, ...] = ("device_id",),
             **measures: Column) -> DataFrame:
    """One activity row per device and chunk: ``chunk``, ``start``, ``end``, ``events`` and the given measures."""
    each = events.select(
        *by, chunk_of("ts", gap_seconds).alias("chunk"), F.col("ts").alias("start"), F.col("ts").alias("end"),
        F.lit(1).cast("long").alias("events"), *[c.alias(name) for name, c in measures.items()],
    )
    return merge_activity(each, *by, "chunk")


def pause_before(by: tuple[str, ...] = ("device_id",)) -> Column:
    """Microseconds from a device's previous activity row to this one; null for its first."""
    before = F.lag("end").over(Window.partitionBy(*by).orderBy("chunk"))
    return epoch_micros("start") - epoch_micros(before)


def number_sessions(chunks: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Add the 1-based ``session_num`` of its device to every activity row."""
    opens = F.coalesce((F.col("_pause") > F.lit(int(round(gap_seconds * MICROS_PER_SECOND)))).cast("long"), F.lit(1))
    so_far = Window.partitionBy("device_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    return chunks.withColumn("_pause", pause_before()).withColumn("session_num", F.sum(opens).over(so_far)).drop("_pause")


def sessions_of(chunks: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per session: its merged activity."""
    return merge_activity(number_sessions(chunks, gap_seconds), "device_id", "session_num")


def sessionize(events: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Add ``session_num`` to every event; one output row per input row.

    The activity scan reads only devices and times; its session numbers are
    joined back by device and chunk.
    """
    numbers = number_sessions(activity(events, gap_seconds), gap_seconds).select("device_id", "chunk", "session_num")
    return events.withColumn("chunk", chunk_of("ts", gap_seconds)).join(numbers, ["device_id", "chunk"]).drop("chunk")


def session_gaps(events: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS, ties: str = "event_id") -> DataFrame:
    """Add ``next_ts`` (the device's next event time) and ``session_counter`` (1 when it is more than
    ``gap`` later, else 0).  Events at the same time follow each other by ``ties``.

    The next event inside a chunk comes from ``lead`` per (device, chunk); for a
    chunk's last event it is the start of the device's next active chunk.
    """
    in_chunk = Window.partitionBy("device_id", "chunk").orderBy("ts", ties)
    following = F.lead("start").over(Window.partitionBy("device_id").orderBy("chunk"))
    chunks = activity(events, gap_seconds).select("device_id", "chunk", following.alias("_after"))
    found = events.withColumn("chunk", chunk_of("ts", gap_seconds)).withColumn("_next", F.lead("ts").over(in_chunk))
    pause = epoch_micros("next_ts") - epoch_micros("ts")
    ends = F.coalesce(pause > F.lit(int(round(gap_seconds * MICROS_PER_SECOND))), F.lit(False))
    return found.join(chunks, ["device_id", "chunk"]).withColumn("next_ts", F.coalesce("_next", "_after")).withColumn(
        "session_counter", ends.cast("int")
    ).drop("chunk", "_next", "_after")
