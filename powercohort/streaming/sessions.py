"""Sessions and funnel cohorts kept current by the event stream.

They follow the ingest: after each micro-batch, the activity of its new events (see :mod:`powercohort.operators.sessions`)
is written under the batch's own number.  The ingest's checkpoint is thus theirs too, and a batch that is repeated after a
stop replaces its activity instead of counting twice.  Activity of different batches merges, so a late event extends,
joins or adds sessions as if it had come in time, and no state is held between batches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from powercohort.functions.predicates import Condition
from powercohort.operators.funnels import QUALIFYING_EVENTS, cohort_of, funnel_events, funnel_sessions, step_activity
from powercohort.operators.sessions import DEFAULT_GAP_SECONDS, activity, merge_activity, sessions_of
from powercohort.plans.output import write_run

ACTIVITY = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("chunk", T.LongType()),
    T.StructField("start", T.TimestampNTZType()), T.StructField("end", T.TimestampNTZType()), T.StructField("events", T.LongType()),
])
STEP_ACTIVITY = T.StructType([
    *ACTIVITY.fields, T.StructField("first1", T.TimestampNTZType()), T.StructField("first2", T.TimestampNTZType()),
    T.StructField("last2", T.TimestampNTZType()), T.StructField("qualifying", T.BooleanType()),
])


def _merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return merge_activity(spark.read.schema(schema).parquet(path), "device_id", "chunk")


@dataclass(frozen=True)
class SessionTable:
    """Every device's sessions over all ingested events, stored as activity at ``path``."""

    path: str
    gap_seconds: float = DEFAULT_GAP_SECONDS

    def take(self, new_events: DataFrame, batch: int) -> None:
        """Store the activity of a batch's new events, in place of what an earlier attempt has stored."""
        write_run(activity(new_events, self.gap_seconds), self.path, "batch", batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current sessions: ``device_id``, ``session_start``, ``session_end`` and ``event_count``."""
        found = sessions_of(_merged(spark, self.path, ACTIVITY), self.gap_seconds)
        return found.selectExpr("device_id", "start AS session_start", "end AS session_end", "events AS event_count")


@dataclass(frozen=True)
class FunnelCohortTable:
    """Devices that completed a funnel in the window before ``as_of``: a table of devices, renewed after each batch.

    A session closes when its gap has passed, so batches more frequent than the gap renew the table in vain.
    """

    path: str
    step1: object
    step2: object
    as_of: object = None
    gap_seconds: float = DEFAULT_GAP_SECONDS
    limit_seconds: int | None = None
    condition: Condition | tuple | None = None
    qualifying: tuple[str, ...] = QUALIFYING_EVENTS

    def take(self, new_events: DataFrame, batch: int) -> None:
        """Store the step activity of a batch's new events, then the cohort of all activity so far."""
        events = funnel_events(new_events, self.as_of, self.condition)
        steps = step_activity(events, self.step1, self.step2, self.gap_seconds, self.qualifying)
        write_run(steps, f"{self.path}/activity", "batch", batch)
        chunks = _merged(new_events.sparkSession, f"{self.path}/activity", STEP_ACTIVITY)
        cohort = cohort_of(funnel_sessions(chunks, self.gap_seconds, self.limit_seconds))
        write_run(cohort, f"{self.path}/cohort", "batch", batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """The cohort as the latest batch has left it."""
        files = spark.read.schema("device_id long").parquet(f"{self.path}/cohort").inputFiles()
        latest = max(int(re.search(r"/batch=(\d+)/", f).group(1)) for f in files)
        return spark.read.schema("device_id long").parquet(f"{self.path}/cohort/batch={latest}")
