"""Continuous, exactly-once ingestion of client event files.

Files are read incrementally as a file stream.  Rows missing ``event_id``,
``device_id`` or ``ts`` go to a quarantine table; the others are de-duplicated
on ``event_id`` and appended to a table partitioned by load ``date``.

* Exactly once: each micro-batch writes partitions of its own (load date and batch number), so a batch that is
  repeated after a stop replaces what it wrote before.
* No event is lost, however late: redelivered copies are identical and share their load ``date``, so a batch is compared
  with the stored events of its own load dates only, and no state is kept between batches.
* Tables that follow the stream, such as sessions, take each batch's new events under the same batch number, so they
  need no checkpoint of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from powercohort.plans.output import write_partitions, write_run
from powercohort.sources.tables import APP_EVENTS

REQUIRED = ("event_id", "device_id", "ts")
TABLE = StructType([*APP_EVENTS.fields, StructField("batch", LongType())])


@dataclass(frozen=True)
class IngestPaths:
    """Where the event stream lands: table, quarantine and the checkpoint folder."""

    source: str
    table: str
    quarantine: str
    checkpoint: str


class Follower(Protocol):
    """A table that is kept current by the stream."""

    def take(self, new_events: DataFrame, batch: int) -> None:
        """Take in a batch's new events, replacing what an earlier attempt at the same batch has left."""


def _valid() -> F.Column:
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return ok


def event_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of event files (Parquet) with the declared event schema."""
    reader = spark.readStream.schema(APP_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def ingest_batch(events: DataFrame, batch: int, paths: IngestPaths, followers: Sequence[Follower] = ()) -> None:
    """Append the batch's new events to the table, and its incomplete rows to the quarantine; then tell the followers."""
    spark = events.sparkSession
    # An empty table from the start: a first batch may hold nothing but incomplete rows.
    spark.createDataFrame([], TABLE).write.mode("ignore").partitionBy("date", "batch").parquet(paths.table)
    stored = spark.read.schema(TABLE).parquet(paths.table)
    events = events.persist()
    try:
        good = events.where(_valid()).dropDuplicates(["event_id"])
        days = [r["date"] for r in good.select("date").distinct().collect()]  # a short list: the calendar bounds it
        write_run(events.where(~_valid()), paths.quarantine, "batch", batch)
        known = stored.where((F.col("date").isin([d for d in days if d]) | F.col("date").isNull()) & (F.col("batch") != batch))
        new = good.join(known.select("event_id"), "event_id", "left_anti").withColumn("batch", F.lit(batch).cast("long"))
        if days:
            write_partitions(new, paths.table, ["date", "batch"])
    finally:
        events.unpersist()
    for follower in followers:
        new = spark.read.schema(TABLE).parquet(paths.table).where(F.col("batch") == batch).select(*APP_EVENTS.names)
        follower.take(new, batch)


def start_ingest(spark: SparkSession, paths: IngestPaths, available_now: bool = True,
                 max_files_per_trigger: int | None = None, processing_time: str = "1 minute",
                 followers: Sequence[Follower] = ()) -> StreamingQuery:
    """Start ingesting; with ``available_now`` the query stops when caught up."""
    writer = event_file_stream(spark, paths.source, max_files_per_trigger).writeStream.foreachBatch(
        lambda events, batch: ingest_batch(events, batch, paths, followers)
    ).option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def ingest_available(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None,
                     followers: Sequence[Follower] = ()) -> None:
    """Process every file that has arrived so far, then stop (resumable from the checkpoint)."""
    start_ingest(spark, paths, True, max_files_per_trigger, followers=followers).awaitTermination()


def read_events_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested events, in source column order."""
    return spark.read.schema(TABLE).parquet(table).select(*APP_EVENTS.names)
