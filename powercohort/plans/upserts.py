"""Merging late-arriving daily rows into a persistent device-day roll-up.

Daily facts arrive in batches, and corrections for old days arrive in later
batches.  Each batch is first written to a staging table partitioned by
(``ds``, ``batch_id``), replacing that batch's earlier copy, so a batch can be
reprocessed any number of times.  The roll-up partitions of the days the batch
touches are then recomputed from every staged row of those days and replaced;
other days are untouched.  The result is a merge by key (sums of every row of
a key, corrections included) that is idempotent per batch and safe to rerun
after a stop at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from powercohort.operators.rollup import DEVICE_DAY_KEYS, MEASURES
from powercohort.plans.output import write_partitions, write_run
from powercohort.sources.loads import split_quarantine, typed
from powercohort.sources.tables import DEVICE_DAILY


def merge_daily_batch(spark: SparkSession, batch: DataFrame, batch_id: str, staging: str, table: str,
                      quarantine: str) -> None:
    """Stage one batch of daily rows and refresh the roll-up for the days it touches.

    Rows without a device or day belong to no key; they are kept at ``quarantine``, by batch.
    """
    rows, keyless = split_quarantine(typed(batch, "device_daily"), ("device_id", "ds"))
    write_run(keyless, quarantine, "batch_id", batch_id)
    staged = rows.select(*DEVICE_DAY_KEYS, *MEASURES).withColumn("batch_id", F.lit(str(batch_id)))
    write_partitions(staged, staging, ["ds", "batch_id"])
    # The touched days are a short list of dates (bounded by the calendar), used as a
    # partition filter so only those days' staged files are read.
    days = [r["ds"] for r in rows.select("ds").distinct().collect()]
    if not days:
        return
    fresh = (
        spark.read.schema(staged.schema).parquet(staging)
        .where(F.col("ds").isin(days))
        .groupBy(*DEVICE_DAY_KEYS)
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )
    write_partitions(fresh, table, ["ds"])


def read_device_days(spark: SparkSession, table: str) -> DataFrame:
    columns = [*DEVICE_DAY_KEYS, *MEASURES]
    return spark.read.schema(StructType([DEVICE_DAILY[c] for c in columns])).parquet(table).select(
        "device_id", "device_first_seen_ts", "device_first_view_ts", "ds", "platform_type", "platform", *MEASURES
    )
