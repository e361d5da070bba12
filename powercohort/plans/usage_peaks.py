"""Every device's cumulative usage and its peak, kept current as daily rows arrive.

The highest running total of a span of days follows from those of its parts: it is reached in the first part, or it is the
first part's total and the highest of the second.  So days that come in order are merged into the stored table without
reading any earlier day.  Daily totals are kept beside it by batch: devices whose old days are corrected, or whose batch
comes again, are summed up anew from these, which makes every batch safe to repeat.

``<path>/days/batch=...`` holds the totals, ``<path>/peaks/version=...`` the table after each batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from powercohort.operators.rollup import MEASURES
from powercohort.plans.output import write_run
from powercohort.session import materialize

KEYS = ("device_id", "platform_type", "platform")
_KEYS = [T.StructField("device_id", T.LongType()), T.StructField("platform_type", T.StringType()), T.StructField("platform", T.StringType())]
DAYS = T.StructType([*_KEYS, T.StructField("ds", T.DateType()), *[T.StructField(m, T.LongType()) for m in MEASURES]])
PEAKS = T.StructType([*_KEYS, *[T.StructField(f"{part}_{m}", T.LongType()) for m in MEASURES for part in ("total", "peak")]])


def _span(days: DataFrame) -> DataFrame:
    """Total and highest running total of every key and measure over all given days."""
    per_day = days.groupBy(*KEYS, "ds").agg(*[F.sum(m).alias(m) for m in MEASURES])  # several batches may add to a day
    so_far = Window.partitionBy(*KEYS).orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(*KEYS, *MEASURES, *[F.sum(m).over(so_far).alias(f"_{m}") for m in MEASURES])
    return running.groupBy(*KEYS).agg(*[
        c for m in MEASURES for c in (F.sum(m).alias(f"total_{m}"), F.max(f"_{m}").alias(f"peak_{m}"))
    ])


def _merged(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The spans of two tables, one after the other, as one span."""
    both = earlier.withColumn("_later", F.lit(False)).unionByName(later.withColumn("_later", F.lit(True)))
    merged = []
    for m in MEASURES:
        before = F.coalesce(F.sum(F.when(~F.col("_later"), F.col(f"total_{m}"))), F.lit(0))
        of = lambda later, m=m: F.max(F.when(F.col("_later") == later, F.col(f"peak_{m}")))
        merged += [F.sum(f"total_{m}").alias(f"total_{m}"), F.greatest(of(False), before + of(True)).alias(f"peak_{m}")]
    return both.groupBy(*KEYS).agg(*merged)


def _newest(table: DataFrame, column: str) -> int:
    """The highest number in the table's folder names, 0 without any: also of folders that hold no row."""
    return max((int(n) for f in table.inputFiles() for n in re.findall(rf"/{column}=(\d+)/", f)), default=0)


def merge_usage_batch(spark: SparkSession, batch: DataFrame, number: int, path: str) -> None:
    """Merge the daily rows of batch ``number`` into the table at ``path``; the same batch may come any number of times."""
    for table, schema, number_name in (("days", DAYS, "batch"), ("peaks", PEAKS, "version")):  # empty tables to start from
        whole = T.StructType([*schema.fields, T.StructField(number_name, T.LongType())])
        spark.createDataFrame([], whole).write.mode("ignore").partitionBy(number_name).parquet(f"{path}/{table}")
    known = spark.read.schema(DAYS).parquet(f"{path}/days")
    again = any(f"/batch={number}/" in f for f in known.inputFiles())
    latest_day = known.agg(F.max("ds")).first()[0]
    totals = batch.where("device_id IS NOT NULL AND ds IS NOT NULL").groupBy(*KEYS, "ds").agg(*[F.sum(m).alias(m) for m in MEASURES])
    folder = write_run(totals, f"{path}/days", "batch", number)
    new = spark.read.schema(DAYS).parquet(folder)

    late = F.lit(True) if again else F.lit(False) if latest_day is None else F.col("ds") <= F.lit(latest_day)
    anew = materialize(new.where(late).select("device_id").distinct())
    version = _newest(spark.read.schema(PEAKS).parquet(f"{path}/peaks"), "version")
    current = read_peaks(spark, path)
    kept = current.join(anew, "device_id", "left_anti")
    peaks = _merged(kept, _span(new.join(anew, "device_id", "left_anti")))
    if not anew.isEmpty():
        days = spark.read.schema(DAYS).parquet(f"{path}/days")
        peaks = peaks.unionByName(_span(days.join(anew, "device_id", "left_semi")))
    write_run(peaks, f"{path}/peaks", "version", version + 1)


def read_peaks(spark: SparkSession, path: str) -> DataFrame:
    """The latest table, with a total and a peak column for each measure."""
    versions = spark.read.schema(PEAKS).parquet(f"{path}/peaks")
    version = _newest(versions, "version")
    return spark.read.schema(PEAKS).parquet(f"{path}/peaks/version={version}") if version else versions


def usage_peaks(spark: SparkSession, path: str) -> DataFrame:
    """One row per device, platform and measure: ``total`` and ``peak``."""
    each = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"total_{m}").alias("total"), F.col(f"peak_{m}").alias("peak")) for m in MEASURES
    ])
    return read_peaks(spark, path).select(*KEYS, F.inline(each))
