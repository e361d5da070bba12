"""Idempotent table writes.

Results are Parquet tables partitioned by the run's key (``as_of``, batch, day).  Loads replace the partitions that
their rows fall into.  Results of one run replace that run's whole folder, so a rerun also drops what it no longer
produces, even if it produces nothing.  Rows are gathered by partition before they are written, which keeps the number
of files small; large partitions are split over several tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` holds; keep all others."""
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_run(df: DataFrame, path: str, key: str, value, partition_by: Sequence[str] = ()) -> str:
    """Replace the partition ``key=value`` of ``path`` as a whole by ``df``; return its folder."""
    folder = f"{path}/{key}={value}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(folder)
    return folder


def write_for_as_of(df: DataFrame, path: str, as_of: dt.date, partition_by: Sequence[str] = ()) -> str:
    """Write a result for one ``as_of`` day, replacing any earlier copy of that day; return its folder."""
    return write_run(df, path, "as_of", as_of, partition_by)


def read_all_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The copies of all days, with their day in ``as_of``; no rows where no day has any."""
    whole = T.StructType([*schema.fields, T.StructField("as_of", T.DateType(), True)])
    return spark.read.schema(whole).parquet(path)


def publish_for_as_of(df: DataFrame, path: str, as_of: dt.date, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the ``as_of`` copy at ``path`` (replacing an earlier one) and return what was written."""
    folder = write_for_as_of(df, path, as_of, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
