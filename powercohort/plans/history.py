"""Persistent outputs kept across runs: the unit table and the report history.

Both are partitioned by ``as_of`` (and metric).  A run replaces exactly its own
day as a whole, so rerunning a day, or resuming a list of days after a stop, never
duplicates rows, never touches other days, and leaves no row that it didn't produce.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from powercohort.functions.periods import Period
from powercohort.operators.metrics import REPORT_METRICS
from powercohort.operators.power import Design
from powercohort.operators.units import units as build_units
from powercohort.plans.output import publish_for_as_of, read_all_days, write_for_as_of
from powercohort.plans.reports import REPORT_COLUMNS, report_from_units

UNIT_TABLE_COLUMNS = ("metric_name", "device_id", "platform_type", "platform", "metric_result", "metric_covariate")
DEFAULT_HISTORY_DAYS = (dt.date(2024, 3, 13), dt.date(2024, 3, 20), dt.date(2024, 3, 27), dt.date(2024, 4, 3))


def build_unit_table(spark: SparkSession, daily: DataFrame, revenue: DataFrame, path: str, as_of=None,
                     metrics=REPORT_METRICS) -> DataFrame:
    """Write all metrics' units for ``as_of`` partitioned by metric; return that day's table."""
    day = Period.of(as_of).as_of
    units = build_units(daily, metrics, day, revenue=revenue).select(*UNIT_TABLE_COLUMNS)
    return publish_for_as_of(units, path, day, ["metric_name"])


def upsert_report(spark: SparkSession, daily: DataFrame, revenue: DataFrame, path: str, as_of,
                  design: Design = Design(), metrics=REPORT_METRICS) -> T.StructType:
    """Compute the all-metrics report for one day and replace that day's rows in the history; return their schema."""
    day = Period.of(as_of).as_of
    units = build_units(daily, metrics, day, revenue=revenue).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = report_from_units(units, design)
        write_for_as_of(report, path, day)
        return report.schema
    finally:
        units.unpersist()


def report_history(spark: SparkSession, daily: DataFrame, revenue: DataFrame, path: str,
                   days: Sequence = DEFAULT_HISTORY_DAYS, design: Design = Design()) -> DataFrame:
    """Upsert the report of each day in order (repeats allowed); return the whole history."""
    if not days:
        raise ValueError("a history needs at least one day")
    for day in days:
        schema = upsert_report(spark, daily, revenue, path, day, design)
    return read_all_days(spark, path, schema).select("as_of", *REPORT_COLUMNS)
