"""Devices that share an account, as one group that a test assigns together.

Groups follow chains: if devices A and B share one account, and B and C another, all three belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.operators.components import connected_components
from powercohort.operators.metrics import resolve
from powercohort.session import materialize


def account_groups(hourly: DataFrame) -> DataFrame:
    """``device_id`` and ``group_id`` (the group's smallest device) of every device that shares an account.

    All devices of an account are linked to its smallest one, so an account with many devices adds no pairs.
    """
    known = F.col("device_id").isNotNull() & F.col("user_id").isNotNull()
    uses = materialize(hourly.where(known).select("device_id", "user_id").distinct())
    smallest = uses.groupBy("user_id").agg(F.min("device_id").alias("smallest"))
    links = uses.join(smallest, "user_id").select("device_id", "smallest")
    return connected_components(links).select(F.col("node").alias("device_id"), F.col("root").alias("group_id"))


def grouped_units(units: DataFrame, groups: DataFrame, metrics) -> DataFrame:
    """Merge the units of each group on the same platform; ``device_id`` becomes the group's smallest device.

    Yes/no metrics take the largest value, others the sum, of values that aren't NULL.  If types differ, the last in
    character order is kept.  Devices without a group keep their units.
    """
    yes_no = [m.name for m in resolve(metrics) if m.method in ("MAX", "SUMGREATERTHAN")]
    largest = F.col("metric_name").isin(yes_no)
    merged = lambda value: F.when(largest, F.max(value)).otherwise(F.sum(value)).alias(value)
    owner = F.coalesce("group_id", "device_id").alias("device_id")
    return (
        units.join(groups, "device_id", "left")
        .select("metric_name", owner, "platform", "platform_type", "metric_result", "metric_covariate")
        .groupBy("metric_name", "device_id", "platform")
        .agg(F.max("platform_type").alias("platform_type"), merged("metric_result"), merged("metric_covariate"))
    )
