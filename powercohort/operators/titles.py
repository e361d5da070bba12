"""The audience of every title, as a segment that an experiment could be run on.

A device belongs to all titles that it watched far enough, so titles share units.  Pairs of title and device are made
distinct before they meet the units, and a title's units are aggregated where they are joined: no task holds all units
of a popular title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powercohort.functions.content import content_completion
from powercohort.operators.cuped import adjusted_statistics
from powercohort.operators.windows import events_window

WATCHED_SHARE = 0.5


def title_audience(events: DataFrame, as_of=None, share: float = WATCHED_SHARE) -> DataFrame:
    """Distinct pairs of ``content_id`` and ``device_id`` with an event at ``share`` of the title's length or later."""
    far = F.col("content_id").isNotNull() & (content_completion() >= share)
    return events_window(events, as_of).where(far).select("content_id", "device_id").distinct()


def title_segments(units: DataFrame, audience: DataFrame) -> DataFrame:
    """Devices, and raw and CUPED-adjusted mean and deviation, over all units of each title's audience.

    ``units`` are those of one metric.  Each title fits its own coefficient.
    """
    of_device = Window.partitionBy("device_id").orderBy("platform_type", "platform")
    marked = units.withColumn("_new_device", F.row_number().over(of_device) == 1)
    return adjusted_statistics(audience.join(marked, "device_id"), ["content_id"], F.col("_new_device"))
