"""How fast a test would fill: devices entering each segment day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powercohort.functions.periods import Period
from powercohort.functions.platforms import REPORTED_PLATFORMS
from powercohort.operators.windows import daily_window


def enrollment_curve(daily: DataFrame, as_of=None, reported=REPORTED_PLATFORMS) -> DataFrame:
    """Per segment and day of the window: ``new_devices`` that enter then, and ``enrolled_devices`` so far.

    Segments follow the values of each row: everything, each platform type, and each reported platform.  A device enters a
    segment on its first day there.  Days on which nobody enters have a row, too.
    """
    period = Period.of(as_of)
    first = daily_window(daily, as_of).groupBy("device_id", "platform_type", "platform").agg(F.min("ds").alias("ds"))
    segment = lambda level, label: F.struct(F.lit(level).alias("level"), label.alias("platform"))
    listed = F.when(F.col("platform").isin(*reported), F.col("platform"))
    segments = F.array(segment("ALL", F.lit("ALL")), segment("TYPE", F.col("platform_type")), segment("PLATFORM", listed))
    entries = first.select("device_id", "ds", F.inline(F.filter(segments, lambda s: s.platform.isNotNull())))
    per_day = entries.groupBy("level", "platform", "device_id").agg(F.min("ds").alias("ds")).groupBy("level", "platform", "ds").agg(
        F.count("*").alias("new_devices")
    )
    # One small map per segment spreads its days over the calendar without reading them again.
    days = per_day.groupBy("level", "platform").agg(F.map_from_entries(F.collect_list(F.struct("ds", "new_devices"))).alias("new"))
    calendar = F.explode(F.sequence(F.lit(period.start), F.date_sub(F.lit(period.end), 1))).alias("ds")
    filled = days.select("level", "platform", "new", calendar).select(
        "level", "platform", "ds", F.coalesce(F.col("new")[F.col("ds")], F.lit(0)).alias("new_devices")
    )
    so_far = Window.partitionBy("level", "platform").orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("enrolled_devices", F.sum("new_devices").over(so_far))
