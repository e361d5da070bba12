"""Units of devices that each enter a test on their own day, instead of one pretend day for all.

A device's outcome period starts with its first exposure event and its covariate comes from the two weeks before that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.functions.periods import Period
from powercohort.operators.metrics import prepare, resolve
from powercohort.operators.rollup import device_days
from powercohort.operators.units import unit_values
from powercohort.operators.windows import events_window

EXPOSURE_EVENT = "ExposureEvent"


def first_exposures(events: DataFrame, event: str = EXPOSURE_EVENT, as_of=None) -> DataFrame:
    """``device_id`` and ``first_exposure_ds``, the day of the device's first such event in the window.

    Only devices whose outcome period is complete by the end of the window are returned.
    """
    seen = events_window(events, as_of).where((F.col("event_name") == event) & F.col("device_id").isNotNull())
    first = seen.groupBy("device_id").agg(F.to_date(F.min("ts")).alias("first_exposure_ds"))
    return first.where(F.col("first_exposure_ds") < F.lit(Period.of(as_of).exposure))


def exposed_units(daily: DataFrame, exposures: DataFrame, metrics, as_of=None, revenue: DataFrame | None = None) -> DataFrame:
    """Units of the exposed devices over the two weeks before and after each one's ``first_exposure_ds``.

    ``exposures`` is read twice: rows of other devices are left out before the daily facts are shuffled, and each device's
    day is attached afterwards.
    """
    usual = Period.of(as_of)
    period = Period.of(usual.as_of, usual.weeks + usual.outcome_weeks)  # reaches back before the earliest exposure
    near = 7 * period.outcome_weeks
    day, exposure = F.col("ds"), F.col("first_exposure_ds")
    rolled = device_days(daily, period, exposures).drop("first_exposure_ds").join(exposures, "device_id")
    days = rolled.where((day >= F.date_sub(exposure, near)) & (day < F.date_add(exposure, near)))
    ms = resolve(metrics)
    return unit_values(prepare(days, ms, revenue, period), ms, period)
