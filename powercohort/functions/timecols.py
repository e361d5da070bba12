"""Zone-free arithmetic on TIMESTAMP_NTZ columns.

Spark's ``unix_micros`` and ``timestampdiff`` route wall-clock timestamps through
the session time zone, which shifts differences across daylight-saving changes.
These helpers read the calendar fields instead, so results never depend on the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(col) -> Column:
    """Microseconds from 1970-01-01 00:00 (wall clock) to ``col``."""
    c = _c(col)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("long") * F.lit(3_600 * MICROS_PER_SECOND)
        + F.minute(c).cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + (F.extract(F.lit("SECOND"), c) * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def epoch_seconds(col) -> Column:
    """Whole seconds from the epoch: the stamp truncated to its second."""
    c = _c(col)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400)
        + F.hour(c).cast("long") * F.lit(3_600)
        + F.minute(c).cast("long") * F.lit(60)
        + F.floor(F.extract(F.lit("SECOND"), c)).cast("long")
    )


def day_start(col) -> Column:
    """The midnight of a DATE (or of the day of a timestamp) as TIMESTAMP_NTZ."""
    return F.to_date(_c(col)).cast("timestamp_ntz")
