"""The analysis window and its exposure split.

All bounds are computed once on the driver from an explicit ``as_of`` day and
enter plans as literals, so Catalyst folds them and the Parquet reader can prune
row groups on the bare time column.

* ``W`` - the Monday on or before ``as_of`` (start of the current week);
* window ``[W - 28 days, W)`` - the four complete weeks before it;
* ``E = W - 14 days`` - a pretend exposure day splitting the window into a
  pre-period (covariate) and an outcome period (result).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 4, 3)


def as_date(value: dt.date | dt.datetime | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall clock, no zone), comparable with NTZ columns."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


@dataclass(frozen=True)
class Period:
    """Window bounds for one ``as_of`` day."""

    as_of: dt.date
    weeks: int = 4
    outcome_weeks: int = 2

    @classmethod
    def of(cls, as_of=None, weeks: int = 4, outcome_weeks: int = 2) -> "Period":
        """The period of a day; a period given in place of a day is returned as it is."""
        if isinstance(as_of, cls):
            return as_of
        return cls(as_date(as_of), weeks, outcome_weeks)

    @property
    def week_start(self) -> dt.date:
        """W: the Monday on or before as_of."""
        return self.as_of - dt.timedelta(days=self.as_of.weekday())

    @property
    def start(self) -> dt.date:
        return self.week_start - dt.timedelta(weeks=self.weeks)

    @property
    def end(self) -> dt.date:
        return self.week_start

    @property
    def exposure(self) -> dt.date:
        """E: first day of the outcome period."""
        return self.week_start - dt.timedelta(weeks=self.outcome_weeks)

    def day_filter(self, col: str = "ds") -> Column:
        """``start <= col < end`` on a DATE column."""
        c = F.col(col)
        return (c >= F.lit(self.start)) & (c < F.lit(self.end))

    def time_filter(self, col: str) -> Column:
        """``start <= col < end`` on a TIMESTAMP_NTZ column (midnight bounds)."""
        c = F.col(col)
        return (c >= ntz(self.start)) & (c < ntz(self.end))


def trailing_weeks(col: str, as_of=None, weeks: int = 4, timestamp: bool = False) -> Column:
    """Predicate keeping the last ``weeks`` complete weeks before ``as_of``."""
    p = Period.of(as_of, weeks)
    return p.time_filter(col) if timestamp else p.day_filter(col)
