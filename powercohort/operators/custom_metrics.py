"""Primary metrics that users define themselves, from a daily measure, ad revenue or an event.

A definition names its source and how a unit's days are collected; everything after that is shared with the built-in
metrics.  All definitions of a request are computed in one pass over each table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.functions.periods import Period
from powercohort.functions.predicates import EventSpec
from powercohort.operators.funnels import funnel_events
from powercohort.operators.metrics import Metric
from powercohort.operators.rollup import MEASURES, device_days, revenue_by_device_day
from powercohort.operators.units import unit_values

REVENUE = "gross_revenue"
COLLECTED = ("SUM", "MAX", "AVG")


@dataclass(frozen=True)
class Definition:
    """A metric's name, its source, and how days are collected: ``SUM``, ``MAX`` or ``AVG``.

    The source is a daily measure, ``gross_revenue``, or an :class:`EventSpec`: a day with such an event counts 1, any other 0.
    """

    name: str
    source: str | EventSpec
    method: str = "SUM"

    def __post_init__(self) -> None:
        if not isinstance(self.source, EventSpec) and self.source not in (*MEASURES, REVENUE):
            raise ValueError(f"unknown source {self.source!r}; expected an event, {REVENUE} or one of {MEASURES}")
        if self.method not in COLLECTED:
            raise ValueError(f"unknown collection method {self.method!r}; expected one of {COLLECTED}")


def source_days(daily: DataFrame, revenue: DataFrame | None, events: DataFrame | None, sources: Sequence, as_of=None) -> DataFrame:
    """Device-day rows with the value of each source in ``v0``, ``v1``, ...

    One row per device, day, platform, platform type and first-seen stamp.  Revenue and events belong to the device and day,
    on any platform.  Repeated events change nothing, and events on days without a row don't count.
    """
    measures = sorted({s for s in sources if isinstance(s, str) and s != REVENUE})
    keys = ["device_id", "ds", "platform", "platform_type", "device_first_seen_ts"]
    rows = device_days(daily, as_of).groupBy(*keys).agg(F.count("*").alias("_k"), *[F.sum(m).alias(m) for m in measures])
    if REVENUE in sources:
        rows = rows.join(revenue_by_device_day(revenue, as_of).select("device_id", "ds", "day_revenue"), ["device_id", "ds"], "left")
    specs = {i: s for i, s in enumerate(sources) if isinstance(s, EventSpec)}
    if specs:
        window = funnel_events(events, as_of)
        seen = {i: F.coalesce(s.column(window.columns), F.lit(False)) for i, s in specs.items()}
        anything = F.greatest(*seen.values(), F.lit(False))
        flags = window.where(anything).groupBy("device_id", F.to_date("ts").alias("ds")).agg(
            *[F.bool_or(c).alias(f"_e{i}") for i, c in seen.items()]
        )
        rows = rows.join(flags, ["device_id", "ds"], "left")

    def value(i, source):
        if i in specs:
            return F.coalesce(F.col(f"_e{i}"), F.lit(False)).cast("double")
        if source == REVENUE:
            return F.coalesce(F.col("_k") * F.col("day_revenue"), F.lit(0.0))
        return F.col(source).cast("double")

    exposure = F.lit(Period.of(as_of).exposure).alias("first_exposure_ds")
    return rows.select(*keys, exposure, *[value(i, s).alias(f"v{i}") for i, s in enumerate(sources)])


def custom_units(daily: DataFrame, definitions: Sequence[Definition], as_of=None, revenue: DataFrame | None = None,
                 events: DataFrame | None = None) -> DataFrame:
    """Units of self-defined metrics, in the form of the built-in ones."""
    if len({d.name for d in definitions}) < len(definitions):
        raise ValueError("two metrics have the same name")
    rows = source_days(daily, revenue, events, [d.source for d in definitions], as_of)
    metrics = [Metric(d.name, d.method, lambda i=i: F.col(f"v{i}")) for i, d in enumerate(definitions)]
    return unit_values(rows, metrics, as_of)
