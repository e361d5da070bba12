"""Small tables built in tests, with the declared schemas and NULL for unspecified columns."""

from __future__ import annotations

import datetime as dt

from powercohort.sources.tables import SCHEMAS

D = dt.date
T = dt.datetime


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def daily(spark, rows):
    return table(spark, "device_daily", rows)


def hourly(spark, rows):
    return table(spark, "device_hourly", rows)


def events(spark, rows):
    return table(spark, "app_events", rows)


def revenue(spark, rows):
    return table(spark, "ad_revenue_daily", rows)
