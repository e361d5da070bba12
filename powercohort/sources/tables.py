"""Declared schemas of the behavioural tables and a reader bundle.

Every operator takes DataFrames, so any Spark source works.  ``Tables`` binds the
five tables of one folder of Parquet files (``<root>/<name>.parquet``) and reads
them lazily; scans only materialise the columns and row ranges that a plan
needs, because projection and time filters are pushed into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS, _F = T.LongType(), T.StringType(), T.DateType(), T.TimestampNTZType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEVICE_DAILY = _schema(
    ("device_id", _L), ("ds", _D), ("device_first_seen_ts", _TS), ("device_first_view_ts", _TS),
    ("platform", _S), ("platform_type", _S),
    ("tvt_sec", _L), ("linear_tvt_sec", _L), ("series_tvt_sec", _L), ("movie_tvt_sec", _L),
    ("user_signup_count", _L), ("device_registration_count", _L),
    ("signup_or_registration_activity_count", _L), ("visit_total_count", _L),
)

DEVICE_HOURLY = _schema(
    ("device_id", _L), ("hs", _TS), ("device_first_seen_ts", _TS), ("device_first_view_ts", _TS),
    ("user_id", _L), ("platform", _S), ("platform_type", _S),
    ("country", _S), ("region", _S), ("city", _S), ("dma", _S), ("os", _S), ("os_version", _S),
    ("manufacturer", _S), ("app_mode", _S), ("app_version", _S), ("device_language", _S),
    ("content_id", _L), ("program_id", _L), ("content_type", _S),
    ("tvt_sec", _L), ("play_count", _L), ("ad_impression_count", _L), ("search_count", _L),
)

APP_EVENTS = _schema(
    ("event_id", _L), ("device_id", _L), ("user_id", _L), ("ts", _TS), ("date", _D),
    ("event_name", _S), ("platform", _S), ("device_first_seen_ts", _TS),
    ("content_id", _L), ("content_series_id", _L), ("content_type", _S), ("position", _L), ("duration", _L),
    ("page_type", _S), ("dest_page_type", _S), ("container_id", _S), ("container_slug", _S),
    ("component__left_nav_section", _S), ("component__utility_tile__id", _S), ("dest_page__category_slug", _S),
    ("query", _S), ("manip", _S), ("auth_type", _S), ("current_auth_type", _S), ("status", _S), ("dialog_type", _S),
)

AD_REVENUE_DAILY = _schema(
    ("device_id", _L), ("ds", _D), ("device_first_seen_ts", _TS), ("platform", _S),
    ("ad_impression_total_count", _L), ("gross_revenue", _F),
)

DESIGN_SCENARIOS = _schema(
    ("scenario_id", _L), ("effect_relative", _F), ("treatments", _L), ("allocation", _F),
    ("power", _F), ("alpha", _F), ("ratio", _F), ("label", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "device_daily": DEVICE_DAILY,
    "device_hourly": DEVICE_HOURLY,
    "app_events": APP_EVENTS,
    "ad_revenue_daily": AD_REVENUE_DAILY,
    "design_scenarios": DESIGN_SCENARIOS,
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Fail on missing or mistyped columns; return the declared columns in declared order.

    Extra source columns are dropped here; operators that need them read the
    table directly.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    mistyped = [
        f"{f.name}: {actual[f.name].simpleString()} (declared {f.dataType.simpleString()})"
        for f in declared.fields
        if f.name in actual and actual[f.name] != f.dataType
    ]
    if missing or mistyped:
        raise SchemaMismatch(f"{name}: missing {missing}; mistyped {mistyped}")
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    With ``strict`` the declared schema is enforced (see :func:`check_schema`);
    otherwise all source columns pass through, so attribute filters can name any
    column the source carries.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if strict and name in SCHEMAS:
        return check_schema(df, SCHEMAS[name], name)
    return df


@dataclass
class Tables:
    """The tables of one data folder, read lazily."""

    spark: SparkSession
    root: str

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def daily(self) -> DataFrame:
        return self.get("device_daily")

    @property
    def hourly(self) -> DataFrame:
        return self.get("device_hourly")

    @property
    def events(self) -> DataFrame:
        return self.get("app_events")

    @property
    def revenue(self) -> DataFrame:
        return self.get("ad_revenue_daily")

    @property
    def scenarios(self) -> DataFrame:
        return self.get("design_scenarios")
