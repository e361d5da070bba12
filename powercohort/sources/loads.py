"""Typed, idempotent loads of the raw tables into partitioned Parquet tables.

Each load

1. enforces the declared schema (fails on a missing or mistyped column);
2. quarantines rows whose key columns are NULL into a separate table;
3. optionally removes redelivered copies (events: one row per ``event_id``);
4. writes the rest partitioned by day with dynamic partition overwrite, so a
   rerun replaces exactly the days it loads and keeps every other day.

Values are never trimmed, recased or filled: later jobs match raw values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from powercohort.plans.output import write_partitions, write_run
from powercohort.sources.tables import SCHEMAS, SchemaMismatch


@dataclass(frozen=True)
class LoadSpec:
    """How one raw table is landed."""

    name: str
    required: tuple[str, ...]
    partition_expr: str
    partition_col: str
    dedupe_key: tuple[str, ...] = ()


LOADS = {
    "device_daily": LoadSpec("device_daily", ("device_id", "ds"), "ds", "ds"),
    "device_hourly": LoadSpec("device_hourly", ("device_id", "hs"), "to_date(hs)", "hs_day"),
    "app_events": LoadSpec("app_events", ("event_id", "device_id", "ts"), "date", "date", ("event_id",)),
    "ad_revenue_daily": LoadSpec("ad_revenue_daily", ("device_id", "ds"), "ds", "ds"),
}


def typed(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name``; keep every source column."""
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    mistyped = [f.name for f in declared.fields if f.name in actual and actual[f.name] != f.dataType]
    if missing or mistyped:
        raise SchemaMismatch(f"{name}: missing {missing}; mistyped {mistyped}")
    extra = [c for c in df.columns if c not in {f.name for f in declared.fields}]
    return df.select(*[f.name for f in declared.fields], *extra)


def split_quarantine(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with all required columns set, rows missing one of them)."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def load_frame(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Typed, de-duplicated rows to land and the quarantined rows, without writing."""
    spec = LOADS[name]
    good, bad = split_quarantine(typed(raw, name), spec.required)
    if spec.dedupe_key:
        # Copies of an event are identical and share their load day, so the
        # de-duplication is exact within each day's partition of the output.
        good = good.dropDuplicates(list(spec.dedupe_key))
    return good, bad


def load_table(spark: SparkSession, raw: DataFrame, name: str, table_path: str, quarantine_path: str,
               batch: str = "full") -> DataFrame:
    """Land ``raw`` as table ``name`` at ``table_path``; return the landed table.

    ``batch`` labels the quarantine partition of this load, so rerunning the
    same batch replaces its quarantined rows instead of adding copies.
    """
    spec = LOADS[name]
    good, bad = load_frame(raw, name)
    part = F.expr(spec.partition_expr)
    if spec.partition_col in good.columns:
        out = good
    else:
        out = good.withColumn(spec.partition_col, part)
    write_partitions(out, table_path, [spec.partition_col])
    write_run(bad, quarantine_path, "load_batch", batch)
    return read_loaded(spark, table_path, name, out.schema)


def read_loaded(spark: SparkSession, table_path: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a landed table back with its declared column order and types; ``schema`` may name further columns."""
    spec = LOADS[name]
    declared = SCHEMAS[name]
    df = spark.read.schema(schema or declared).parquet(table_path)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    extra = [c for c in df.columns if c not in {f.name for f in declared.fields} and c != spec.partition_col]
    return df.select(*cols, *extra)
