"""Device samples of the event log and the funnel report computed on them.

Funnel cohorts on a huge event log can run on a whole-device sample: the
sample keeps every event of the chosen devices, so sessions and funnels are
exact for them, and the report scales only the device counts back up by the
inverse rate, which the sample records next to its data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powercohort.operators.sampling import DEFAULT_RATE, sample_devices
from powercohort.plans.reports import FunnelSpec, cohort_for, sample_size_report
from powercohort.sources.tables import APP_EVENTS


def write_event_sample(events: DataFrame, path: str, rate: float = DEFAULT_RATE, seed: int = 42) -> None:
    """Replace the stored sample (``<path>/data``) and its rate and seed (``<path>/meta``)."""
    sample = sample_devices(events, rate, seed)
    sample.write.mode("overwrite").parquet(f"{path}/data")
    spark = events.sparkSession
    meta = spark.range(1).select(F.lit(float(rate)).alias("rate"), F.lit(int(seed)).alias("seed"))
    meta.write.mode("overwrite").parquet(f"{path}/meta")


def read_event_sample(spark: SparkSession, path: str) -> tuple[DataFrame, float]:
    """The sampled events (source column order) and the sample rate."""
    rate = spark.read.schema("rate double, seed int").parquet(f"{path}/meta").first()["rate"]
    return spark.read.schema(APP_EVENTS).parquet(f"{path}/data"), rate


def sampled_funnel_report(spark: SparkSession, sample_path: str, daily: DataFrame, step1, step2, as_of=None,
                          metrics=("tvt",), revenue: DataFrame | None = None, gap_seconds: float = 1800,
                          limit_seconds=None) -> DataFrame:
    """Funnel sample-size report on a device sample, device counts scaled by 1 / rate."""
    events, rate = read_event_sample(spark, sample_path)
    cohort = cohort_for(events=events, as_of=as_of,
                        funnel=FunnelSpec(step2, step1, gap_seconds, limit_seconds))
    return sample_size_report(daily, metrics, as_of, cohort=cohort, revenue=revenue, multiplier=1.0 / rate)
