"""Approximate segment statistics for very large unit tables.

Both are mergeable sketches evaluated as ordinary aggregates (partial
aggregation on the map side, one small row per segment and task shuffled), so
their cost is one pass and their memory per segment is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.operators.cuped import SEGMENT_KEYS, segment_units

# HyperLogLog++ relative standard deviation: 1% keeps every segment well within 5%,
# and its sparse mode counts small segments exactly or nearly so.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def segment_device_count_approx(units: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct devices per (metric, level, segment)."""
    return segment_units(units).groupBy(*SEGMENT_KEYS).agg(
        F.approx_count_distinct("device_id", rsd).alias("approx_devices")
    )


def unit_result_quantiles_approx(units: DataFrame, probabilities=(0.5, 0.9, 0.99),
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the non-NULL unit results per segment (p50, p90, p99)."""
    q = F.percentile_approx("metric_result", list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return (
        segment_units(units)
        .where(F.col("metric_result").isNotNull())
        .groupBy(*SEGMENT_KEYS)
        .agg(q.alias("_q"))
        .select(*SEGMENT_KEYS, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
