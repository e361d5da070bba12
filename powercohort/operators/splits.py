"""Tests without any change on past data: how often would they report a difference?

Devices are split in two 128 times, by the bits of one digest of their id.  A split's moments add up from those of the
devices that share a digest byte, so every unit is counted 16 times instead of 128, and only a small table per segment
is left before the bits are looked at.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powercohort.functions import power_math
from powercohort.functions.power_math import p_value
from powercohort.operators.cuped import SEGMENT_KEYS

cloudpickle.register_pickle_by_value(power_math)

DIGEST_BYTES = 16


def split_moments(adjusted: DataFrame) -> DataFrame:
    """Per segment, split and arm: number ``n``, ``mean`` and sum of squared deviations ``m2`` of the adjusted results.

    In split ``r`` a device is in arm 1 if the ``r``-th bit from the left of the MD5 digest of its id, as decimal text, is set.
    NULL results are left out.
    """
    digest = F.md5(F.col("device_id").cast("string").cast("binary"))
    values = F.transform(F.sequence(F.lit(0), F.lit(DIGEST_BYTES - 1)), lambda i: F.conv(F.substring(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int"))
    y = F.col("cuped_result")
    per_byte = adjusted.where(y.isNotNull()).select(*SEGMENT_KEYS, y, F.posexplode(values).alias("byte", "value")).groupBy(
        *SEGMENT_KEYS, "byte", "value"
    ).agg(F.count("*").alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("var"))
    # Means are taken from the segment's own mean, so that squares of large numbers don't cancel.
    everyone = Window.partitionBy(*SEGMENT_KEYS, "byte")
    centre = F.sum(F.col("n") * F.col("mean")).over(everyone) / F.sum("n").over(everyone)
    bit = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bit")
    bits = per_byte.withColumn("centre", centre).withColumn("off", F.col("mean") - F.col("centre")).select("*", bit)
    arm = F.expr("shiftright(value, 7 - bit) & 1")
    sums = bits.groupBy(*SEGMENT_KEYS, (F.col("byte") * 8 + F.col("bit")).alias("split"), arm.alias("arm")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("off")).alias("s"), F.first("centre").alias("centre"),
        F.sum(F.col("n") * (F.col("var") + F.col("off") * F.col("off"))).alias("q"),
    )
    return sums.select(
        *SEGMENT_KEYS, "split", "arm", "n", (F.col("centre") + F.col("s") / F.col("n")).alias("mean"),
        F.greatest(F.col("q") - F.col("s") * F.col("s") / F.col("n"), F.lit(0.0)).alias("m2"),
    )


def false_positives(adjusted: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per segment: ``splits_tested``, ``false_positives`` and their rate at the level ``alpha``.

    Each split gets a two-sided two-sample t-test with equal variances.  It is tested if both arms have at least two values
    and these aren't all equal within the arms.  The rate is NULL if no split was tested.
    """

    @F.pandas_udf("double")
    def p(t: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series(p_value(t, df))

    of_arm = lambda c, arm: F.max(F.when(F.col("arm") == arm, F.col(c)))
    names = [(c, arm) for c in ("n", "mean", "m2") for arm in (0, 1)]
    arms = split_moments(adjusted).groupBy(*SEGMENT_KEYS, "split").agg(*[of_arm(c, arm).alias(f"{c}{arm}") for c, arm in names])
    variance = (F.col("m20") + F.col("m21")) / F.col("df")
    tested = arms.withColumn("df", F.col("n0") + F.col("n1") - 2).where("n0 >= 2 AND n1 >= 2").withColumn("variance", variance)
    tested = tested.where(F.col("variance") > 1e-24 * F.greatest(F.lit(1.0), F.col("mean0") * F.col("mean0")))
    t = (F.col("mean0") - F.col("mean1")) / F.sqrt(F.col("variance") * (1 / F.col("n0") + 1 / F.col("n1")))
    counts = tested.select(*SEGMENT_KEYS, (p(t, F.col("df").cast("double")) < alpha).alias("positive")).groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("splits_tested"), F.count_if("positive").alias("false_positives")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    segments = adjusted.select(*SEGMENT_KEYS).distinct()
    return segments.join(counts, list(SEGMENT_KEYS), "left").select(
        *SEGMENT_KEYS, count("splits_tested"), count("false_positives"),
        (F.col("false_positives") / F.col("splits_tested")).alias("false_positive_rate"),
    )
