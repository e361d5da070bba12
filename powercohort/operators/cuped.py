"""CUPED variance reduction (Deng, Xu, Kohavi and Walker, WSDM 2013) at three levels.

Units are fitted per metric within each segment they belong to:

* ``ALL``      - every unit (label ``'ALL'``);
* ``TYPE``     - units of each non-NULL platform type (label: the type);
* ``PLATFORM`` - units on a reported platform (label: the platform).

Each unit is expanded once into its segments (at most three rows), so all
levels are fitted by a single grouped aggregation, instead of one plan per
level.  The mean and deviation of the adjusted results follow from the same
aggregation, so reports compute the units once.  Only the adjusted units
themselves need a second pass, which joins the (tiny) per-segment fit back to
the units.  That table is counted and broadcast (the ``ALL`` segment alone
holds every unit, so a shuffle join would put all units in one task); the
number of segments per metric is at most 1 + types + reported platforms.

Theta is not the least-squares slope: it divides the centred co-moment by the
sample variance of the covariate times the number of *all* units, NULL
covariates included.  With ``mx``, ``my`` the means of the non-NULL values and
``P`` the units having both,

    sum_P (x - mx)(y - my) = sum_P (x - mx_P)(y - my_P) + |P| (mx_P - mx)(my_P - my),

so the co-moment comes from Spark's stable ``covar_pop`` over ``P`` and a
correction from per-segment means, all in the same aggregation pass.

The adjusted result is ``y - (x - mx) theta`` over ``P`` and ``y`` elsewhere, so
its variance over ``P`` is ``var(y) - 2 theta cov(x, y) + theta^2 var(x)``; the two
parts are then pooled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from powercohort.functions.platforms import REPORTED_PLATFORMS
from powercohort.operators.joins import join_small
from powercohort.session import materialize

SEGMENT_KEYS = ("metric_name", "level", "platform")


def segment_units(units: DataFrame, reported=REPORTED_PLATFORMS, keep=()) -> DataFrame:
    """One row per unit and segment it belongs to.

    Output: metric_name, level, platform (the segment label), device_id,
    unit_platform, platform_type, metric_result, metric_covariate, and the
    columns named in ``keep``.
    """
    seg = F.array(
        F.struct(F.lit("ALL").alias("level"), F.lit("ALL").alias("label")),
        F.struct(F.lit("TYPE").alias("level"), F.col("platform_type").alias("label")),
        F.struct(
            F.lit("PLATFORM").alias("level"),
            F.when(F.col("platform").isin(*reported), F.col("platform")).alias("label"),
        ),
    )
    return (
        units.select(
            "metric_name", "device_id", F.col("platform").alias("unit_platform"), "platform_type",
            "metric_result", "metric_covariate", *keep, F.inline(F.filter(seg, lambda s: s["label"].isNotNull())),
        )
        .select(
            "metric_name", "level", F.col("label").alias("platform"), "device_id", "unit_platform",
            "platform_type", "metric_result", "metric_covariate", *keep,
        )
    )


def _both() -> Column:
    return F.col("metric_covariate").isNotNull() & F.col("metric_result").isNotNull()


def _fit(segments: DataFrame, *more: Column, keys=SEGMENT_KEYS) -> DataFrame:
    """Moments and CUPED coefficient of expanded units per segment, and ``more`` aggregates, in one pass."""
    x, y = F.col("metric_covariate"), F.col("metric_result")
    agg = segments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("units"),
        F.avg(y).alias("mean_result"),
        F.avg(x).alias("mean_covariate"),
        F.stddev_samp(x).alias("std_covariate"),
        F.var_samp(x).alias("_s2"),
        F.count(F.when(_both(), F.lit(1))).alias("_np"),
        F.covar_pop(x, y).alias("_cov_p"),
        F.avg(F.when(_both(), x)).alias("_mx_p"),
        F.avg(F.when(_both(), y)).alias("_my_p"),
        *more,
    )
    comoment = F.when(
        F.col("_np") > 0,
        F.col("_cov_p") * F.col("_np")
        + F.col("_np") * (F.col("_mx_p") - F.col("mean_covariate")) * (F.col("_my_p") - F.col("mean_result")),
    )
    denom = F.col("_s2") * F.col("units")
    return agg.withColumn("theta", F.when(F.col("_s2").isNotNull() & (F.col("_s2") != 0), comoment / denom))


def segment_fit(units: DataFrame, reported=REPORTED_PLATFORMS) -> DataFrame:
    """Per-segment moments and CUPED coefficient.

    Output: metric_name, level, platform, units, mean_result, mean_covariate,
    std_covariate, theta, covariate_mean.
    """
    return _fit(segment_units(units, reported)).select(
        *SEGMENT_KEYS, "units", "mean_result", "mean_covariate", "std_covariate",
        "theta", F.col("mean_covariate").alias("covariate_mean"),
    )


def segment_moments(units: DataFrame, reported=REPORTED_PLATFORMS) -> DataFrame:
    """Unit count, means of result and covariate and covariate deviation per segment."""
    return segment_fit(units, reported).select(
        *SEGMENT_KEYS, "units", "mean_result", "mean_covariate", "std_covariate"
    )


def cuped_theta(units: DataFrame, reported=REPORTED_PLATFORMS) -> DataFrame:
    """CUPED coefficient and covariate mean per segment."""
    return segment_fit(units, reported).select(*SEGMENT_KEYS, "theta", "covariate_mean")


def cuped_adjusted_units(units: DataFrame, fit: DataFrame | None = None, reported=REPORTED_PLATFORMS) -> DataFrame:
    """Each unit's variance-reduced result in every segment it belongs to.

    ``cuped_result = y - (x - covariate_mean) * theta``, or ``y`` when that is
    NULL (NULL covariate, result or theta).
    """
    if fit is None:
        units = materialize(units)  # read twice: to fit, and to adjust
        fit = segment_fit(units, reported)
    # Computed once and stored: the size check and the join then read the stored rows.
    coef = materialize(fit.select(*SEGMENT_KEYS, "theta", "covariate_mean"))
    adj = F.col("metric_result") - (F.col("metric_covariate") - F.col("covariate_mean")) * F.col("theta")
    return join_small(segment_units(units, reported), coef, on=list(SEGMENT_KEYS), how="inner").select(
        *SEGMENT_KEYS, "device_id", "unit_platform", "metric_result", "metric_covariate",
        F.coalesce(adj, F.col("metric_result")).alias("cuped_result"),
    )


def cuped_segments(units: DataFrame, reported=REPORTED_PLATFORMS) -> DataFrame:
    """Distinct devices and raw and adjusted mean and deviation per segment, in one pass over the units.

    ``observations`` counts distinct devices (a device on two platforms counts
    once); the other figures are over units, which hold one row per metric,
    device and platform.
    """
    return adjusted_statistics(counted_segments(units, reported), SEGMENT_KEYS, F.col("counts"))


def counted_segments(units: DataFrame, reported=REPORTED_PLATFORMS, keep=()) -> DataFrame:
    """:func:`segment_units` with ``counts``, true for one unit of each device in each segment.

    One unit of each device, and of each of its platform types, is marked before
    the units are expanded, so counting distinct devices needs no shuffle of
    expanded rows.
    """
    of_device = Window.partitionBy("metric_name", "device_id").orderBy("platform_type", "platform")
    first = F.row_number().over(of_device) == 1
    same_type = F.lag("platform_type").over(of_device).eqNullSafe(F.col("platform_type"))
    marked = units.withColumns({"_new_device": first, "_new_type": first | ~same_type})
    level = F.col("level")
    counts = F.when(level == "ALL", F.col("_new_device")).when(level == "TYPE", F.col("_new_type")).otherwise(True)
    expanded = segment_units(marked, reported, (*keep, "_new_device", "_new_type"))
    return expanded.withColumn("counts", counts).drop("_new_device", "_new_type")


def adjusted_statistics(units: DataFrame, keys: Sequence[str], counts: Column) -> DataFrame:
    """Raw and CUPED-adjusted mean and deviation of each group of units, in one pass with map-side aggregation.

    Each group fits its own coefficient.  ``observations`` is the number of units with a device for which ``counts`` holds,
    which marks one unit of each device.
    """
    x, y = F.col("metric_covariate"), F.col("metric_result")
    alone = F.when(x.isNull(), y)
    agg = _fit(
        units,
        F.count_if(counts & F.col("device_id").isNotNull()).alias("observations"),
        F.stddev_samp(y).alias("result_std"),
        F.var_pop(F.when(_both(), x)).alias("_vx_p"),
        F.var_pop(F.when(_both(), y)).alias("_vy_p"),
        F.count(alone).alias("_nq"),
        F.avg(alone).alias("_my_q"),
        F.var_pop(alone).alias("_vy_q"),
        keys=keys,
    )
    value = lambda name: F.coalesce(F.col(name), F.lit(0.0))  # an empty part has no weight
    theta, n_p, n_q = value("theta"), F.col("_np"), F.col("_nq")
    n = n_p + n_q
    mean_p = value("_my_p") - (value("_mx_p") - value("mean_covariate")) * theta
    var_p = F.greatest(value("_vy_p") - 2 * theta * value("_cov_p") + theta * theta * value("_vx_p"), F.lit(0.0))
    apart = F.when((n_p > 0) & (n_q > 0), n_p * (n_q / n) * F.pow(mean_p - value("_my_q"), F.lit(2.0))).otherwise(0.0)
    squares = n_p * var_p + n_q * value("_vy_q") + apart
    return agg.select(
        *keys, "observations", F.col("mean_result").alias("result_avg"), "result_std",
        F.when(n > 0, (n_p * mean_p + n_q * value("_my_q")) / n).alias("avg_cuped_result"),
        F.when(n > 1, F.sqrt(squares / (n - 1))).alias("std_cuped_result"),
    )


def segment_baseline(segments: DataFrame, multiplier: float = 1.0) -> DataFrame:
    """The baseline an experiment is sized from; only the device count is scaled.

    ``multiplier`` undoes sampling of the source (1000.0 for a one-in-a-thousand
    device sample of the event log); means and deviations are kept.
    """
    if not multiplier or multiplier <= 0:
        raise ValueError("the observation multiplier must be positive")
    return segments.select(
        *SEGMENT_KEYS,
        (F.col("observations").cast("double") * F.lit(float(multiplier))).alias("observations"),
        "avg_cuped_result",
        "std_cuped_result",
    )


def cuped_variance_reduction(segments: DataFrame) -> DataFrame:
    """How much CUPED shrank the result's variance per segment.

    ``variance_ratio = (std_cuped_result / result_std)^2`` (NULL for a NULL or
    zero raw deviation); since theta is not the least-squares slope the ratio
    can exceed 1.
    """
    ratio = F.when(
        F.col("result_std").isNotNull() & (F.col("result_std") != 0),
        F.pow(F.col("std_cuped_result") / F.col("result_std"), F.lit(2.0)),
    )
    return segments.select(
        *SEGMENT_KEYS, "result_std", "std_cuped_result",
        ratio.alias("variance_ratio"), (F.lit(1.0) - ratio).alias("variance_reduction"),
    )
