"""Variance reduction by the earlier values of several metrics together.

Each metric's results are fitted by least squares on the covariates of all metrics, per segment.  A fit needs only sums of
products, so the units are read once: every task adds up its own rows, Spark adds up the tasks' sums, and a small system of
equations per segment is solved at the end.  What is exchanged depends on metrics and segments, not on units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercohort.functions.platforms import REPORTED_PLATFORMS
from powercohort.operators.cuped import SEGMENT_KEYS
from powercohort.operators.metrics import resolve
from powercohort.operators.units import type_columns

#: Fitted units that a coefficient needs, the constant included.
UNITS_PER_COEFFICIENT = 10
#: Directions in which standardised covariates vary less than this depend on the others.
DEPENDENT = 1e-10
NO_DEVIATION = 1e-9


def _sums(names: list[str], types: list[str], reported) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Add up, per metric and segment, the products that a fit needs.

    A unit's vector is 1, which covariates it has, their values (0 if missing), and its result.  The sums hold all products
    of two entries over units with a result, then the covariates' counts and totals over all units.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            columns = lambda part: batch[[f"{part}{i}" for i in range(len(names))]].to_numpy(float)
            values = columns("c")
            known = ~np.isnan(values) & (columns("n") > 0)  # a metric without such a unit has no covariate
            covariates = np.column_stack([known, np.where(known, values, 0.0)])
            platform = batch["platform"].where(batch["platform"].isin(reported))
            for i, name in enumerate(names):
                unit = batch[f"n{i}"].to_numpy() > 0
                result = batch[f"r{i}"].to_numpy(float)
                everything = pd.Series("ALL", index=batch.index)
                for level, labels in (("ALL", everything), ("TYPE", batch[types[i]]), ("PLATFORM", platform)):
                    for label in labels[unit].dropna().unique():
                        rows = unit & (labels == label).to_numpy(bool)
                        x, y = covariates[rows], result[rows]
                        fitted = np.column_stack([np.ones(len(y)), x, y])[~np.isnan(y)]
                        sums = np.concatenate([(fitted.T @ fitted).ravel(), x.sum(axis=0)])
                        key = (name, level, label)
                        total[key] = total[key] + sums if key in total else sums
        if total:
            yield pd.DataFrame([(*key, sums) for key, sums in total.items()], columns=[*SEGMENT_KEYS, "sums"])

    return add_up


def fitted_deviation(sums: np.ndarray, covariates: int) -> tuple[float, float]:
    """Mean result and deviation left by the fit, from a segment's sums; NaN where there are too few units."""
    size = 2 * covariates + 2
    products, (known, totals) = sums[: size * size].reshape(size, size), sums[size * size:].reshape(2, covariates)
    n = products[0, 0]
    if n == 0:
        return np.nan, np.nan
    mean = products[0, -1] / n
    if n < UNITS_PER_COEFFICIENT * (covariates + 1):
        return mean, np.nan
    # Covariates relative to their mean, which stands in for missing ones: value - mean * known.
    shift = np.zeros((size, covariates + 1))
    at = np.arange(covariates)
    shift[1 + covariates + at, at] = 1.0
    shift[1 + at, at] = -totals / np.maximum(known, 1)
    shift[-1, -1] = 1.0
    first = products[0] @ shift
    centred = shift.T @ products @ shift - np.outer(first, first) / n
    scale = np.diag(centred)[:-1]
    varies = scale > DEPENDENT * np.diag(products)[1 + covariates:-1]
    scale = np.sqrt(scale[varies])
    strength, direction = np.linalg.eigh(centred[:-1, :-1][np.ix_(varies, varies)] / np.outer(scale, scale))
    along = direction.T @ (centred[:-1, -1][varies] / scale)
    free = strength > DEPENDENT
    left = max(centred[-1, -1] - np.sum(along[free] ** 2 / strength[free]), 0.0)
    deviation = np.sqrt(left / (n - 1))
    return mean, deviation if deviation >= NO_DEVIATION else 0.0


def joint_statistics(wide: DataFrame, metrics, reported=REPORTED_PLATFORMS) -> DataFrame:
    """``avg_cuped_result`` and ``std_cuped_result`` per metric and segment of the rows of ``units.wide_units``.

    A missing covariate takes the segment's mean.  The deviation is NULL with fewer than ten fitted units per coefficient.
    """
    names, types = [m.name for m in resolve(metrics)], type_columns(metrics)
    count = len(names)
    columns = [f"{part}{i}" for i in range(count) for part in "rcn"]
    parts = wide.select("platform", *dict.fromkeys(types), *columns).mapInPandas(
        _sums(names, types, tuple(reported)), "metric_name string, level string, platform string, sums array<double>"
    )

    @F.pandas_udf("mean double, deviation double")
    def fit(sums: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fitted_deviation(np.asarray(s), count) for s in sums], columns=["mean", "deviation"], dtype=float)

    added = parts.select(*SEGMENT_KEYS, F.posexplode("sums")).groupBy(*SEGMENT_KEYS, "pos").agg(F.sum("col").alias("sum"))
    whole = added.groupBy(*SEGMENT_KEYS).agg(F.array_sort(F.collect_list(F.struct("pos", "sum"))).alias("sums"))
    found = whole.select(*SEGMENT_KEYS, fit(F.col("sums.sum")).alias("fit"))
    known = lambda name: F.nanvl(f"fit.{name}", F.lit(None).cast("double"))
    return found.select(*SEGMENT_KEYS, known("mean").alias("avg_cuped_result"), known("deviation").alias("std_cuped_result"))
