"""Sizing a two-sample t-test for every segment baseline and design.

* :func:`sample_size_exact` - the first-arm size at which a two-sided t-test
  has exactly the requested power, rounded half to even.  The solver is a NumPy
  helper that an Arrow-batched pandas UDF calls with whole columns.
* :func:`detectable_effect` - the sizing turned round: the effect that a test of so
  many weeks can detect.
* :func:`sample_size_fast` - the normal approximation with Guenther's
  correction as a native Column expression: the two per-design constants are
  solved once per scenario, everything per baseline row stays in generated
  JVM code.  Its error is below ``1.2 / n + 0.001``.
* :func:`weeks_required` - test duration from the rounded size and the traffic
  share.

Baselines are per segment (at most a few dozen rows per metric) and scenarios a
small parameter table, so these tables are tiny whatever the data volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from powercohort.functions import power_math
from powercohort.functions.power_math import normal_design_constants, solve_effect, solve_n

# The UDFs below carry the numerics module with them, so executors need not
# have this package installed to run them.
cloudpickle.register_pickle_by_value(power_math)

ALTERNATIVES = ("two-sided", "larger", "smaller")
WEEKLY_SHARE = 0.5  # fixed factor of the duration formula; it does not vary with the treatments


@dataclass(frozen=True)
class Design:
    """Experiment design: relative effect, arms, traffic share, power, level and arm ratio."""

    effect_relative: float = 0.01
    treatments: int = 1
    allocation: float = 0.5
    power: float = 0.8
    alpha: float = 0.05
    ratio: float = 1.0
    alternative: str = "two-sided"

    def validate(self) -> "Design":
        problems = design_problems(self.effect_relative, self.treatments, self.allocation,
                                   self.power, self.alpha, self.ratio)
        if self.alternative not in ALTERNATIVES:
            problems.append(f"alternative must be one of {ALTERNATIVES}")
        if problems:
            raise ValueError("invalid design: " + "; ".join(problems))
        return self

    @property
    def corrected_alpha(self) -> float:
        """Bonferroni: the level shared among the treatment arms."""
        return self.alpha / self.treatments


def design_problems(effect, treatments, allocation, power, alpha, ratio) -> list[str]:
    """Reasons a design cannot be sized (empty when valid)."""
    out = []

    def bad(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    if bad(effect) or effect == 0:
        out.append("effect_relative must be non-zero")
    if bad(treatments) or treatments < 1:
        out.append("treatments must be at least 1")
    if bad(allocation) or not (0 < allocation <= 1):
        out.append("allocation must be in (0, 1]")
    if bad(power) or not (0 < power < 1):
        out.append("power must be in (0, 1)")
    if bad(alpha) or not (0 < alpha < 1):
        out.append("alpha must be in (0, 1)")
    if bad(ratio) or ratio <= 0:
        out.append("ratio must be positive")
    return out


def scenario_checks(scenarios: DataFrame) -> DataFrame:
    """Every scenario with ``valid`` and, when invalid, the ``reason``."""
    c = F.col
    checks = [
        (c("effect_relative").isNull() | (c("effect_relative") == 0), "effect_relative must be non-zero"),
        (c("treatments").isNull() | (c("treatments") < 1), "treatments must be at least 1"),
        (c("allocation").isNull() | (c("allocation") <= 0) | (c("allocation") > 1), "allocation must be in (0, 1]"),
        (c("power").isNull() | (c("power") <= 0) | (c("power") >= 1), "power must be in (0, 1)"),
        (c("alpha").isNull() | (c("alpha") <= 0) | (c("alpha") >= 1), "alpha must be in (0, 1)"),
        (c("ratio").isNull() | (c("ratio") <= 0), "ratio must be positive"),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))
    return scenarios.withColumn("_reasons", reasons).select(
        "*",
        (F.size("_reasons") == 0).alias("valid"),
        F.when(F.size("_reasons") > 0, F.array_join("_reasons", "; ")).alias("reason"),
    ).drop("_reasons")


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios that can be sized."""
    return scenario_checks(scenarios).where("valid").drop("valid", "reason")


def corrected_alpha(alpha: Column, treatments: Column) -> Column:
    """Bonferroni: the significance level shared among the treatment arms."""
    return alpha / treatments.cast("double")


def effect_size(mean: Column, std: Column, effect_relative: Column) -> Column:
    """``|mean * effect| / std``; NULL for a NULL, zero or non-finite result."""
    d = F.try_divide(F.abs(mean * effect_relative), std)
    return F.when(d.isNotNull() & (d != 0) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _exact_udf(alternative: str):
    @F.pandas_udf("double")
    def exact_n(d: pd.Series, alpha: pd.Series, power: pd.Series, ratio: pd.Series) -> pd.Series:
        return pd.Series(solve_n(d, alpha, power, ratio, alternative))

    return exact_n


def _with_constants(designs: DataFrame, alternative: str) -> DataFrame:
    """Add ``_z`` and ``_delta`` of the normal approximation, solved once per distinct design of a batch."""

    @F.pandas_udf("struct<z:double,delta:double>")
    def constants(alpha: pd.Series, power: pd.Series) -> pd.DataFrame:
        pairs = list(zip(alpha, power))
        solved = {pair: normal_design_constants(*pair, alternative) for pair in set(pairs)}
        return pd.DataFrame([solved[pair] for pair in pairs], columns=["z", "delta"], dtype="float64")

    found = designs.withColumn("_constants", constants(F.col("_alpha"), F.col("power")))
    return found.withColumns({"_z": F.col("_constants.z"), "_delta": F.col("_constants.delta")}).drop("_constants")


def _design_columns(df: DataFrame, design: Design | None) -> DataFrame:
    """Add effect_relative, corrected alpha, power, ratio and allocation columns for a fixed design."""
    if design is None:
        return df
    design.validate()
    return df.select(
        "*",
        F.lit(float(design.effect_relative)).alias("effect_relative"),
        F.lit(float(design.corrected_alpha)).alias("_alpha"),
        F.lit(float(design.power)).alias("power"),
        F.lit(float(design.ratio)).alias("ratio"),
        F.lit(float(design.allocation)).alias("allocation"),
    )


def _with_scenario_alpha(df: DataFrame) -> DataFrame:
    if "_alpha" in df.columns:
        return df
    return df.withColumn("_alpha", corrected_alpha(F.col("alpha"), F.col("treatments")))


def _spread(df: DataFrame) -> DataFrame:
    """Hash-distribute a small, CPU-heavy table over all cores before the solver runs.

    Baseline and design tables hold few rows, so Spark would keep them in one
    task; each exact solve costs milliseconds, so spreading them by key keeps
    the solver's wall time flat as segments and scenarios grow.
    """
    keys = [c for c in ("metric_name", "level", "platform", "scenario_id", "weeks", "content_id") if c in df.columns]
    n = max(1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def sample_size_exact(baseline: DataFrame, design: Design | None = Design(), alternative: str = "two-sided") -> DataFrame:
    """Add ``d``, ``sample_required_raw`` and ``sample_required`` (exact t-test, rounded half to even).

    With ``design=None`` the rows must already carry ``effect_relative``,
    ``treatments``, ``alpha``, ``power`` and ``ratio`` (one design per row).
    """
    alt = design.alternative if design is not None else alternative
    df = _with_scenario_alpha(_design_columns(baseline, design))
    d = effect_size(F.col("avg_cuped_result"), F.col("std_cuped_result"), F.col("effect_relative"))
    df = _spread(df.withColumn("d", d))
    raw = _exact_udf(alt)(F.col("d"), F.col("_alpha"), F.col("power"), F.col("ratio"))
    raw = F.when(F.col("d").isNotNull(), F.nanvl(raw, F.lit(None).cast("double")))
    return df.withColumn("sample_required_raw", raw).withColumn(
        "sample_required", F.bround("sample_required_raw", 0).cast("long")
    )


def sample_size_fast(rows: DataFrame, design: Design | None = None, alternative: str = "two-sided") -> DataFrame:
    """Approximate sizes for many (baseline, design) rows, natively in the JVM.

    The design constants ``z`` and ``delta`` depend only on (alpha, power);
    :func:`design_grid` solves them on the scenarios, before these meet the
    baselines.  The per-row formula ``(1 + 1/r) delta^2 / d^2 + z^2 / (2 (1 + r))``
    is a plain expression.
    """
    alt = design.alternative if design is not None else alternative
    df = _with_scenario_alpha(_design_columns(rows, design))
    if "_delta" not in df.columns:
        df = _with_constants(df, alt)
    d = effect_size(F.col("avg_cuped_result"), F.col("std_cuped_result"), F.col("effect_relative"))
    r = F.col("ratio")
    n = (F.lit(1.0) + F.lit(1.0) / r) * F.col("_delta") * F.col("_delta") / (F.col("d") * F.col("d")) + F.col(
        "_z"
    ) * F.col("_z") / (F.lit(2.0) * (F.lit(1.0) + r))
    return (
        df.withColumn("d", d)
        .withColumn("sample_required_raw", F.when(F.col("d").isNotNull(), n))
        .withColumn("sample_required", F.bround("sample_required_raw", 0).cast("long"))
        .drop("_z", "_delta")
    )


def weeks_required(df: DataFrame, allocation: float | None = None) -> DataFrame:
    """``sample_required / (observations * 0.5 * allocation)``; NULL for a NULL size or no observations.

    Uses the rounded size.  ``allocation`` defaults to the row's own column.
    """
    alloc = F.lit(float(allocation)) if allocation is not None else F.col("allocation")
    denom = F.col("observations") * F.lit(WEEKLY_SHARE) * alloc
    weeks = F.when(F.col("observations") != 0, F.try_divide(F.col("sample_required").cast("double"), denom))
    return df.withColumn("weeks_required", weeks)


def detectable_effect(baseline: DataFrame, weeks: Sequence[int] = (1, 2, 4, 8), design: Design = Design()) -> DataFrame:
    """Per baseline row and test length: ``first_arm``, and the smallest effect that so many devices can detect.

    ``detectable_d`` is in deviations, ``detectable_effect_relative`` a share of the mean.  Both are NULL for fewer than two
    devices; the latter also where the mean or the deviation is NULL or zero.  ``design.effect_relative`` isn't used.
    """
    design.validate()

    @F.pandas_udf("double")
    def effect(first_arm: pd.Series) -> pd.Series:
        return pd.Series(solve_effect(first_arm, design.corrected_alpha, design.power, design.ratio))

    rows = baseline.withColumn("weeks", F.explode(F.array(*[F.lit(int(w)).cast("long") for w in weeks])))
    rows = _spread(rows.withColumn("first_arm", F.col("observations") * F.lit(WEEKLY_SHARE * design.allocation) * F.col("weeks")))
    found = F.when(F.col("first_arm") >= 2, F.nanvl(effect("first_arm"), F.lit(None).cast("double")))
    mean, std = F.col("avg_cuped_result"), F.col("std_cuped_result")
    relative = F.when((mean != 0) & (std != 0), F.col("detectable_d") * std / F.abs(mean))
    return rows.withColumn("detectable_d", found).withColumn("detectable_effect_relative", relative)


def design_grid(baseline: DataFrame, scenarios: DataFrame, exact: bool = True) -> DataFrame:
    """Every baseline row against every valid scenario.

    The output is by definition the product of the two tables.  Baselines hold a
    few rows per segment; no broadcast is forced: the planner broadcasts the
    scenario side only when its measured size is under the broadcast threshold
    (a nested-loop join over a broadcast table), and distributes the product as
    a cartesian join otherwise.
    """
    valid = valid_scenarios(scenarios).select(
        "scenario_id", "effect_relative", "treatments", "allocation", "power", "alpha", "ratio"
    )
    if not exact:
        valid = _with_constants(_with_scenario_alpha(valid), "two-sided")
    grid = baseline.crossJoin(valid)
    sized = sample_size_exact(grid, design=None) if exact else sample_size_fast(grid, design=None)
    return weeks_required(sized)
