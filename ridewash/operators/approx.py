"""Approximate summaries and sampling over cleaned trips.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) aggregate partially in every task with bounded memory, so a
hot group costs one sketch per task, never its raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.session import reliable_checkpoint

DEFAULT_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str, col: str, rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per ``group`` (relative SD ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def approx_quantiles_by(
    df: DataFrame, group: str, col: str, probabilities: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per (group, p): an approximate ``p`` quantile of ``col`` within the group."""
    qs = F.percentile_approx(F.col(col).cast("double"), list(probabilities), accuracy)
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (
        df.groupBy(group)
        .agg(qs.alias("_q"))
        .select(group, F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("minutes"))))
        .select(group, F.col("p").cast("double"), F.col("minutes").cast("double"))
    )


def approx_median_by(df: DataFrame, group: str, col: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median of ``col`` per ``group``."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx(F.col(col).cast("double"), 0.5, accuracy).cast("double").alias("median_minutes"),
    )


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float = 0.005, name: str = "rides_estimate") -> DataFrame:
    """Key combinations carrying at least ``share`` of all rows, with their counts.

    Counts are exact (a grouped count aggregates partially per task, so the
    shuffle carries at most one row per key per task).  The per-key counts
    are checkpointed and the total is summed from them, so the rows are
    scanned once.
    """
    counts = reliable_checkpoint(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.filter(F.col("_n") >= F.lit(share * total)).select(*keys, F.col("_n").cast("double").alias(name))


def stratified_sample(
    df: DataFrame, col: str, fraction: float = 0.01, fractions: Mapping[str, float] | None = None, seed: int = 42
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` maps values of ``col`` to their own probability; every
    other value, NULL included, uses ``fraction``.  Rows are drawn by a
    seeded uniform draw per row, so no stratum is collected or counted.
    """
    p = F.lit(float(fraction))
    if fractions:
        expr = None
        for value, frac in fractions.items():
            cond = F.col(col).isNull() if value is None else (F.col(col) == F.lit(value))
            expr = F.when(cond, F.lit(float(frac))) if expr is None else expr.when(cond, F.lit(float(frac)))
        p = expr.otherwise(p)
    return df.filter(F.rand(seed) < p)
