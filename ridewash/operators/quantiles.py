"""Exact medians over grouped data, without holding a group in memory.

Values are first counted per (group, value), which collapses repeated
values in every task before the shuffle.  A running sum over the distinct
values, in value order, then locates the middle position(s).  The median is
the middle value, or the mean of the two middle values for an even count,
computed as ``low + (high - low) / 2``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewash.session import reliable_checkpoint, stored

# Parts into which the different values of a group are cut.
PIECES = 64


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, non-NULL ``value``) as ``_v`` and ``_c``."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def median_from_counts(counted: DataFrame, keys: Sequence[str], name: str = "median") -> DataFrame:
    """Exact median per group from (keys, ``_v``, ``_c``) value counts, as double.

    Each group is sorted in one task, which suits values of few kinds, such as durations in
    hundredths of a minute.
    """
    group = Window.partitionBy(*keys)
    running = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(*keys, "_v", "_c", F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(group).alias("_n"))
    return _middle(ranked, keys, name)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """One row per group of ``keys``: the exact median of non-NULL ``value``."""
    return median_from_counts(value_counts(df, keys, value), keys, name)


def _holds_middle(before, upto, n):
    """Whether the positions after ``before`` up to ``upto`` hold the lower, and the upper, middle one of ``n``."""
    low, high = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    return (before < low) & (low <= upto), (before < high) & (high <= upto)


def _middle(ranked: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """The median of each group, from values with their count, running count and group size."""
    low, high = _holds_middle(F.col("_cum") - F.col("_c"), F.col("_cum"), F.col("_n"))
    picked = ranked.filter(low | high).groupBy(*keys).agg(
        F.min(F.when(low, F.col("_v"))).cast("double").alias("_lo"), F.min(F.when(high, F.col("_v"))).cast("double").alias("_hi")
    )
    return picked.select(*keys, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) / 2).alias(name))


def in_pieces(counted: DataFrame, keys: Sequence[str], pieces: int = PIECES) -> DataFrame:
    """Value counts with ``_piece``: ranges of about equally many different values, in value order.

    The limits are approximate quantiles.  They are checkpointed, so a repeated task places its
    values as before.
    """
    shares = [i / pieces for i in range(1, pieces)]
    limits = reliable_checkpoint(counted.groupBy(*keys).agg(F.percentile_approx("_v", shares, 10 * pieces).alias("_limits")))
    piece = F.size(F.filter("_limits", lambda limit: limit < F.col("_v")))
    return counted.join(limits, list(keys)).withColumn("_piece", piece).drop("_limits")


def exact_medians(df: DataFrame, keys: Sequence[str], values: Sequence[str], names: Sequence[str], rows: str = "rows") -> DataFrame:
    """Exact medians of several columns per group, and the number of values in the first one.

    ``df`` is read once, to count each column's values.  A group of any size is spread over many
    tasks: its values are cut into pieces, the pieces' sizes tell which of them hold the middle, and
    only those are sorted.  Rows with a NULL key are left out.
    """
    keys = list(keys)
    group = [*keys, "_t"]
    tagged = df.select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(i).alias("_t"), F.col(v).cast("double").alias("_x")) for i, v in enumerate(values)])),
    )
    counted = stored(value_counts(tagged, group, "_x"), "value-counts")
    placed = in_pieces(counted, group)
    whole = Window.partitionBy(*group)
    upto = F.sum("_size").over(whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sizes = placed.groupBy(*group, "_piece").agg(F.sum("_c").alias("_size"))
    sizes = sizes.select(*group, "_piece", (upto - F.col("_size")).alias("_before"), upto.alias("_upto"), F.sum("_size").over(whole).alias("_n"))
    low, high = _holds_middle(F.col("_before"), F.col("_upto"), F.col("_n"))
    running = Window.partitionBy(*group, "_piece").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.join(sizes.filter(low | high), [*group, "_piece"]).withColumn("_cum", F.col("_before") + F.sum("_c").over(running))
    medians = _middle(ranked, group, "_m").groupBy(*keys).agg(*[F.max(F.when(F.col("_t") == i, F.col("_m"))).alias(n) for i, n in enumerate(names)])
    return counted.groupBy(*keys).agg(F.sum(F.when(F.col("_t") == 0, F.col("_c")).otherwise(0)).alias(rows)).join(medians, keys)
