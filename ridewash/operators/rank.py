"""Station rankings: grouped counts, sorted, optionally cut to the top k.

A grouped count aggregates partially in every task before the shuffle, so
a station holding a large share of all trips sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_counts(df: DataFrame, col: str = "start_station_name_3", count_nulls: bool = False) -> DataFrame:
    """Rows per value of ``col`` as ``count_station``, most used first, ties by name.

    ``count_nulls=False`` counts non-NULL values (``count(col)``), so a NULL
    group appears with 0; NULL names sort last.
    """
    counted = F.count(F.lit(1)) if count_nulls else F.count(F.col(col))
    return (
        df.groupBy(col)
        .agg(counted.alias("count_station"))
        .orderBy(F.col("count_station").desc(), F.col(col).asc_nulls_last())
    )


def top_stations(df: DataFrame, col: str = "start_station_name_3", k: int = 10) -> DataFrame:
    """The ``k`` most used values of ``col``; plans as a bounded top-k, not a full sort."""
    return station_counts(df, col).limit(k)


def top_k_per_group(df: DataFrame, group: str, item: str, k: int = 10, count_name: str = "rides") -> DataFrame:
    """The ``k`` most frequent ``item`` values within each ``group`` value, with a rank column.

    Counts are pre-aggregated per (group, item) before any window runs, so the
    window sorts at most one row per distinct pair, never raw trips.
    """
    from pyspark.sql import Window

    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(group).orderBy(F.col(count_name).desc(), F.col(item).asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), item, count_name)
    )
