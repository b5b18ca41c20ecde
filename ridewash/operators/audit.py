"""Data-quality audits over raw trips.

Counts are expressed as row predicates (``Column``) plus one aggregate, so
several audits can share one scan: each ``count_if`` becomes one more
accumulator in the same partial/final aggregation.  Audits that group
(duplicates, profiles) aggregate partially in every task before the
shuffle, so a hot key or a large group of copies costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewash.functions import calendar as cal
from ridewash.functions import names as nm
from ridewash.operators.versions import repeated_rides, rows_of
from ridewash.rules import NameRules
from ridewash.schema import RAW_COLUMNS, TRIP_COLUMNS

NULL_AUDIT_COLUMNS = (
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "end_lat",
    "end_lng",
)


# ---------------------------------------------------------------- predicates


def any_null(cols: Sequence[str] = NULL_AUDIT_COLUMNS) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def is_category(col: str = "rideable_type", value: str = "docked_bike") -> Column:
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def has_affix(rules: NameRules, cols: Sequence[str] = ("start_station_name", "end_station_name")) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(nm.any_first_pass_match(c, rules), F.lit(False))
    return out


def at_service_station(rules: NameRules, cols: Sequence[str] = ("start_station_name", "end_station_name")) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(nm.ends_with_any(c, rules.exclude_suffixes), F.lit(False))
    return out


def null_with_present(null_col: str = "start_station_name", present_col: str = "start_station_id") -> Column:
    return F.col(null_col).isNull() & F.col(present_col).isNotNull()


# -------------------------------------------------------------------- audits


def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """One row, one column: rows where ``predicate`` is true (0 on empty input)."""
    return df.agg(F.count_if(predicate).alias(name))


def find_duplicate_rows(df: DataFrame, cols: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Groups of identical ``cols`` values seen more than once, with ``count``.

    NULLs group together.  Sorted by ``cols`` (``ride_id`` first), NULLs
    last.  Removes nothing.  Only rows whose ``ride_id`` repeats are compared.
    """
    return (
        rows_of(df, repeated_rides(df))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
        .orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    )


def null_profile(df: DataFrame, cols: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """One row with ``<col>_count``, the NULLs of each column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_count") for c in cols])


def sample_null_pattern(
    df: DataFrame,
    null_col: str = "start_station_name",
    present_col: str = "start_station_id",
    n: int = 10,
    order: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """The first ``n`` rows (by ``order``, NULLs last) with ``null_col`` NULL and ``present_col`` set.

    Plans as a bounded top-k: every task keeps at most ``n`` rows.
    """
    return (
        df.filter(null_with_present(null_col, present_col))
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .limit(n)
    )


def null_pattern_profile(df: DataFrame) -> DataFrame:
    """Row counts per combination of missing name, id and coordinates at each end."""
    flags = {
        "start_name_null": F.col("start_station_name").isNull(),
        "start_id_null": F.col("start_station_id").isNull(),
        "start_coords_null": F.col("start_lat").isNull() | F.col("start_lng").isNull(),
        "end_name_null": F.col("end_station_name").isNull(),
        "end_id_null": F.col("end_station_id").isNull(),
        "end_coords_null": F.col("end_lat").isNull() | F.col("end_lng").isNull(),
    }
    return df.groupBy(*[v.alias(k) for k, v in flags.items()]).agg(F.count(F.lit(1)).alias("rows"))


def category_value_profile(df: DataFrame, cols: Sequence[str] = ("rideable_type", "member_casual")) -> DataFrame:
    """Frequency of every value (NULL included) of each categorical column, in one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def timestamp_anomaly_counts(df: DataFrame, start: str = "started_at", end: str = "ended_at") -> DataFrame:
    """Counts of missing, reversed, exactly-one-minute, midnight-crossing and multi-day trips."""
    elapsed = cal.elapsed_micros(start, end)
    return df.agg(
        F.count_if(F.col(end).isNull()).alias("null_ended_at"),
        F.count_if(F.col(end) < F.col(start)).alias("ends_before_start"),
        F.count_if(elapsed == F.lit(cal.MICROS_PER_MINUTE)).alias("exactly_one_minute"),
        F.count_if(
            (F.to_date(F.col(end)) > F.to_date(F.col(start))) & (elapsed < F.lit(cal.MICROS_PER_DAY))
        ).alias("crosses_midnight"),
        F.count_if(elapsed >= F.lit(cal.MICROS_PER_DAY)).alias("over_one_day"),
    )


def exact_duplicate_removal(df: DataFrame) -> DataFrame:
    """Each distinct row once (all columns, NULL equal to NULL)."""
    return df.distinct()


def ride_id_conflicts(df: DataFrame, key: str = "ride_id", cols: Sequence[str] = TRIP_COLUMNS, file_col: str = "file_id") -> DataFrame:
    """Keys delivered with at least two distinct value combinations of ``cols``.

    Only rows whose ``ride_id`` repeats are compared.  They are first
    counted per (value combination, file), which collapses
    exact copies in every task before the shuffle.  One grouped pass per
    key then counts the distinct combinations, the distinct files and the
    rows; Spark aggregates each distinct count per (key, value) first, so a
    key with many rows never gathers them raw in one task.
    """
    per_version_file = rows_of(df, repeated_rides(df)).groupBy(*cols, file_col).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version_file.groupBy(key)
        .agg(
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("versions"),
            F.sum("n").alias("rows"),
            F.count_distinct(F.col(file_col)).alias("files"),
        )
        .filter(F.col("versions") >= 2)
        .select(key, F.col("versions").cast("long"), F.col("rows").cast("long"), F.col("files").cast("long"))
    )


def service_station_usage(df: DataFrame, rules: NameRules) -> DataFrame:
    """Trips per service station name and rider class, at the start and at the end."""
    ends = F.array(
        F.struct(F.col("start_station_name").alias("station_name"), F.lit(1).alias("is_start")),
        F.struct(F.col("end_station_name").alias("station_name"), F.lit(0).alias("is_start")),
    )
    pairs = df.select("member_casual", F.inline(ends))
    pairs = pairs.filter(F.coalesce(nm.ends_with_any("station_name", rules.exclude_suffixes), F.lit(False)))
    return pairs.groupBy("station_name", "member_casual").agg(
        F.count_if(F.col("is_start") == 1).alias("start_trips"),
        F.count_if(F.col("is_start") == 0).alias("end_trips"),
    )


# Named one-row counts, each 0 on empty input.


def count_rows_with_nulls(df: DataFrame, cols: Sequence[str] = NULL_AUDIT_COLUMNS) -> DataFrame:
    """Rows with a NULL in any of ``cols`` (names, ids and end coordinates by default)."""
    return count_where(df, any_null(cols))


def count_category(df: DataFrame, col: str = "rideable_type", value: str = "docked_bike") -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return count_where(df, is_category(col, value))


def count_affixed_names(
    df: DataFrame, rules: NameRules, cols: Sequence[str] = ("start_station_name", "end_station_name")
) -> DataFrame:
    """Rows where either name carries a decoration a first-pass rule removes."""
    return count_where(df, has_affix(rules, cols))


def count_non_service_trips(
    df: DataFrame, rules: NameRules, cols: Sequence[str] = ("start_station_name", "end_station_name")
) -> DataFrame:
    """Rows that start or end at a testing, repair or vaccination station."""
    return count_where(df, at_service_station(rules, cols))


def count_short_trips(df: DataFrame, col: str = "trip_duration_minutes", threshold: float = 1.0) -> DataFrame:
    """Rows of a table with durations whose duration is below ``threshold`` (negatives included)."""
    from decimal import Decimal

    return count_where(df, F.coalesce(F.col(col) < F.lit(Decimal(str(threshold))), F.lit(False)))
