"""Declared schemas of the trip tables and the read-time schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The thirteen trip attributes, in table order.
TRIP_COLUMNS: tuple[str, ...] = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

# The delivered trips table: the thirteen attributes plus the file that carried the row.
RAW_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + ("file_id",)

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("member_casual", T.StringType()),
        T.StructField("file_id", T.LongType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

NAME_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("literal", T.StringType()),
        T.StructField("stage", T.StringType()),
    ]
)

TRIP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("period_start", T.TimestampNTZType()),
        T.StructField("period_end", T.TimestampNTZType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

RIDER_ACCOUNTS_SCHEMA = T.StructType([T.StructField("ride_id", T.StringType()), T.StructField("rider_id", T.LongType())])

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
    ]
)

# Columns the cleaning job appends, in output order.
DURATION_TYPE = T.DecimalType(15, 2)
CLEAN_EXTRA_SCHEMA = T.StructType(
    [
        T.StructField("start_station_name_1", T.StringType()),
        T.StructField("start_station_id_1", T.StringType()),
        T.StructField("end_station_name_1", T.StringType()),
        T.StructField("end_station_id_1", T.StringType()),
        T.StructField("start_station_name_2", T.StringType()),
        T.StructField("end_station_name_2", T.StringType()),
        T.StructField("start_station_name_3", T.StringType()),
        T.StructField("end_station_name_3", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("start_hour", T.IntegerType()),
        T.StructField("end_hour", T.IntegerType()),
        T.StructField("trip_duration_minutes", DURATION_TYPE),
    ]
)
CLEAN_SCHEMA = T.StructType(list(TRIPS_SCHEMA.fields) + list(CLEAN_EXTRA_SCHEMA.fields))
CLEAN_COLUMNS: tuple[str, ...] = tuple(CLEAN_SCHEMA.fieldNames())


class SchemaMismatch(ValueError):
    """A table lacks a declared column or carries it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Fail unless ``df`` has every declared column with its declared type.

    Extra columns are allowed and pass through; nullability is not checked
    because Parquet files mark every column nullable.  Returns ``df`` with
    the declared columns first, in declared order, so later operators can
    rely on positions as well as names.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    declared = schema.fieldNames()
    extra = [c for c in df.columns if c not in set(declared)]
    return df.select(*declared, *extra)
