"""Approximate summaries and the stratified sample of cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewash.operators import approx
from ridewash.plans.cleaning import cleaned


def approx_distinct_stations_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct start stations used in each month (HyperLogLog++, 1% RSD)."""
    return approx.approx_distinct_by(cleaned(spark, table_dir), "month", "start_station_name_3", 0.01, "distinct_start_stations")


def approx_duration_quantiles_by_member(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate duration percentiles (25, 50, 75, 90, 99) per rider class."""
    return approx.approx_quantiles_by(cleaned(spark, table_dir), "member_casual", "trip_duration_minutes")


def approx_median_duration_by_station(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact rides and approximate median duration per start station."""
    return approx.approx_median_by(cleaned(spark, table_dir), "start_station_name_3", "trip_duration_minutes")


def approx_top_routes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Routes carrying at least half a percent of cleaned rides."""
    return approx.heavy_hitters(cleaned(spark, table_dir), ["start_station_name_3", "end_station_name_3"], 0.005)


def stratified_trip_sample(spark: SparkSession, table_dir: str, seed: int = 42) -> DataFrame:
    """A one-percent sample of cleaned trips, drawn within each rider class."""
    return approx.stratified_sample(cleaned(spark, table_dir), "member_casual", 0.01, seed=seed)
