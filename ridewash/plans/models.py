"""Model jobs: rider-class prediction, station demand forecast, dockless start clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewash.operators import ml
from ridewash.plans.cleaning import cleaned
from ridewash.sources.tables import scan_trips


def member_type_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict member versus casual for held-out cleaned rides from their attributes."""
    return ml.member_type_predictions(cleaned(spark, table_dir))


def station_demand_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly departures per cleaned start station forecast for the next week."""
    return ml.demand_forecast(cleaned(spark, table_dir))


def start_point_clusters(spark: SparkSession, table_dir: str, k: int | None = None) -> DataFrame:
    """Clusters of dockless trip start points, as candidate new station locations."""
    return ml.dockless_start_clusters(scan_trips(spark, table_dir), k=k)
