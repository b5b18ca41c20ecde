"""Every job with a SQL restatement returns the same bag of rows as DuckDB."""

import pytest

from compare import assert_same_bag, duck, scale_dir
from ridewash.plans import analytics, audits, cleaning, cleaning_sql, directory, files, network, planning

ORDERED = {
    "top_start_stations",
    "top_end_stations",
    "start_station_counts",
    "raw_station_name_counts",
    "null_start_name_with_id_sample",
    "duplicate_rows",
    "casual_share_by_station",
    "top_routes",
    "casual_routes_for_offers",
    "casual_conversion_targets",
}

CASES = [
    (cleaning, cleaning_sql, name)
    for name in (
        "clean_trips",
        "clean_trips_keep_unnamed",
        "clean_trips_elapsed_duration",
        "top_start_stations",
        "top_end_stations",
        "start_station_counts",
        "trips_with_endpoints",
        "out_of_station_labels",
        "calendar_and_duration",
        "normalized_station_names",
        "normalized_names_longest_first",
        "cleaning_funnel",
        "rejected_trips_with_reason",
        "export_cleaned_by_month",
    )
]
CASES += [
    (audits, audits, name)
    for name in (
        "duplicate_rows",
        "null_counts_per_column",
        "rows_with_nulls_count",
        "null_start_name_with_id_sample",
        "docked_bike_count",
        "affixed_name_count",
        "non_service_trip_count",
        "short_trip_count",
        "null_pattern_profile",
        "category_value_profile",
        "timestamp_anomaly_counts",
        "raw_station_name_counts",
        "exact_duplicate_removal",
        "ride_id_conflicts",
        "service_station_usage",
        "raw_audit_summary",
    )
]
CASES += [
    (analytics, analytics, name)
    for name in (
        "rides_by_member_weekday",
        "rides_by_member_month",
        "rides_by_member_hour",
        "duration_stats_by_member",
        "bike_type_by_member",
        "weekend_weekday_by_member",
        "round_trip_share_by_member",
        "trip_distance_by_member",
        "top_stations_by_member_type",
        "casual_share_by_station",
        "top_routes",
        "station_daily_departures",
        "station_daily_net_flow",
        "daily_ride_counts_rolling",
        "bikes_in_use_by_hour",
        "daily_count_anomalies",
        "peak_hour_by_station",
        "duration_buckets_by_member",
        "rides_by_member_weekday_hour",
        "casual_routes_for_offers",
    )
]
CASES += [
    (directory, directory, name)
    for name in (
        "trips_enriched_with_directory",
        "trips_at_retired_stations",
        "station_id_name_conflicts",
        "station_name_variants",
        "unknown_station_names",
        "directory_position_drift",
        "station_observed_position",
        "nearest_station_for_unnamed",
    )
]
CASES += [
    (files, files, name)
    for name in (
        "load_trip_files",
        "file_row_count_check",
        "late_rows_by_file",
        "latest_trip_versions",
        "merged_cleaned_trips",
        "file_ingest_log",
        "merge_files_into_cleaned",
        "load_trip_files_into_work_folder",
        "trip_change_log",
        "trip_version_history",
        "monthly_rides_as_published",
    )
]
CASES += [(network, network, "station_name_components")]
CASES += [
    (planning, planning, name)
    for name in (
        "station_capacity_pressure",
        "member_retention_by_month",
        "like_for_like_duration_gap",
        "casual_ride_patterns",
        "station_opening_stock",
        "casual_conversion_targets",
    )
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("jobs,sqls,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, scale, jobs, sqls, name):
    table_dir = scale_dir(scale)
    sql = getattr(sqls, name.upper() + "_SQL")
    assert_same_bag(getattr(jobs, name)(spark, table_dir), duck(table_dir), sql, ordered=name in ORDERED)
