"""Jobs that relate trips to the station directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewash.operators import directory, nearest
from ridewash.plans.cleaning import cleaned
from ridewash.plans.cleaning_sql import CLEANED_CTE
from ridewash.sources.tables import load_name_rules, read_stations, scan_trips


def trips_enriched_with_directory(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw trip plus the directory's kind and capacity at both ends."""
    return directory.enrich_with_directory(scan_trips(spark, table_dir), read_stations(spark, table_dir))


def trips_at_retired_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw trips that start at a station after it was retired."""
    return directory.trips_at_retired_stations(scan_trips(spark, table_dir), read_stations(spark, table_dir))


def station_id_name_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Station ids seen with several raw names, next to the directory name."""
    return directory.station_id_name_conflicts(scan_trips(spark, table_dir), read_stations(spark, table_dir))


def station_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw spellings merged into each cleaned station name."""
    return directory.station_name_variants(cleaned(spark, table_dir))


def unknown_station_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned station names that the directory does not know."""
    rules = load_name_rules(spark, table_dir)
    return directory.unknown_station_names(cleaned(spark, table_dir), read_stations(spark, table_dir), rules)


def misspelt_station_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each name that the directory doesn't know, the stations that it most likely means."""
    return directory.closest_directory_names(unknown_station_names(spark, table_dir), read_stations(spark, table_dir), load_name_rules(spark, table_dir))


def directory_position_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Directory position versus observed classic-bike start position, per station."""
    return directory.directory_position_drift(scan_trips(spark, table_dir), read_stations(spark, table_dir))


def station_observed_position(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median observed start position per cleaned start station."""
    return directory.station_observed_position(cleaned(spark, table_dir))


def nearest_station_for_unnamed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nearest directory station of every trip starting away from a named station."""
    return nearest.nearest_station_for_unnamed(scan_trips(spark, table_dir), read_stations(spark, table_dir))


_RAW = """t.ride_id, t.rideable_type, t.started_at, t.ended_at, t.start_station_name, t.start_station_id,
  t.end_station_name, t.end_station_id, t.start_lat, t.start_lng, t.end_lat, t.end_lng, t.member_casual, t.file_id"""

TRIPS_ENRICHED_WITH_DIRECTORY_SQL = f"""SELECT {_RAW}, s.kind AS start_kind, s.capacity AS start_capacity,
  e.kind AS end_kind, e.capacity AS end_capacity
FROM trips t LEFT JOIN stations s ON s.station_id = t.start_station_id
LEFT JOIN stations e ON e.station_id = t.end_station_id"""

TRIPS_AT_RETIRED_STATIONS_SQL = f"""SELECT {_RAW}, s.retired_on FROM trips t JOIN stations s ON s.station_id = t.start_station_id
WHERE s.retired_on IS NOT NULL AND CAST(t.started_at AS DATE) > s.retired_on"""

STATION_ID_NAME_CONFLICTS_SQL = """WITH p AS (
  SELECT start_station_id AS station_id, start_station_name AS name FROM trips
  WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
  UNION ALL SELECT end_station_id, end_station_name FROM trips
  WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL)
SELECT p.station_id, count(DISTINCT p.name) AS raw_names, count(*) AS trips, any_value(s.station_name) AS directory_name
FROM p LEFT JOIN stations s ON s.station_id = p.station_id
GROUP BY p.station_id HAVING count(DISTINCT p.name) >= 2"""

STATION_NAME_VARIANTS_SQL = f"""WITH {CLEANED_CTE}, p AS (
  SELECT start_station_name_3 AS name_3, start_station_name AS raw FROM cleaned
  UNION SELECT end_station_name_3, end_station_name FROM cleaned)
SELECT name_3, count(*) AS variants, list_sort(list(raw)) AS raw_names FROM p GROUP BY name_3"""

DIRECTORY_POSITION_DRIFT_SQL = """WITH o AS (
  SELECT start_station_id AS station_id, count(*) AS rides,
    quantile_cont(start_lat, 0.5) AS median_lat, quantile_cont(start_lng, 0.5) AS median_lng
  FROM trips WHERE rideable_type = 'classic_bike' AND start_lat IS NOT NULL AND start_lng IS NOT NULL
    AND start_station_id IS NOT NULL
  GROUP BY 1)
SELECT o.station_id, o.rides, o.median_lat, o.median_lng,
  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(o.median_lat - s.lat) / 2), 2)
    + cos(radians(s.lat)) * cos(radians(o.median_lat)) * pow(sin(radians(o.median_lng - s.lng) / 2), 2)))) * 1000.0 AS drift_m
FROM o JOIN stations s ON s.station_id = o.station_id"""

STATION_OBSERVED_POSITION_SQL = f"""WITH {CLEANED_CTE}
SELECT start_station_name_3, count(*) AS rides, quantile_cont(start_lat, 0.5) AS median_lat,
  quantile_cont(start_lng, 0.5) AS median_lng
FROM cleaned WHERE rideable_type = 'classic_bike' AND start_lat IS NOT NULL AND start_lng IS NOT NULL
GROUP BY 1"""

NEAREST_STATION_FOR_UNNAMED_SQL = """WITH u AS (
  SELECT ride_id, file_id, started_at, start_lat, start_lng, row_number() OVER () AS rn FROM trips
  WHERE start_station_name IS NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL),
d AS (
  SELECT u.rn, u.ride_id, u.file_id, u.started_at, s.station_id,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - u.start_lat) / 2), 2)
      + cos(radians(u.start_lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - u.start_lng) / 2), 2)))) AS km
  FROM u CROSS JOIN stations s),
r AS (SELECT *, row_number() OVER (PARTITION BY rn ORDER BY km, station_id) AS k FROM d)
SELECT ride_id, file_id, started_at, station_id AS nearest_station_id, km * 1000.0 AS distance_m FROM r WHERE k = 1"""


def _unknown_sql() -> str:
    from ridewash.plans.cleaning_sql import _first_pass, _second_pass

    return f"""WITH {CLEANED_CTE},
known AS (SELECT DISTINCT {_second_pass(_first_pass('station_name'))} AS name_3 FROM stations),
uses AS (
  SELECT start_station_name_3 AS name_3, 1 AS s, 0 AS e FROM cleaned
  UNION ALL SELECT end_station_name_3, 0, 1 FROM cleaned)
SELECT name_3, sum(s)::BIGINT AS start_uses, sum(e)::BIGINT AS end_uses FROM uses
WHERE name_3 NOT IN (SELECT name_3 FROM known) GROUP BY name_3"""


UNKNOWN_STATION_NAMES_SQL = _unknown_sql()
