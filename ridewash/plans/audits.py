"""Data-quality audit jobs over the raw trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.operators import audit
from ridewash.operators import rank
from ridewash.plans.steps import pre_duration_kept, raw_duration
from ridewash.schema import TRIP_COLUMNS
from ridewash.sources.tables import load_name_rules, scan_trips


def duplicate_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trip records seen more than once with identical trip columns; removes nothing."""
    return audit.find_duplicate_rows(scan_trips(spark, table_dir))


def null_counts_per_column(spark: SparkSession, table_dir: str) -> DataFrame:
    """NULLs in each of the thirteen trip columns."""
    return audit.null_profile(scan_trips(spark, table_dir))


def rows_with_nulls_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips missing a station name, a station id or an end coordinate."""
    return audit.count_where(scan_trips(spark, table_dir), audit.any_null())


def null_start_name_with_id_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """Up to ten trips with no start name but a start id."""
    return audit.sample_null_pattern(scan_trips(spark, table_dir))


def docked_bike_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips made on docked bikes."""
    return audit.count_where(scan_trips(spark, table_dir), audit.is_category())


def affixed_name_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips with a raw station name that a first-pass rule would change."""
    rules = load_name_rules(spark, table_dir)
    return audit.count_where(scan_trips(spark, table_dir), audit.has_affix(rules))


def non_service_trip_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips that start or end at a testing, repair or vaccination station."""
    rules = load_name_rules(spark, table_dir)
    return audit.count_where(scan_trips(spark, table_dir), audit.at_service_station(rules))


def short_trip_predicate(rules):
    """Raw rows that pass the pre-duration cleaning filters and last under one minute."""
    return F.coalesce(pre_duration_kept(rules) & (raw_duration() < F.lit(1).cast("decimal(15,2)")), F.lit(False))


def short_trip_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips surviving the first cleaning filters whose duration is under one minute."""
    rules = load_name_rules(spark, table_dir)
    return audit.count_where(scan_trips(spark, table_dir), short_trip_predicate(rules))


def null_pattern_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which combinations of missing name, id and coordinates occur at each end."""
    return audit.null_pattern_profile(scan_trips(spark, table_dir))


def category_value_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every bike-type and rider-class value with its frequency."""
    return audit.category_value_profile(scan_trips(spark, table_dir))


def timestamp_anomaly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips with missing, reversed, one-minute, midnight-crossing or multi-day times."""
    return audit.timestamp_anomaly_counts(scan_trips(spark, table_dir))


def raw_station_name_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct raw start name with its count, to inspect spellings by hand."""
    return rank.station_counts(scan_trips(spark, table_dir), "start_station_name")


def exact_duplicate_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each distinct delivered row once."""
    return audit.exact_duplicate_removal(scan_trips(spark, table_dir))


def ride_id_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ride ids delivered with conflicting contents."""
    return audit.ride_id_conflicts(scan_trips(spark, table_dir))


def service_station_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per service station and rider class, at each end."""
    rules = load_name_rules(spark, table_dir)
    return audit.service_station_usage(scan_trips(spark, table_dir), rules)


def raw_audit_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-row quality report over the raw trips.

    All counts but that of duplicate groups come from one scan without a shuffle of trips.
    """
    rules = load_name_rules(spark, table_dir)
    trips = scan_trips(spark, table_dir)
    preds = {
        "rows_with_nulls": audit.any_null(),
        "docked_bike_rows": audit.is_category(),
        "affixed_name_rows": audit.has_affix(rules),
        "non_service_rows": audit.at_service_station(rules),
        "short_trips": short_trip_predicate(rules),
        "null_start_name_with_id": audit.null_with_present(),
    }
    duplicate_groups = audit.find_duplicate_rows(trips).agg(F.count("*")).scalar()
    counts = trips.agg(F.count("*").alias("total_rows"), *[F.count_if(p).alias(k) for k, p in preds.items()])
    return counts.select("total_rows", duplicate_groups.alias("duplicate_groups"), *preds)


_COLS13 = ", ".join(TRIP_COLUMNS)
_NAMES = ("start_station_name", "end_station_name")


def _affix_sql(col: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM name_rules f WHERE f.stage = 'first_pass' AND "
        f"((f.kind = 'suffix' AND ends_with({col}, f.literal)) OR (f.kind = 'prefix' AND starts_with({col}, f.literal))))"
    )


def _service_sql(col: str) -> str:
    return f"EXISTS (SELECT 1 FROM name_rules x WHERE x.stage = 'exclude' AND ends_with({col}, x.literal))"


DUPLICATE_ROWS_SQL = f"""SELECT {_COLS13}, count(*) AS count FROM trips GROUP BY ALL HAVING count(*) > 1
ORDER BY {", ".join(c + " ASC NULLS LAST" for c in TRIP_COLUMNS)}"""

NULL_COUNTS_PER_COLUMN_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_count" for c in TRIP_COLUMNS
) + " FROM trips"

ROWS_WITH_NULLS_COUNT_SQL = """SELECT count(*) AS count FROM trips WHERE start_station_name IS NULL
  OR start_station_id IS NULL OR end_station_name IS NULL OR end_station_id IS NULL
  OR end_lat IS NULL OR end_lng IS NULL"""

NULL_START_NAME_WITH_ID_SAMPLE_SQL = """SELECT * FROM trips
WHERE start_station_name IS NULL AND start_station_id IS NOT NULL
ORDER BY ride_id NULLS LAST, rideable_type NULLS LAST, started_at NULLS LAST, ended_at NULLS LAST,
  start_station_name NULLS LAST, start_station_id NULLS LAST, end_station_name NULLS LAST,
  end_station_id NULLS LAST, start_lat NULLS LAST, start_lng NULLS LAST, end_lat NULLS LAST,
  end_lng NULLS LAST, member_casual NULLS LAST, file_id NULLS LAST
LIMIT 10"""

DOCKED_BIKE_COUNT_SQL = "SELECT count(*) AS count FROM trips WHERE rideable_type = 'docked_bike'"

AFFIXED_NAME_COUNT_SQL = (
    f"SELECT count(*) AS count FROM trips WHERE {_affix_sql('start_station_name')} OR {_affix_sql('end_station_name')}"
)

NON_SERVICE_TRIP_COUNT_SQL = (
    f"SELECT count(*) AS count FROM trips WHERE {_service_sql('start_station_name')} OR {_service_sql('end_station_name')}"
)


def _short_sql() -> str:
    from ridewash.plans.cleaning_sql import CLOCK_DURATION_SQL

    return f"""SELECT count(*) AS count FROM trips
WHERE (start_station_name IS NOT NULL OR start_station_id IS NOT NULL OR (start_lat IS NOT NULL AND start_lng IS NOT NULL))
  AND (end_station_name IS NOT NULL OR end_station_id IS NOT NULL OR (end_lat IS NOT NULL AND end_lng IS NOT NULL))
  AND rideable_type <> 'docked_bike'
  AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
  AND NOT {_service_sql('start_station_name')} AND NOT {_service_sql('end_station_name')}
  AND {CLOCK_DURATION_SQL} < 1"""


SHORT_TRIP_COUNT_SQL = _short_sql()

NULL_PATTERN_PROFILE_SQL = """SELECT start_station_name IS NULL AS start_name_null, start_station_id IS NULL AS start_id_null,
  (start_lat IS NULL OR start_lng IS NULL) AS start_coords_null, end_station_name IS NULL AS end_name_null,
  end_station_id IS NULL AS end_id_null, (end_lat IS NULL OR end_lng IS NULL) AS end_coords_null,
  count(*) AS rows
FROM trips GROUP BY ALL"""

CATEGORY_VALUE_PROFILE_SQL = """SELECT 'rideable_type' AS column_name, rideable_type AS value, count(*) AS rows FROM trips GROUP BY ALL
UNION ALL SELECT 'member_casual', member_casual, count(*) FROM trips GROUP BY ALL"""

TIMESTAMP_ANOMALY_COUNTS_SQL = """SELECT
  count(*) FILTER (WHERE ended_at IS NULL) AS null_ended_at,
  count(*) FILTER (WHERE ended_at < started_at) AS ends_before_start,
  count(*) FILTER (WHERE epoch_us(ended_at) - epoch_us(started_at) = 60000000) AS exactly_one_minute,
  count(*) FILTER (WHERE CAST(ended_at AS DATE) > CAST(started_at AS DATE)
                   AND epoch_us(ended_at) - epoch_us(started_at) < 86400000000) AS crosses_midnight,
  count(*) FILTER (WHERE epoch_us(ended_at) - epoch_us(started_at) >= 86400000000) AS over_one_day
FROM trips"""

RAW_STATION_NAME_COUNTS_SQL = """SELECT start_station_name, count(start_station_name) AS count_station FROM trips
GROUP BY 1 ORDER BY count_station DESC, start_station_name ASC NULLS LAST"""

EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM trips"

RIDE_ID_CONFLICTS_SQL = f"""WITH v AS (SELECT ride_id, count(*) AS versions FROM (SELECT DISTINCT {_COLS13} FROM trips) GROUP BY ride_id)
SELECT v.ride_id, v.versions, r.rows, r.files FROM v
JOIN (SELECT ride_id, count(*) AS rows, count(DISTINCT file_id) AS files FROM trips GROUP BY ride_id) r USING (ride_id)
WHERE v.versions >= 2"""

SERVICE_STATION_USAGE_SQL = f"""WITH e AS (
  SELECT start_station_name AS station_name, member_casual, 1 AS is_start FROM trips WHERE {_service_sql('start_station_name')}
  UNION ALL
  SELECT end_station_name, member_casual, 0 FROM trips WHERE {_service_sql('end_station_name')}
)
SELECT station_name, member_casual, count(*) FILTER (WHERE is_start = 1) AS start_trips,
  count(*) FILTER (WHERE is_start = 0) AS end_trips
FROM e GROUP BY ALL"""

RAW_AUDIT_SUMMARY_SQL = f"""SELECT
  (SELECT count(*) FROM trips) AS total_rows,
  (SELECT count(*) FROM (SELECT {_COLS13} FROM trips GROUP BY ALL HAVING count(*) > 1)) AS duplicate_groups,
  ({ROWS_WITH_NULLS_COUNT_SQL}) AS rows_with_nulls,
  ({DOCKED_BIKE_COUNT_SQL}) AS docked_bike_rows,
  ({AFFIXED_NAME_COUNT_SQL}) AS affixed_name_rows,
  ({NON_SERVICE_TRIP_COUNT_SQL}) AS non_service_rows,
  ({SHORT_TRIP_COUNT_SQL}) AS short_trips,
  (SELECT count(*) FROM trips WHERE start_station_name IS NULL AND start_station_id IS NOT NULL) AS null_start_name_with_id"""
