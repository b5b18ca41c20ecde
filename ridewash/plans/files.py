"""Jobs over delivered trip files: lineage, row-count checks, late rows, latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewash.operators import changes, versions
from ridewash.plans.cleaning_sql import cleaned_cte
from ridewash.plans.steps import clean_trips as run_clean, kept
from ridewash.schema import TRIP_COLUMNS, TRIPS_SCHEMA
from ridewash.session import work_path
from ridewash.sources.ride_tables import TripChangeLog, TripHistory
from ridewash.sources.tables import check_files, load_name_rules, read_trip_files, scan_trips, table_path
from ridewash.sources.writers import write_version


def load_trip_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every delivered trip row, tagged with its file's name and publication time."""
    return versions.tag_with_file(scan_trips(spark, table_dir), read_trip_files(spark, table_dir))


def file_row_count_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each delivered file's actual row count against its declared count."""
    return versions.file_row_count_check(scan_trips(spark, table_dir), read_trip_files(spark, table_dir))


def late_rows_by_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per file that started outside the file's period."""
    return versions.late_rows_by_file(scan_trips(spark, table_dir), read_trip_files(spark, table_dir))


def latest_trip_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of every trip, from the latest file that carries it."""
    return versions.latest_versions(scan_trips(spark, table_dir), read_trip_files(spark, table_dir))


def merged_cleaned_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned table kept current by ride id: cleaning applied to the latest versions.

    This is the state that upserting every file in delivery order reaches;
    ``ridewash.sources.merge`` maintains it incrementally.
    """
    return run_clean(latest_trip_versions(spark, table_dir), load_name_rules(spark, table_dir))


def file_ingest_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivered file: rows received and rows that pass cleaning."""
    rules = load_name_rules(spark, table_dir)
    return versions.file_ingest_counts(scan_trips(spark, table_dir), read_trip_files(spark, table_dir), kept(rules))


def trip_change_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log which rides each delivered file adds, corrects or repeats, into a table in the work folder."""
    log = TripChangeLog(spark, work_path(spark, "change-log"))
    log.append(scan_trips(spark, table_dir), read_trip_files(spark, table_dir))
    return log.read()


def trip_version_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every version of each ride with the period in which it was current, as a table in the work folder."""
    history = TripHistory(spark, work_path(spark, "trip-history"))
    history.append(scan_trips(spark, table_dir), read_trip_files(spark, table_dir))
    return history.read()


def monthly_rides_as_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each month's cleaned ride count after every delivered file that moved it."""
    trips, files = scan_trips(spark, table_dir), read_trip_files(spark, table_dir)
    return changes.monthly_rides_as_published(trips, files, load_name_rules(spark, table_dir))


_RAW = """t.ride_id, t.rideable_type, t.started_at, t.ended_at, t.start_station_name, t.start_station_id,
  t.end_station_name, t.end_station_id, t.start_lat, t.start_lng, t.end_lat, t.end_lng, t.member_casual, t.file_id"""

LOAD_TRIP_FILES_SQL = f"SELECT {_RAW}, f.file_name, f.published_at FROM trips t LEFT JOIN trip_files f USING (file_id)"

FILE_ROW_COUNT_CHECK_SQL = """SELECT f.file_id, f.file_name, f.declared_rows, coalesce(c.n, 0) AS actual_rows,
  CASE WHEN f.declared_rows IS NULL THEN 'undeclared' WHEN f.declared_rows = coalesce(c.n, 0) THEN 'match'
       ELSE 'mismatch' END AS status
FROM trip_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM trips GROUP BY 1) c USING (file_id)"""

LATE_ROWS_BY_FILE_SQL = """SELECT t.file_id, count(*) AS rows,
  CASE WHEN any_value(f.file_id) IS NULL THEN NULL ELSE count(*) FILTER (WHERE t.started_at < f.period_start) END AS late_rows,
  CASE WHEN any_value(f.file_id) IS NULL THEN NULL ELSE count(*) FILTER (WHERE t.started_at >= f.period_end) END AS early_rows
FROM trips t LEFT JOIN trip_files f USING (file_id) GROUP BY t.file_id"""

_LATEST = f"""latest_file AS (
  SELECT t.ride_id, arg_max(t.file_id, (f.published_at IS NOT NULL, f.published_at, t.file_id)) AS file_id
  FROM trips t LEFT JOIN trip_files f USING (file_id) GROUP BY t.ride_id),
latest AS (SELECT DISTINCT {_RAW} FROM trips t JOIN latest_file l ON l.ride_id = t.ride_id AND l.file_id = t.file_id)"""

LATEST_TRIP_VERSIONS_SQL = f"WITH {_LATEST} SELECT * FROM latest"

MERGED_CLEANED_TRIPS_SQL = "WITH " + _LATEST + "," + cleaned_cte().replace("FROM trips t", "FROM latest t") + " SELECT * FROM cleaned"

FILE_INGEST_LOG_SQL = "WITH " + cleaned_cte() + """
SELECT t.file_id, any_value(f.file_name) AS file_name, any_value(f.published_at) AS published_at, count(*) AS rows,
  (SELECT count(*) FROM cleaned c WHERE c.file_id = t.file_id) AS cleaned_rows
FROM trips t LEFT JOIN trip_files f USING (file_id) GROUP BY t.file_id"""


def load_trip_files_incrementally(spark: SparkSession, table_dir: str, root: str) -> DataFrame:
    """Load the delivered trips into a raw table under ``root`` and return the tagged rows.

    Reruns with the same ``root`` load only files that are not yet loaded.  Files whose row count
    differs from the declared one are listed in a report under ``<root>/row_count_reports``.
    """
    from ridewash.sources.loader import TripFileLoader

    loader = TripFileLoader(spark, root)
    files = read_trip_files(spark, table_dir)
    check_files(spark, table_path(table_dir, "trips"), TRIPS_SCHEMA, "trips")
    loader.load(scan_trips(spark, table_dir))
    write_version(loader.row_count_report(files), f"{loader.root}/row_count_reports")
    return loader.tagged(files)


def load_trip_files_into_work_folder(spark: SparkSession, table_dir: str) -> DataFrame:
    """``load_trip_files_incrementally`` into a fresh folder under the checkpoint root."""
    return load_trip_files_incrementally(spark, table_dir, work_path(spark, "raw_trips"))


def merge_files_into_cleaned(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Upsert all unmerged delivered files into the cleaned table under ``root`` and return it."""
    from ridewash.sources.merge import CleanedTableMerger

    merger = CleanedTableMerger(spark, root or work_path(spark, "merged_cleaned"), load_name_rules(spark, table_dir))
    merger.merge(scan_trips(spark, table_dir), read_trip_files(spark, table_dir))
    return merger.current()


LOAD_TRIP_FILES_INTO_WORK_FOLDER_SQL = LOAD_TRIP_FILES_SQL
MERGE_FILES_INTO_CLEANED_SQL = MERGED_CLEANED_TRIPS_SQL

_VALUE_SETS = ", ".join(f"list_sort(list(DISTINCT {{'v': {c}}})) AS {c}_set" for c in TRIP_COLUMNS)
_SETS_DIFFER = ", ".join(f"CASE WHEN {c}_set IS DISTINCT FROM lag({c}_set) OVER w THEN '{c}' END" for c in TRIP_COLUMNS)

TRIP_CHANGE_LOG_SQL = f"""WITH v AS (
  SELECT ride_id, file_id, any_value(published_at) AS published_at, {_VALUE_SETS},
    list_sort(list(DISTINCT {{{", ".join(f"'{c}': {c}" for c in TRIP_COLUMNS)}}})) AS row_set
  FROM trips LEFT JOIN trip_files USING (file_id) GROUP BY ride_id, file_id),
c AS (SELECT file_id, ride_id, lag(file_id) OVER w AS previous_file_id, row_set IS DISTINCT FROM lag(row_set) OVER w AS differs,
    list_filter([{_SETS_DIFFER}], lambda x: x IS NOT NULL) AS names
  FROM v WINDOW w AS (PARTITION BY ride_id ORDER BY published_at NULLS FIRST, file_id))
SELECT file_id, ride_id, previous_file_id,
  CASE WHEN previous_file_id IS NULL THEN 'new' WHEN differs THEN 'corrected' ELSE 'repeated' END AS change,
  CASE WHEN previous_file_id IS NULL THEN [] ELSE names END AS changed_columns
FROM c"""

# Finds the latest version of every ride anew for each file.
MONTHLY_RIDES_AS_PUBLISHED_SQL = f"""WITH {cleaned_cte()},
f AS (SELECT file_id, published_at, row_number() OVER (ORDER BY published_at NULLS FIRST, file_id) AS k
  FROM (SELECT DISTINCT file_id FROM trips) LEFT JOIN trip_files USING (file_id)),
c AS (SELECT ride_id, k, date_trunc('month', started_at)::DATE AS month_start, count(*) AS n
  FROM (SELECT DISTINCT * FROM cleaned) JOIN f USING (file_id) GROUP BY ALL),
carried AS (SELECT DISTINCT ride_id, k FROM trips JOIN f USING (file_id)),
state AS (SELECT f.k, ride_id, max(carried.k) AS latest FROM f JOIN carried ON carried.k <= f.k GROUP BY ALL),
counts AS (SELECT state.k, month_start, sum(n) AS rides FROM state JOIN c ON c.ride_id = state.ride_id AND c.k = latest GROUP BY ALL),
grid AS (SELECT f.*, m.month_start, coalesce(rides, 0)::BIGINT AS rides
  FROM f CROSS JOIN (SELECT DISTINCT month_start FROM c) m LEFT JOIN counts ON counts.k = f.k AND counts.month_start = m.month_start)
SELECT file_id, published_at, month_start, rides,
  (rides - coalesce(lag(rides) OVER (PARTITION BY month_start ORDER BY k), 0))::BIGINT AS change
FROM grid QUALIFY change <> 0"""

TRIP_VERSION_HISTORY_SQL = f"""WITH v AS (
  SELECT ride_id, file_id, published_at AS valid_from, lead(published_at) OVER w AS valid_to, lead(file_id) OVER w AS next_file_id
  FROM (SELECT DISTINCT ride_id, file_id, published_at FROM trips LEFT JOIN trip_files USING (file_id))
  WINDOW w AS (PARTITION BY ride_id ORDER BY published_at NULLS FIRST, file_id))
SELECT DISTINCT {_RAW}, v.valid_from, v.valid_to FROM trips t JOIN v ON v.ride_id = t.ride_id AND v.file_id = t.file_id
WHERE next_file_id IS NULL OR valid_from IS DISTINCT FROM valid_to"""
