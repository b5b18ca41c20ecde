"""Plain SQL statements of the cleaning job, for DuckDB over the same tables.

They restate the job's rules independently of the Spark code, as a check:
tests register the tables as views under their names and compare results.
The building blocks below are SQL fragments shared by several statements.
"""

# Microseconds since midnight of a timestamp (DuckDB's microsecond() holds
# the seconds and their fraction).
_MOD_START = "(hour(started_at) * 3600000000::BIGINT + minute(started_at) * 60000000::BIGINT + microsecond(started_at))"
_MOD_END = "(hour(ended_at) * 3600000000::BIGINT + minute(ended_at) * 60000000::BIGINT + microsecond(ended_at))"
_CLOCK_MICROS = f"({_MOD_END} - {_MOD_START})"
_ELAPSED_MICROS = "(epoch_us(ended_at) - epoch_us(started_at))"


def _minutes(micros: str) -> str:
    """Micros to decimal(15,2) minutes, half away from zero, in integer arithmetic."""
    return (
        f"CAST(CAST(sign({micros}) * ((abs({micros}) + 300000) // 600000) AS DECIMAL(15,0)) * 0.01 "
        "AS DECIMAL(15,2))"
    )


CLOCK_DURATION_SQL = _minutes(_CLOCK_MICROS)
ELAPSED_DURATION_SQL = _minutes(_ELAPSED_MICROS)

_ENDPOINTS = (
    "(start_station_name IS NOT NULL OR start_station_id IS NOT NULL "
    "OR (start_lat IS NOT NULL AND start_lng IS NOT NULL)) "
    "AND (end_station_name IS NOT NULL OR end_station_id IS NOT NULL "
    "OR (end_lat IS NOT NULL AND end_lng IS NOT NULL))"
)


def _is_service(col: str) -> str:
    return f"EXISTS (SELECT 1 FROM name_rules x WHERE x.stage = 'exclude' AND ends_with({col}, x.literal))"


def _first_pass(col: str, longest_first: bool = False) -> str:
    order = (
        "CASE WHEN f.kind = 'suffix' THEN 0 ELSE 1 END, CASE WHEN f.kind = 'suffix' THEN -length(f.literal) ELSE 0 END, f.rule_no"
        if longest_first
        else "f.rule_no"
    )
    return (
        "coalesce((SELECT CASE WHEN f.kind = 'suffix' "
        f"THEN left({col}, length({col}) - length(f.literal)) "
        f"ELSE substr({col}, length(f.literal) + 1) END "
        "FROM name_rules f WHERE f.stage = 'first_pass' AND "
        f"((f.kind = 'suffix' AND ends_with({col}, f.literal)) OR (f.kind = 'prefix' AND starts_with({col}, f.literal))) "
        f"ORDER BY {order} LIMIT 1), {col})"
    )


def _first_pass_rule(col: str, longest_first: bool = False) -> str:
    order = (
        "CASE WHEN f.kind = 'suffix' THEN 0 ELSE 1 END, CASE WHEN f.kind = 'suffix' THEN -length(f.literal) ELSE 0 END, f.rule_no"
        if longest_first
        else "f.rule_no"
    )
    return (
        "(SELECT CAST(f.rule_no AS INTEGER) FROM name_rules f WHERE f.stage = 'first_pass' AND "
        f"((f.kind = 'suffix' AND ends_with({col}, f.literal)) OR (f.kind = 'prefix' AND starts_with({col}, f.literal))) "
        f"ORDER BY {order} LIMIT 1)"
    )


def _second_pass(col: str) -> str:
    return (
        "coalesce((SELECT substr({c}, length(s.literal) + 1) FROM name_rules s WHERE s.stage = 'second_pass' "
        "AND starts_with({c}, s.literal) ORDER BY s.rule_no LIMIT 1), {c})"
    ).format(c=col)


_CALENDAR = (
    "['SUN','MON','TUES','WED','THURS','FRI','SAT'][dayofweek(started_at) + 1] AS day_of_week, "
    "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'][month(started_at)] AS month, "
    "CAST(hour(started_at) AS INTEGER) AS start_hour, CAST(hour(ended_at) AS INTEGER) AS end_hour"
)


def cleaned_cte(keep_unnamed: bool = False, basis: str = "clock", longest_first: bool = False) -> str:
    """SQL body of the cleaned trips relation (without the ``WITH`` keyword)."""
    if keep_unnamed:
        names = (
            f"(start_station_name IS NULL OR NOT {_is_service('start_station_name')}) "
            f"AND (end_station_name IS NULL OR NOT {_is_service('end_station_name')})"
        )
    else:
        names = (
            "start_station_name IS NOT NULL AND end_station_name IS NOT NULL "
            f"AND NOT {_is_service('start_station_name')} AND NOT {_is_service('end_station_name')}"
        )
    duration = CLOCK_DURATION_SQL if basis == "clock" else ELAPSED_DURATION_SQL
    return f"""
cleaned_1 AS (
  SELECT t.*,
    coalesce(start_station_name, 'Out Of Station') AS start_station_name_1,
    coalesce(start_station_id, 'Out Of Station') AS start_station_id_1,
    coalesce(end_station_name, 'Out Of Station') AS end_station_name_1,
    coalesce(end_station_id, 'Out Of Station') AS end_station_id_1
  FROM trips t
  WHERE {_ENDPOINTS} AND rideable_type <> 'docked_bike' AND {names}
),
cleaned_2 AS (
  SELECT *, {_first_pass('start_station_name_1', longest_first)} AS start_station_name_2,
            {_first_pass('end_station_name_1', longest_first)} AS end_station_name_2
  FROM cleaned_1
),
cleaned_3 AS (
  SELECT *, {_second_pass('start_station_name_2')} AS start_station_name_3,
            {_second_pass('end_station_name_2')} AS end_station_name_3,
            {_CALENDAR}, {duration} AS trip_duration_minutes
  FROM cleaned_2
),
cleaned AS (SELECT * FROM cleaned_3 WHERE trip_duration_minutes > 1)
"""


CLEANED_CTE = cleaned_cte()

CLEAN_TRIPS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"
CLEAN_TRIPS_KEEP_UNNAMED_SQL = f"WITH {cleaned_cte(keep_unnamed=True)} SELECT * FROM cleaned"
CLEAN_TRIPS_ELAPSED_DURATION_SQL = f"WITH {cleaned_cte(basis='elapsed')} SELECT * FROM cleaned"

TOP_START_STATIONS_SQL = f"""WITH {CLEANED_CTE}
SELECT start_station_name_3, count(*) AS count_station FROM cleaned
GROUP BY 1 ORDER BY count_station DESC, start_station_name_3 LIMIT 10"""

TOP_END_STATIONS_SQL = f"""WITH {CLEANED_CTE}
SELECT end_station_name_3, count(*) AS count_station FROM cleaned
GROUP BY 1 ORDER BY count_station DESC, end_station_name_3 LIMIT 10"""

START_STATION_COUNTS_SQL = f"""WITH {CLEANED_CTE}
SELECT start_station_name_3, count(*) AS count_station FROM cleaned
GROUP BY 1 ORDER BY count_station DESC, start_station_name_3"""

TRIPS_WITH_ENDPOINTS_SQL = f"SELECT * FROM trips WHERE {_ENDPOINTS}"

OUT_OF_STATION_LABELS_SQL = """SELECT *,
  coalesce(start_station_name, 'Out Of Station') AS start_station_name_1,
  coalesce(start_station_id, 'Out Of Station') AS start_station_id_1,
  coalesce(end_station_name, 'Out Of Station') AS end_station_name_1,
  coalesce(end_station_id, 'Out Of Station') AS end_station_id_1
FROM trips"""

CALENDAR_AND_DURATION_SQL = f"SELECT *, {_CALENDAR}, {CLOCK_DURATION_SQL} AS trip_duration_minutes FROM trips"


def _normalized_names_sql(longest_first: bool) -> str:
    return f"""WITH names AS (
  SELECT start_station_name AS raw_name FROM trips WHERE start_station_name IS NOT NULL
  UNION SELECT end_station_name FROM trips WHERE end_station_name IS NOT NULL
), n2 AS (
  SELECT raw_name, {_first_pass('raw_name', longest_first)} AS name_2,
         {_first_pass_rule('raw_name', longest_first)} AS rule_no FROM names
)
SELECT raw_name, name_2, {_second_pass('name_2')} AS name_3, rule_no FROM n2"""


NORMALIZED_STATION_NAMES_SQL = _normalized_names_sql(False)
NORMALIZED_NAMES_LONGEST_FIRST_SQL = _normalized_names_sql(True)

CLEANING_FUNNEL_SQL = f"""WITH {cleaned_cte()},
s1 AS (SELECT * FROM trips WHERE {_ENDPOINTS}),
s2 AS (SELECT * FROM s1 WHERE rideable_type <> 'docked_bike'),
s3 AS (SELECT * FROM s2 WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
       AND NOT {_is_service('start_station_name')} AND NOT {_is_service('end_station_name')})
SELECT 0 AS stage_no, 'input' AS stage, (SELECT count(*) FROM trips) AS rows
UNION ALL SELECT 1, 'endpoints', (SELECT count(*) FROM s1)
UNION ALL SELECT 2, 'bike_type', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'station_names', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'duration', (SELECT count(*) FROM cleaned)"""

REJECTED_TRIPS_WITH_REASON_SQL = f"""SELECT ride_id, rideable_type, started_at, ended_at, start_station_name,
  start_station_id, end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
  member_casual, file_id,
  CASE WHEN NOT ({_ENDPOINTS}) THEN 'no_endpoint'
       WHEN rideable_type IS NULL OR rideable_type = 'docked_bike' THEN 'bike_type'
       WHEN start_station_name IS NULL OR end_station_name IS NULL
            OR {_is_service('start_station_name')} OR {_is_service('end_station_name')} THEN 'station_name'
       WHEN {CLOCK_DURATION_SQL} IS NULL OR {CLOCK_DURATION_SQL} <= 1 THEN 'duration'
  END AS reason
FROM trips
WHERE NOT (coalesce(({_ENDPOINTS}) AND rideable_type <> 'docked_bike'
  AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
  AND NOT {_is_service('start_station_name')} AND NOT {_is_service('end_station_name')}
  AND {CLOCK_DURATION_SQL} > 1, false))"""

EXPORT_CLEANED_BY_MONTH_SQL = f"WITH {CLEANED_CTE} SELECT *, strftime(started_at, '%Y-%m') AS start_month FROM cleaned"
