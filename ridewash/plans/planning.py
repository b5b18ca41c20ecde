"""Jobs for planning: stations that run empty, seasons, and where casual riders differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewash.operators.chains import shortage_chains
from ridewash.operators.member import duration_band
from ridewash.operators.rebalance import rebalancing_moves, station_gains
from ridewash.operators.shifts import demand_shifts
from ridewash.operators.timeseries import hour_index_floor, hour_start, opening_stock
from ridewash.plans.cleaning import cleaned
from ridewash.plans.cleaning_sql import CLEANED_CTE
from ridewash.plans.files import LATEST_TRIP_VERSIONS_SQL, MERGED_CLEANED_TRIPS_SQL, latest_trip_versions, merged_cleaned_trips
from ridewash.session import reliable_checkpoint
from ridewash.sources.tables import read_stations

PATTERN_COLUMNS = ["start_station_name_3", "rideable_type", "month", "day_of_week", "start_hour"]
# A pattern is common if at least one ride in this many matches it.
PATTERN_RIDES_PER_ROW = 100


def station_capacity_pressure(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hours in which more rides left a docked station than it has docks.

    Departures are counted before the directory is joined, so a busy station sends few rows.
    """
    hourly = (
        latest_trip_versions(spark, table_dir)
        .filter(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), hour_index_floor("started_at").alias("h"))
        .agg(F.count_distinct("ride_id").alias("departures"))
    )
    docks = read_stations(spark, table_dir).filter("kind = 'dock'").select("station_id", "station_name", "capacity")
    over = hourly.join(docks, "station_id").filter("departures > capacity")
    return over.select("station_id", "station_name", hour_start(F.col("h")).alias("hour_start"), "departures", "capacity")


def member_retention_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rides per rider class and calendar month, relative to the class's first month."""
    month = F.trunc(F.to_date("started_at"), "month").alias("month_start")
    rides = merged_cleaned_trips(spark, table_dir).groupBy("member_casual", month).agg(F.count("*").alias("rides"))
    first = F.first("rides").over(Window.partitionBy("member_casual").orderBy("month_start"))
    return rides.select("member_casual", "month_start", "rides", (F.col("rides") / first).alias("relative_to_first"))


def like_for_like_duration_gap(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much longer casual rides take than member rides: overall, and on the same routes.

    One row for each bike type with a casual ride.  Gaps are in minutes.
    """
    minutes = F.col("trip_duration_minutes").cast("double")
    of = lambda group, value: F.sum(F.when(F.col("member_casual") == group, value).otherwise(0))
    routes = (
        cleaned(spark, table_dir)
        .groupBy("rideable_type", "start_station_name_3", "end_station_name_3")
        .agg(of("casual", 1).alias("c"), of("casual", minutes).alias("c_min"), of("member", 1).alias("m"), of("member", minutes).alias("m_min"))
    )
    shared = F.col("m") > 0
    mean = lambda total, n: F.try_divide(F.sum(total), F.sum(n))
    excess = F.when(shared, F.col("c_min") - F.col("c") * F.try_divide("m_min", "m"))
    return (
        routes.groupBy("rideable_type")
        .agg(
            F.sum("c").alias("casual_rides"),
            F.sum(F.when(shared, F.col("c")).otherwise(0)).alias("matched_rides"),
            (mean("c_min", "c") - mean("m_min", "m")).alias("overall_gap"),
            mean(excess, F.when(shared, F.col("c"))).alias("matched_gap"),
        )
        .filter("casual_rides > 0")
    )


def casual_ride_patterns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Combinations of place, time and bike type that hold a hundredth of all rides, with their casual share.

    Attributes that a pattern leaves open are null.  A lift above 1 means that casual riders are
    over-represented.
    """
    casual = F.count_if(F.col("member_casual") == "casual").alias("casual_rides")
    # Rides are counted once by all attributes; the patterns add up these counts.
    counts = reliable_checkpoint(cleaned(spark, table_dir).groupBy(*PATTERN_COLUMNS).agg(F.count("*").alias("rides"), casual))
    all_rides, all_casual = counts.agg(F.sum("rides"), F.sum("casual_rides")).first()
    groups = counts.cube(*PATTERN_COLUMNS).agg(
        F.sum("rides").alias("rides"), F.sum("casual_rides").alias("casual_rides"), F.grouping_id().alias("open")
    )
    sets_any = F.col("open") < 2 ** len(PATTERN_COLUMNS) - 1
    common = groups.filter(sets_any & (F.col("rides") * PATTERN_RIDES_PER_ROW >= (all_rides or 0)))
    share = F.col("casual_rides") / F.col("rides")
    lift = F.try_divide(share, F.lit(all_casual / all_rides if all_rides else None).cast("double"))
    return common.select(*PATTERN_COLUMNS, "rides", "casual_rides", share.alias("casual_share"), lift.alias("lift"))


def station_opening_stock(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to get through the day.

    Uses the current version of every trip, since every ride moves a bike, whatever its quality.
    """
    stock = opening_stock(latest_trip_versions(spark, table_dir))
    return stock.join(read_stations(spark, table_dir).select("station_id", "capacity"), "station_id", "left")


def overnight_rebalancing_moves(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bikes to move between stations each night to undo the day's imbalance, with the least driving."""
    return rebalancing_moves(station_gains(latest_trip_versions(spark, table_dir), read_stations(spark, table_dir)))


def ride_chains_behind_shortages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The chains of rides that typically come before a docked station runs out of bikes or free docks."""
    return shortage_chains(latest_trip_versions(spark, table_dir), read_stations(spark, table_dir))


def station_demand_shifts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The weeks in which a station's share of all departures changed lastingly."""
    return demand_shifts(merged_cleaned_trips(spark, table_dir))


def casual_conversion_targets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Start stations ranked by casual rides that look like member rides.

    Rides are alike if they agree in bike type, start hour, weekend or not, duration band, and
    whether they end where they began.  A kind of ride is member-like if it makes up a larger part
    of all member rides than of all casual rides.
    """
    kind = ["rideable_type", "start_hour", "weekend", "duration_band", "round_trip"]
    of = lambda group: F.count_if(F.col("member_casual") == group).alias(group)
    counts = reliable_checkpoint(
        cleaned(spark, table_dir)
        .withColumns(
            {
                "weekend": F.col("day_of_week").isin("SAT", "SUN"),
                "duration_band": duration_band(),
                "round_trip": F.col("start_station_name_3") == F.col("end_station_name_3"),
            }
        )
        .groupBy("start_station_name_3", *kind)
        .agg(of("casual"), of("member"))
    )
    casual, member = counts.agg(F.sum("casual"), F.sum("member")).first()
    part = lambda group, total: F.try_divide(F.sum(group), F.lit(total or None).cast("double"))
    member_like = F.coalesce(part("member", member) > part("casual", casual), F.lit(False))
    kinds = counts.groupBy(*kind).agg(member_like.alias("member_like"))
    return (
        counts.join(kinds, kind)
        .groupBy("start_station_name_3")
        .agg(F.sum("casual").alias("casual_rides"), F.sum(F.when(F.col("member_like"), F.col("casual")).otherwise(0)).alias("member_like_rides"))
        .filter("casual_rides > 0")
        .withColumn("member_like_share", F.col("member_like_rides") / F.col("casual_rides"))
        .orderBy(F.desc("member_like_rides"), F.desc("member_like_share"), "start_station_name_3")
    )


STATION_CAPACITY_PRESSURE_SQL = f"""SELECT s.station_id, s.station_name, date_trunc('hour', t.started_at)::TIMESTAMP AS hour_start,
  count(DISTINCT t.ride_id) AS departures, s.capacity
FROM ({LATEST_TRIP_VERSIONS_SQL}) t JOIN stations s ON s.station_id = t.start_station_id AND s.kind = 'dock'
GROUP BY ALL HAVING departures > s.capacity"""

MEMBER_RETENTION_BY_MONTH_SQL = f"""WITH c AS (SELECT member_casual, date_trunc('month', started_at)::DATE AS month_start, count(*) AS rides
  FROM ({MERGED_CLEANED_TRIPS_SQL}) GROUP BY ALL)
SELECT *, rides / first_value(rides) OVER (PARTITION BY member_casual ORDER BY month_start) AS relative_to_first FROM c"""

LIKE_FOR_LIKE_DURATION_GAP_SQL = f"""WITH {CLEANED_CTE},
r AS (SELECT *, trip_duration_minutes::DOUBLE AS d FROM cleaned WHERE member_casual IN ('member', 'casual')),
m AS (SELECT rideable_type, start_station_name_3, end_station_name_3, avg(d) AS mean_member FROM r WHERE member_casual = 'member' GROUP BY ALL)
SELECT rideable_type, count(*) FILTER (WHERE member_casual = 'casual') AS casual_rides,
  count(mean_member) FILTER (WHERE member_casual = 'casual') AS matched_rides,
  avg(d) FILTER (WHERE member_casual = 'casual') - avg(d) FILTER (WHERE member_casual = 'member') AS overall_gap,
  avg(d - mean_member) FILTER (WHERE member_casual = 'casual') AS matched_gap
FROM r LEFT JOIN m USING (rideable_type, start_station_name_3, end_station_name_3)
GROUP BY rideable_type HAVING casual_rides > 0"""

CASUAL_RIDE_PATTERNS_SQL = f"""WITH {CLEANED_CTE},
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE member_casual = 'casual') / count(*) AS share FROM cleaned)
SELECT start_station_name_3, rideable_type, month, day_of_week, start_hour, count(*) AS rides,
  count(*) FILTER (WHERE member_casual = 'casual') AS casual_rides,
  count(*) FILTER (WHERE member_casual = 'casual') / count(*) AS casual_share,
  count(*) FILTER (WHERE member_casual = 'casual') / count(*) / nullif((SELECT share FROM t), 0) AS lift
FROM cleaned GROUP BY CUBE (start_station_name_3, rideable_type, month, day_of_week, start_hour)
HAVING grouping(start_station_name_3, rideable_type, month, day_of_week, start_hour) < 31 AND count(*) >= 0.01 * (SELECT n FROM t)"""


STATION_OPENING_STOCK_SQL = f"""WITH e AS (
  SELECT start_station_id AS station_id, started_at AS moment, 1 AS taken FROM ({LATEST_TRIP_VERSIONS_SQL})
  UNION ALL SELECT end_station_id, ended_at, -1 FROM ({LATEST_TRIP_VERSIONS_SQL})),
r AS (SELECT station_id, moment::DATE AS day, sum(taken) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS taken
  FROM e WHERE station_id IS NOT NULL AND moment IS NOT NULL)
SELECT r.station_id, day, greatest(max(taken), 0)::BIGINT AS bikes_needed, greatest(max(-taken), 0)::BIGINT AS docks_needed,
  any_value(capacity) AS capacity
FROM r LEFT JOIN stations s ON s.station_id = r.station_id GROUP BY ALL"""

CASUAL_CONVERSION_TARGETS_SQL = f"""WITH {CLEANED_CTE},
r AS (SELECT start_station_name_3, member_casual, (rideable_type, start_hour, day_of_week IN ('SAT', 'SUN'),
    CASE WHEN trip_duration_minutes < 5 THEN 1 WHEN trip_duration_minutes < 10 THEN 2 WHEN trip_duration_minutes < 20 THEN 3
         WHEN trip_duration_minutes < 30 THEN 4 WHEN trip_duration_minutes < 60 THEN 5 ELSE 6 END,
    start_station_name_3 = end_station_name_3) AS kind
  FROM cleaned WHERE member_casual IN ('casual', 'member')),
k AS (SELECT kind, count(*) FILTER (WHERE member_casual = 'member') / (SELECT count(*) FROM r WHERE member_casual = 'member')
    > count(*) FILTER (WHERE member_casual = 'casual') / (SELECT count(*) FROM r WHERE member_casual = 'casual') AS member_like
  FROM r GROUP BY kind)
SELECT start_station_name_3, count(*) AS casual_rides, count(*) FILTER (WHERE member_like) AS member_like_rides,
  count(*) FILTER (WHERE member_like) / count(*) AS member_like_share
FROM r JOIN k USING (kind) WHERE member_casual = 'casual' GROUP BY 1
ORDER BY member_like_rides DESC, member_like_share DESC, start_station_name_3"""


# Joins every two rides of a station by time alone.
RIDE_CHAINS_BEHIND_SHORTAGES_SQL = f"""WITH latest AS ({LATEST_TRIP_VERSIONS_SQL}),
r AS (SELECT DISTINCT ride_id, start_station_id AS a, started_at AS left_at, end_station_id AS b, ended_at AS reached_at FROM latest
  WHERE a IS NOT NULL AND b IS NOT NULL AND ended_at >= started_at),
ends AS (SELECT a AS station_id, left_at AS moment, 1 AS n FROM r UNION ALL SELECT b, reached_at, -1 FROM r),
flow AS (SELECT station_id, moment, capacity, sum(n) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS n
  FROM ends JOIN stations USING (station_id) WHERE kind = 'dock' AND capacity > 0),
s AS (SELECT station_id, 'empty' AS shortage, min(moment) AS short_at FROM flow WHERE n >= capacity GROUP BY station_id, moment::DATE
  UNION ALL SELECT station_id, 'full', min(moment) FROM flow WHERE -n >= capacity GROUP BY station_id, moment::DATE),
own AS (SELECT s.*, r.* FROM s JOIN r ON (shortage = 'empty' AND a = station_id AND left_at BETWEEN short_at - INTERVAL 2 HOUR AND short_at AND left_at::DATE = short_at::DATE)
  OR (shortage = 'full' AND b = station_id AND reached_at BETWEEN short_at - INTERVAL 2 HOUR AND short_at AND reached_at::DATE = short_at::DATE)),
c AS (SELECT station_id, shortage, short_at, [a, b] AS chain FROM own
  UNION ALL SELECT station_id, shortage, short_at, [p.a, o.a, o.b]
  FROM own o JOIN r p ON p.b = o.a AND p.ride_id <> o.ride_id AND p.reached_at BETWEEN o.left_at - INTERVAL 30 MINUTE AND o.left_at),
n AS (SELECT station_id, shortage, count(*) AS all_shortages FROM s GROUP BY ALL)
SELECT station_id, shortage, chain, count(DISTINCT short_at) AS shortages, count(DISTINCT short_at) / all_shortages AS share
FROM c JOIN n USING (station_id, shortage) GROUP BY station_id, shortage, chain, all_shortages
HAVING count(DISTINCT short_at) >= 2 AND count(DISTINCT short_at) * 5 >= all_shortages"""
