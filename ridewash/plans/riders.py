"""Jobs on riders: activity in any period, the way to membership, and the weather's effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.operators import riders
from ridewash.operators.weather import response_to_weather
from ridewash.plans.files import LATEST_TRIP_VERSIONS_SQL, latest_trip_versions
from ridewash.session import stored
from ridewash.sources.tables import read_rider_accounts, read_weather

PERIOD_DAYS = 30


def active_riders_any_period(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated riders and start stations active in the 30 days up to each day with a ride.

    A table of daily summaries is stored first; every period is answered from it.
    """
    activity = stored(riders.daily_activity(latest_trip_versions(spark, table_dir), read_rider_accounts(spark, table_dir)), "daily-activity")
    periods = activity.select(F.date_sub("day", PERIOD_DAYS - 1).alias("first_day"), F.col("day").alias("last_day"))
    active = riders.active_in_periods(activity, periods)
    return active.select(F.col("last_day").alias("day"), "active_riders", "start_stations")


def casual_to_member_conversion(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many casual riders become members, how soon and after how many rides, by first month."""
    return riders.conversion_by_month(latest_trip_versions(spark, table_dir), read_rider_accounts(spark, table_dir))


def rider_conversion_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely each casual rider is to become a member within 90 days."""
    return riders.conversion_scores(latest_trip_versions(spark, table_dir), read_rider_accounts(spark, table_dir))


def ride_response_to_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    """How rain and temperature change the rides of members and casual riders."""
    return response_to_weather(latest_trip_versions(spark, table_dir), read_weather(spark, table_dir))


_RIDES = f"latest AS ({LATEST_TRIP_VERSIONS_SQL})"

ACTIVE_RIDERS_EXACT_SQL = f"""WITH {_RIDES},
r AS (SELECT started_at::DATE AS day, rider_id, start_station_id FROM latest LEFT JOIN rider_accounts USING (ride_id))
SELECT d.day, count(DISTINCT rider_id) AS active_riders, count(DISTINCT start_station_id) AS start_stations
FROM (SELECT DISTINCT day FROM r) d JOIN r ON r.day BETWEEN d.day - 29 AND d.day GROUP BY d.day"""

CASUAL_TO_MEMBER_CONVERSION_SQL = f"""WITH {_RIDES},
r AS (SELECT rider_id, ride_id, member_casual AS class, started_at FROM latest JOIN rider_accounts USING (ride_id) WHERE rider_id IS NOT NULL),
p AS (SELECT rider_id, min(started_at) FILTER (class = 'casual') AS c, min(started_at) FILTER (class = 'member') AS m FROM r GROUP BY 1),
n AS (SELECT rider_id, c, m, count(DISTINCT ride_id) AS rides FROM p JOIN r USING (rider_id)
  WHERE class = 'casual' AND (m IS NULL OR (c < m AND started_at < m)) GROUP BY ALL)
SELECT date_trunc('month', c)::DATE AS first_month, date_trunc('month', m)::DATE AS joined_month, count(*) AS riders,
  count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('month', c)::DATE) AS share, avg(rides) AS mean_casual_rides
FROM n GROUP BY 1, 2"""

RIDE_RESPONSE_TO_WEATHER_SQL = f"""WITH {_RIDES},
r AS (SELECT ride_id, member_casual, date_trunc('hour', started_at) AS h FROM latest WHERE member_casual IN ('member', 'casual')),
w AS (SELECT * FROM weather, (VALUES ('member'), ('casual')) c(member_casual)
  WHERE date_trunc('hour', observed_at) = observed_at AND NOT isnan(temperature_c) AND NOT isnan(precipitation_mm)
    AND observed_at BETWEEN (SELECT min(h) FROM r) AND (SELECT max(h) FROM r)),
n AS (SELECT w.*, (SELECT count(DISTINCT ride_id) FROM r WHERE r.h = w.observed_at AND r.member_casual = w.member_casual) AS rides FROM w),
u AS (SELECT *, avg(rides) OVER (PARTITION BY member_casual, date_trunc('month', observed_at), hour(observed_at), isodow(observed_at) < 6) AS usual FROM n)
SELECT member_casual, (floor(temperature_c / 5) * 5)::INT AS temperature_from, precipitation_mm > 0 AS wet, count(*) AS hours,
  sum(rides)::BIGINT AS rides, sum(usual) AS usual_rides, sum(rides) / nullif(sum(usual), 0) AS ratio
FROM u GROUP BY ALL"""
