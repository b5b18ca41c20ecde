"""Rider-class comparisons, station rankings and daily/hourly series over cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.operators import member, rank, timeseries
from ridewash.plans.cleaning import cleaned
from ridewash.plans.cleaning_sql import CLEANED_CTE


def rides_by_member_weekday(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rides and mean duration per rider class and weekday."""
    return member.rides_by(cleaned(spark, table_dir), "day_of_week")


def rides_by_member_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rides and mean duration per rider class and month."""
    return member.rides_by(cleaned(spark, table_dir), "month")


def rides_by_member_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rides per rider class and start hour, with each hour's share of the class."""
    return member.rides_by_hour_share(cleaned(spark, table_dir))


def duration_stats_by_member(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, exact median, min and max ride duration per rider class."""
    return member.duration_stats(cleaned(spark, table_dir))


def bike_type_by_member(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each bike type within each rider class."""
    return member.bike_type_shares(cleaned(spark, table_dir))


def weekend_weekday_by_member(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weekend versus weekday riding per rider class."""
    return member.weekend_weekday(cleaned(spark, table_dir))


def round_trip_share_by_member(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each rider class returns the bike where it started."""
    return member.round_trip_share(cleaned(spark, table_dir))


def trip_distance_by_member(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and maximum straight-line trip distance per rider class."""
    return member.trip_distance(cleaned(spark, table_dir))


def top_stations_by_member_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten busiest start stations of each rider class."""
    return rank.top_k_per_group(cleaned(spark, table_dir), "member_casual", "start_station_name_3", 10, "rides")


def casual_share_by_station(spark: SparkSession, table_dir: str) -> DataFrame:
    """Casual riders' share at each start station, to target membership offers."""
    return member.casual_share_by_station(cleaned(spark, table_dir))


def top_routes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most ridden routes between cleaned stations."""
    return (
        cleaned(spark, table_dir)
        .groupBy("start_station_name_3", "end_station_name_3")
        .agg(F.count(F.lit(1)).alias("rides"))
        .orderBy(F.col("rides").desc(), "start_station_name_3", "end_station_name_3")
        .limit(10)
    )


def station_daily_departures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Departures per start station per calendar day."""
    return timeseries.station_daily_departures(cleaned(spark, table_dir))


def station_daily_net_flow(spark: SparkSession, table_dir: str) -> DataFrame:
    """Arrivals minus departures per station per day, for rebalancing."""
    return timeseries.station_daily_net_flow(cleaned(spark, table_dir))


def daily_ride_counts_rolling(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rides per calendar day with a trailing seven-day mean."""
    return timeseries.daily_rides_rolling(cleaned(spark, table_dir))


def bikes_in_use_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bikes out on a ride at the start of each hour."""
    return timeseries.bikes_in_use_by_hour(cleaned(spark, table_dir))


def daily_count_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Station-days with unusually high or low departures for that station."""
    return timeseries.daily_count_anomalies(cleaned(spark, table_dir))


def peak_hour_by_station(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each start station's busiest start hour."""
    return timeseries.peak_hour_by_station(cleaned(spark, table_dir))


def duration_buckets_by_member(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rides per duration band and rider class, with each band's share of the class."""
    return member.duration_bands(cleaned(spark, table_dir))


def rides_by_member_weekday_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rides per rider class, weekday and start hour, with each cell's share of the class."""
    return member.weekday_hour_shares(cleaned(spark, table_dir))


def casual_routes_for_offers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every route that casual riders use, most casual rides first, with their share."""
    return member.casual_routes(cleaned(spark, table_dir))


_W = f"WITH {CLEANED_CTE}"

RIDES_BY_MEMBER_WEEKDAY_SQL = f"""{_W} SELECT member_casual, day_of_week, count(*) AS rides,
  avg(trip_duration_minutes)::DOUBLE AS avg_duration_minutes FROM cleaned GROUP BY ALL"""

RIDES_BY_MEMBER_MONTH_SQL = f"""{_W} SELECT member_casual, month, count(*) AS rides,
  avg(trip_duration_minutes)::DOUBLE AS avg_duration_minutes FROM cleaned GROUP BY ALL"""

RIDES_BY_MEMBER_HOUR_SQL = f"""{_W}, c AS (SELECT member_casual, start_hour, count(*) AS rides FROM cleaned GROUP BY ALL)
SELECT member_casual, start_hour, rides, rides / sum(rides) OVER (PARTITION BY member_casual) AS share FROM c"""

DURATION_STATS_BY_MEMBER_SQL = f"""{_W} SELECT member_casual, count(*) AS rides,
  avg(trip_duration_minutes)::DOUBLE AS mean_minutes,
  quantile_cont(trip_duration_minutes::DOUBLE, 0.5) AS median_minutes,
  min(trip_duration_minutes) AS min_minutes, max(trip_duration_minutes) AS max_minutes
FROM cleaned GROUP BY ALL"""

BIKE_TYPE_BY_MEMBER_SQL = f"""{_W}, c AS (SELECT member_casual, rideable_type, count(*) AS rides FROM cleaned GROUP BY ALL)
SELECT member_casual, rideable_type, rides, rides / sum(rides) OVER (PARTITION BY member_casual) AS share FROM c"""

WEEKEND_WEEKDAY_BY_MEMBER_SQL = f"""{_W}, t AS (
  SELECT *, CASE WHEN day_of_week IN ('SAT', 'SUN') THEN 'weekend' ELSE 'weekday' END AS day_kind FROM cleaned),
d AS (SELECT day_kind, count(DISTINCT CAST(started_at AS DATE)) AS days FROM t GROUP BY ALL)
SELECT member_casual, t.day_kind, count(*) AS rides, avg(trip_duration_minutes)::DOUBLE AS avg_duration_minutes,
  any_value(d.days) AS days, count(*) / any_value(d.days) AS rides_per_day
FROM t JOIN d USING (day_kind) GROUP BY member_casual, t.day_kind"""

ROUND_TRIP_SHARE_BY_MEMBER_SQL = f"""{_W} SELECT member_casual, count(*) AS rides,
  count(*) FILTER (WHERE start_station_name_3 = end_station_name_3) AS round_trips,
  count(*) FILTER (WHERE start_station_name_3 = end_station_name_3) / count(*) AS share
FROM cleaned GROUP BY ALL"""

TRIP_DISTANCE_BY_MEMBER_SQL = f"""{_W}, k AS (
  SELECT member_casual, 2 * 6371.0 * asin(sqrt(least(1.0,
    pow(sin(radians(end_lat - start_lat) / 2), 2)
    + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2)))) AS km
  FROM cleaned
  WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL)
SELECT member_casual, count(*) AS rides_with_coords, avg(km) AS mean_km, max(km) AS max_km FROM k GROUP BY ALL"""

TOP_STATIONS_BY_MEMBER_TYPE_SQL = f"""{_W}, c AS (SELECT member_casual, start_station_name_3, count(*) AS rides FROM cleaned GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY member_casual ORDER BY rides DESC, start_station_name_3) AS rank FROM c)
SELECT member_casual, CAST(rank AS INTEGER) AS rank, start_station_name_3, rides FROM r WHERE rank <= 10"""

CASUAL_SHARE_BY_STATION_SQL = f"""{_W} SELECT start_station_name_3, count(*) AS rides,
  count(*) FILTER (WHERE member_casual = 'casual') AS casual_rides,
  count(*) FILTER (WHERE member_casual = 'member') AS member_rides,
  count(*) FILTER (WHERE member_casual = 'casual') / count(*) AS casual_share
FROM cleaned GROUP BY ALL ORDER BY casual_rides DESC, start_station_name_3"""

TOP_ROUTES_SQL = f"""{_W} SELECT start_station_name_3, end_station_name_3, count(*) AS rides FROM cleaned
GROUP BY ALL ORDER BY rides DESC, start_station_name_3, end_station_name_3 LIMIT 10"""

STATION_DAILY_DEPARTURES_SQL = f"""{_W} SELECT start_station_name_3, CAST(started_at AS DATE) AS ride_date,
  count(*) AS departures FROM cleaned GROUP BY ALL"""

STATION_DAILY_NET_FLOW_SQL = f"""{_W}, e AS (
  SELECT start_station_name_3 AS station, CAST(started_at AS DATE) AS flow_date, 1 AS dep, 0 AS arr FROM cleaned
  UNION ALL SELECT end_station_name_3, CAST(ended_at AS DATE), 0, 1 FROM cleaned)
SELECT station, flow_date, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
  (sum(arr) - sum(dep))::BIGINT AS net FROM e GROUP BY ALL"""

DAILY_RIDE_COUNTS_ROLLING_SQL = f"""{_W}, d AS (SELECT CAST(started_at AS DATE) AS ride_date, count(*) AS rides FROM cleaned GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series(min(ride_date), max(ride_date), INTERVAL 1 DAY)) AS DATE) AS ride_date FROM d),
f AS (SELECT r.ride_date, coalesce(d.rides, 0) AS rides FROM r LEFT JOIN d USING (ride_date))
SELECT ride_date, rides, avg(rides) OVER (ORDER BY ride_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_mean FROM f"""

BIKES_IN_USE_BY_HOUR_SQL = f"""{_W}, h AS (
  SELECT unnest(generate_series(date_trunc('hour', min(started_at)), date_trunc('hour', max(ended_at)), INTERVAL 1 HOUR)) AS hour_start
  FROM cleaned)
SELECT h.hour_start, (SELECT count(*) FROM cleaned c WHERE c.started_at <= h.hour_start AND h.hour_start < c.ended_at) AS in_use
FROM h"""

DAILY_COUNT_ANOMALIES_SQL = f"""{_W}, span AS (SELECT min(CAST(started_at AS DATE)) AS lo, max(CAST(started_at AS DATE)) AS hi FROM cleaned),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ride_date FROM span),
st AS (SELECT DISTINCT start_station_name_3 FROM cleaned),
d AS (SELECT start_station_name_3, CAST(started_at AS DATE) AS ride_date, count(*) AS departures FROM cleaned GROUP BY ALL),
g AS (SELECT st.start_station_name_3, days.ride_date, coalesce(d.departures, 0) AS departures
      FROM st CROSS JOIN days LEFT JOIN d ON d.start_station_name_3 = st.start_station_name_3 AND d.ride_date = days.ride_date),
s AS (SELECT start_station_name_3, avg(departures) AS mean, stddev_pop(departures) AS sd FROM g GROUP BY 1)
SELECT g.start_station_name_3, g.ride_date, g.departures, (g.departures - s.mean) / s.sd AS z
FROM g JOIN s USING (start_station_name_3) WHERE s.sd > 0 AND abs((g.departures - s.mean) / s.sd) >= 3"""

PEAK_HOUR_BY_STATION_SQL = f"""{_W}, h AS (SELECT start_station_name_3, start_hour, count(*) AS n FROM cleaned GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY start_station_name_3 ORDER BY n DESC, start_hour) AS k,
  sum(n) OVER (PARTITION BY start_station_name_3) AS rides FROM h)
SELECT start_station_name_3, rides::BIGINT AS rides, start_hour AS peak_hour, n AS peak_rides FROM r WHERE k = 1"""

DURATION_BUCKETS_BY_MEMBER_SQL = f"""{_W}, b AS (
  SELECT member_casual, CASE WHEN trip_duration_minutes < 5 THEN '0-5' WHEN trip_duration_minutes < 10 THEN '5-10'
    WHEN trip_duration_minutes < 20 THEN '10-20' WHEN trip_duration_minutes < 30 THEN '20-30'
    WHEN trip_duration_minutes < 60 THEN '30-60' ELSE '60+' END AS duration_band FROM cleaned),
c AS (SELECT member_casual, duration_band, count(*) AS rides FROM b GROUP BY ALL)
SELECT member_casual, duration_band, rides, rides / sum(rides) OVER (PARTITION BY member_casual) AS share FROM c"""

RIDES_BY_MEMBER_WEEKDAY_HOUR_SQL = f"""{_W}, c AS (
  SELECT member_casual, day_of_week, start_hour, count(*) AS rides FROM cleaned GROUP BY ALL)
SELECT member_casual, day_of_week, start_hour, rides, rides / sum(rides) OVER (PARTITION BY member_casual) AS share FROM c"""

CASUAL_ROUTES_FOR_OFFERS_SQL = f"""{_W} SELECT start_station_name_3, end_station_name_3, count(*) AS rides,
  count(*) FILTER (WHERE member_casual = 'casual') AS casual_rides,
  count(*) FILTER (WHERE member_casual = 'casual') / count(*) AS casual_share
FROM cleaned GROUP BY ALL HAVING casual_rides > 0
ORDER BY casual_rides DESC, casual_share DESC, start_station_name_3, end_station_name_3"""
