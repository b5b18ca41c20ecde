"""Daily and hourly series over cleaned trips.

Series are aggregated per (key, day) or per hour first; calendar gaps are
filled from a generated date or hour range, whose size is bounded by the
calendar span, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewash.functions import calendar as cal
from ridewash.session import reliable_checkpoint


def epoch() -> Column:
    """1970-01-01 00:00 as a wall-clock timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return cal.elapsed_micros(epoch(), F.col(ts) if isinstance(ts, str) else ts)


def hour_index_floor(ts) -> Column:
    """Whole hours since the epoch of the hour containing ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(cal.MICROS_PER_HOUR)).cast("long")


def hour_index_ceil(ts) -> Column:
    """Whole hours since the epoch of the first whole hour at or after ``ts``."""
    return F.ceil(epoch_micros(ts) / F.lit(cal.MICROS_PER_HOUR)).cast("long")


def hour_start(index) -> Column:
    """Timestamp of an hour index."""
    return F.timestamp_add("HOUR", index, epoch())


def station_daily_departures(df: DataFrame, station: str = "start_station_name_3") -> DataFrame:
    return df.groupBy(station, F.to_date("started_at").alias("ride_date")).agg(F.count(F.lit(1)).alias("departures"))


def station_daily_net_flow(df: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per station and day.

    Each ride contributes one departure row and one arrival row to a single
    grouped sum, so there is one shuffle and no join.
    """
    events = df.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_name_3").alias("station"),
                    F.to_date("started_at").alias("flow_date"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_name_3").alias("station"),
                    F.to_date("ended_at").alias("flow_date"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        )
    )
    return (
        events.groupBy("station", "flow_date")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def date_range(daily: DataFrame, col: str = "ride_date") -> DataFrame:
    """One row per calendar date from the earliest to the latest ``col`` of a per-date table."""
    bounds = daily.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias(col))


def daily_rides_rolling(df: DataFrame, days: int = 7) -> DataFrame:
    """Rides per date (zeros included) and the trailing mean over ``days`` dates.

    The window runs over one row per calendar date, a set bounded by the
    calendar span.  The per-date counts are checkpointed and the date range
    comes from them, so the trips are scanned once.
    """
    daily = (
        reliable_checkpoint(df.groupBy(F.to_date("started_at").alias("ride_date")).agg(F.count(F.lit(1)).alias("rides")))
    )
    full = date_range(daily).join(daily, "ride_date", "left").withColumn("rides", F.coalesce("rides", F.lit(0)).cast("long"))
    w = Window.orderBy("ride_date").rowsBetween(-(days - 1), 0)
    return full.withColumn("rolling_7d_mean", F.avg("rides").over(w).cast("double"))


def bikes_in_use_by_hour(df: DataFrame) -> DataFrame:
    """Rides in progress at the start of every hour of the covered span.

    A ride counts at hour ``h`` when ``started_at <= h < ended_at``, i.e. for
    hours from ``ceil(started_at)`` up to but excluding ``ceil(ended_at)``.
    Each ride adds +1 at its first hour and -1 after its last, the deltas
    are summed per hour, and a running sum over the hour range gives the
    count: work is linear in rides however long they last.
    """
    first = hour_index_ceil("started_at")
    stop = hour_index_ceil("ended_at")
    valid = F.coalesce(stop > first, F.lit(False))
    # Each ride adds its +1/-1 events (when it covers any hour) and two
    # markers at the hours containing its start and end, which bound the span.
    events = F.array(
        F.struct(first.alias("h"), F.when(valid, F.lit(1)).otherwise(F.lit(0)).alias("d"), F.lit(None).cast("string").alias("m")),
        F.struct(stop.alias("h"), F.when(valid, F.lit(-1)).otherwise(F.lit(0)).alias("d"), F.lit(None).cast("string").alias("m")),
        F.struct(hour_index_floor("started_at").alias("h"), F.lit(0).alias("d"), F.lit("start").alias("m")),
        F.struct(hour_index_floor("ended_at").alias("h"), F.lit(0).alias("d"), F.lit("end").alias("m")),
    )
    per_hour = reliable_checkpoint(
        df.select(F.inline(events))
        .filter(F.col("h").isNotNull())
        .groupBy("h")
        .agg(F.sum("d").alias("d"), F.bool_or(F.col("m") == "start").alias("starts"), F.bool_or(F.col("m") == "end").alias("ends"))
    )
    # The span runs from the earliest start to the latest end, whatever a ride's other time says.
    bounds = per_hour.agg(F.min(F.when(F.col("starts"), F.col("h"))).alias("lo"), F.max(F.when(F.col("ends"), F.col("h"))).alias("hi"))
    hours = bounds.filter("lo <= hi").select(F.explode(F.sequence("lo", "hi")).alias("h"))
    w = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hours.join(per_hour.select("h", "d"), "h", "left")
        .withColumn("in_use", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long"))
        .select(hour_start(F.col("h")).alias("hour_start"), "in_use")
    )


def opening_stock(rides: DataFrame) -> DataFrame:
    """Bikes and free docks each station needs at the start of a day so that no ride finds it empty or full.

    The bikes taken since midnight are followed minute by minute: first within each minute, then
    over the minutes of the day.  So a busy station's day is spread over many tasks.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("taken")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(-1).alias("taken")),
    )
    moments = (
        rides.select(F.inline(ends))
        .filter("station_id IS NOT NULL AND at IS NOT NULL")
        .groupBy("station_id", F.to_date("at").alias("day"), (F.hour("at") * 60 + F.minute("at")).alias("minute"), "at")
        .agg(F.sum("taken").alias("taken"))
    )
    in_minute = Window.partitionBy("station_id", "day", "minute")
    running = F.sum("taken").over(in_minute.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    minutes = (
        moments.withColumn("running", running)
        .groupBy("station_id", "day", "minute")
        .agg(F.sum("taken").alias("taken"), F.max("running").alias("most"), F.min("running").alias("least"))
    )
    earlier = Window.partitionBy("station_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("taken").over(earlier), F.lit(0))
    return (
        minutes.select("station_id", "day", (before + F.col("most")).alias("most"), (before + F.col("least")).alias("least"))
        .groupBy("station_id", "day")
        .agg(F.greatest(F.max("most"), F.lit(0)).alias("bikes_needed"), F.greatest(-F.min("least"), F.lit(0)).alias("docks_needed"))
    )


def daily_count_anomalies(df: DataFrame, threshold: float = 3.0, station: str = "start_station_name_3") -> DataFrame:
    """Station-days whose departures are at least ``threshold`` deviations from the station mean.

    Mean and population deviation run over every date of the span, zeros
    included, without materialising the zero days: they contribute only to
    the day count and the squared-deviation sum.  Zero days are listed only
    for stations where a zero day itself is anomalous.
    """
    # Per station-day counts are small next to the trips; they are
    # checkpointed so the trips are scanned once for the span and the stats.
    daily = reliable_checkpoint(station_daily_departures(df, station))
    lo, hi = daily.agg(F.min("ride_date"), F.max("ride_date")).first()
    if lo is None:
        return daily.select(station, "ride_date", "departures", F.lit(None).cast("double").alias("z")).limit(0)
    n_days = (hi - lo).days + 1
    means = (
        daily.groupBy(station)
        .agg(F.sum("departures").alias("total"), F.count(F.lit(1)).alias("active"))
        .withColumn("n_days", F.lit(n_days))
        .withColumn("mean", F.col("total") / F.col("n_days"))
    )
    sq = (
        daily.join(means.select(station, "mean"), station)
        .groupBy(station)
        .agg(F.sum(F.pow(F.col("departures") - F.col("mean"), 2)).alias("sq"))
    )
    stats = means.join(sq, station).withColumn(
        "std", F.sqrt((F.col("sq") + (F.col("n_days") - F.col("active")) * F.pow(F.col("mean"), 2)) / F.col("n_days"))
    ).filter(F.col("std") > 0)
    busy = (
        daily.join(stats.select(station, "mean", "std"), station)
        .withColumn("z", (F.col("departures") - F.col("mean")) / F.col("std"))
        .filter(F.abs("z") >= threshold)
        .select(station, "ride_date", "departures", "z")
    )
    zero_z = (F.lit(0.0) - F.col("mean")) / F.col("std")
    idle_stations = stats.filter(F.abs(zero_z) >= threshold).select(station, zero_z.alias("z"))
    idle = (
        idle_stations.select(station, "z", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("ride_date"))
        .join(daily.select(station, "ride_date"), [station, "ride_date"], "left_anti")
        .select(station, "ride_date", F.lit(0).cast("long").alias("departures"), "z")
    )
    return busy.unionByName(idle)


def peak_hour_by_station(df: DataFrame, station: str = "start_station_name_3") -> DataFrame:
    """Each station's busiest start hour (ties to the earliest) and its rides.

    Counts per (station, hour) are packed with the hour into one long,
    ``rides * 32 + (31 - hour)``, so the busiest hour is a plain ``max``
    that hash-aggregates (a struct ``max`` would need a sort-based plan).
    """
    per_hour = df.filter(F.col("start_hour").isNotNull()).groupBy(station, "start_hour").agg(F.count(F.lit(1)).alias("n"))
    packed = F.col("n") * F.lit(32) + (F.lit(31) - F.col("start_hour").cast("long"))
    best = per_hour.groupBy(station).agg(F.sum("n").cast("long").alias("rides"), F.max(packed).alias("_best"))
    return best.select(
        station,
        "rides",
        (F.lit(31) - F.pmod(F.col("_best"), F.lit(32))).cast("int").alias("peak_hour"),
        F.floor(F.col("_best") / F.lit(32)).cast("long").alias("peak_rides"),
    )
