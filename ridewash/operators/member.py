"""Member-versus-casual comparisons over cleaned trips.

Every operator groups by ``member_casual`` exactly as recorded (so a
misspelt class or NULL forms its own group) plus at most one small
dimension; counts and sums aggregate partially before the shuffle.  Shares
divide by per-class totals computed over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewash.functions.geo import haversine_km
from ridewash.session import reliable_checkpoint

MEMBER = "member_casual"


def _share_within(counts: DataFrame, group: str, count_col: str = "rides") -> DataFrame:
    w = Window.partitionBy(group)
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(w))


def rides_by(df: DataFrame, dim: str, with_duration: bool = True) -> DataFrame:
    """Rides (and mean duration) per rider class and ``dim``."""
    aggs = [F.count(F.lit(1)).alias("rides")]
    if with_duration:
        aggs.append(F.avg(F.col("trip_duration_minutes").cast("double")).alias("avg_duration_minutes"))
    return df.groupBy(MEMBER, dim).agg(*aggs)


def rides_by_hour_share(df: DataFrame) -> DataFrame:
    """Rides per rider class and start hour, with the hour's share of the class."""
    return _share_within(rides_by(df, "start_hour", with_duration=False), MEMBER)


def duration_stats(df: DataFrame) -> DataFrame:
    """Count, mean, exact median, min and max duration per rider class.

    Durations are counted per (class, value) once; every statistic derives
    from those counts, so trips are scanned once and no class's rows are
    gathered in memory.  The mean divides the exact decimal sum by the
    count.
    """
    from ridewash.operators.quantiles import median_from_counts, value_counts

    counted = value_counts(df, [MEMBER], "trip_duration_minutes")
    stats = counted.groupBy(MEMBER).agg(
        F.sum("_c").cast("long").alias("rides"),
        (F.sum(F.col("_v") * F.col("_c")).cast("double") / F.sum("_c")).alias("mean_minutes"),
        F.min("_v").alias("min_minutes"),
        F.max("_v").alias("max_minutes"),
    )
    medians = median_from_counts(counted, [MEMBER], "median_minutes")
    return stats.join(medians, stats[MEMBER].eqNullSafe(medians[MEMBER]), "left").select(
        stats[MEMBER], "rides", "mean_minutes", "median_minutes", "min_minutes", "max_minutes"
    )


def bike_type_shares(df: DataFrame) -> DataFrame:
    """Rides per rider class and bike type, with the type's share of the class."""
    counts = df.groupBy(MEMBER, "rideable_type").agg(F.count(F.lit(1)).alias("rides"))
    return _share_within(counts, MEMBER)


def weekend_weekday(df: DataFrame) -> DataFrame:
    """Weekend versus weekday riding per class, normalised by the days of each kind.

    Rides are first counted per (class, day kind, date); rides, mean
    duration and the distinct dates of each kind all derive from that one
    aggregate (checkpointed: it is small), so the trips are scanned once.
    """
    kind = F.when(F.col("day_of_week").isin("SAT", "SUN"), F.lit("weekend")).otherwise(F.lit("weekday"))
    per_day = reliable_checkpoint(df.groupBy(MEMBER, kind.alias("day_kind"), F.to_date("started_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("trip_duration_minutes").cast("double")).alias("minutes")
    ))
    per_class = per_day.groupBy(MEMBER, "day_kind").agg(
        F.sum("n").alias("rides"), (F.sum("minutes") / F.sum("n")).alias("avg_duration_minutes")
    )
    days = per_day.select("day_kind", "d").distinct().groupBy("day_kind").agg(F.count(F.lit(1)).alias("days"))
    return per_class.join(days, "day_kind").select(
        MEMBER,
        "day_kind",
        F.col("rides").cast("long"),
        "avg_duration_minutes",
        "days",
        (F.col("rides") / F.col("days")).alias("rides_per_day"),
    )


def round_trip_share(df: DataFrame) -> DataFrame:
    """Share of rides that end at the station where they started, per class."""
    same = F.col("start_station_name_3") == F.col("end_station_name_3")
    return (
        df.groupBy(MEMBER)
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if(same).alias("round_trips"))
        .withColumn("share", F.col("round_trips") / F.col("rides"))
    )


def trip_distance(df: DataFrame) -> DataFrame:
    """Mean and max straight-line distance per class over rows with all coordinates."""
    coords = ["start_lat", "start_lng", "end_lat", "end_lng"]
    have = F.lit(True)
    for c in coords:
        have = have & F.col(c).isNotNull()
    km = haversine_km(*coords)
    return (
        df.filter(have)
        .groupBy(MEMBER)
        .agg(F.count(F.lit(1)).alias("rides_with_coords"), F.avg(km).alias("mean_km"), F.max(km).alias("max_km"))
    )


def casual_share_by_station(df: DataFrame, station: str = "start_station_name_3") -> DataFrame:
    """Casual and member rides per station, sorted by casual rides."""
    return (
        df.groupBy(station)
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col(MEMBER) == F.lit("casual")).alias("casual_rides"),
            F.count_if(F.col(MEMBER) == F.lit("member")).alias("member_rides"),
        )
        .withColumn("casual_share", F.col("casual_rides") / F.col("rides"))
        .orderBy(F.col("casual_rides").desc(), F.col(station).asc_nulls_last())
    )


# Upper bounds (minutes, exclusive) of the duration bands; the last band is open.
DURATION_BANDS = (5, 10, 20, 30, 60)


def duration_band(col: str = "trip_duration_minutes", bounds=DURATION_BANDS):
    """Label such as '0-5', '5-10', ... or '60+' for a duration in minutes."""
    d = F.col(col)
    expr = None
    lo = 0
    for hi in bounds:
        label = F.lit(f"{lo}-{hi}")
        expr = F.when(d < F.lit(hi), label) if expr is None else expr.when(d < F.lit(hi), label)
        lo = hi
    return expr.otherwise(F.lit(f"{lo}+"))


def duration_bands(df: DataFrame) -> DataFrame:
    """Rides per rider class and duration band, with the band's share of the class."""
    counts = df.groupBy(MEMBER, duration_band().alias("duration_band")).agg(F.count(F.lit(1)).alias("rides"))
    return _share_within(counts, MEMBER)


def weekday_hour_shares(df: DataFrame) -> DataFrame:
    """Rides per rider class, weekday and start hour, with the cell's share of the class."""
    counts = df.groupBy(MEMBER, "day_of_week", "start_hour").agg(F.count(F.lit(1)).alias("rides"))
    return _share_within(counts, MEMBER)


def casual_routes(df: DataFrame) -> DataFrame:
    """Every route with a casual ride, most casual rides first, with all rides and the casual share."""
    return (
        df.groupBy("start_station_name_3", "end_station_name_3")
        .agg(F.count(F.lit(1)).alias("rides"), F.count_if(F.col(MEMBER) == F.lit("casual")).alias("casual_rides"))
        .filter(F.col("casual_rides") > 0)
        .withColumn("casual_share", F.col("casual_rides") / F.col("rides"))
        .orderBy(F.col("casual_rides").desc(), F.col("casual_share").desc(), "start_station_name_3", "end_station_name_3")
    )
