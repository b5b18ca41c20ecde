"""Exact nearest-station search without a cross join.

Distinct query points are matched level by level on a grid of growing cell
size.  At each level a point is equi-joined with the stations of its own
cell and the eight around it, the nearest candidate is found with a
grouped ``min`` over (distance, station_id), and the answer is accepted
only when it is closer than any station outside that 3x3 block can be.
Points not yet settled move to the next, coarser level; the last level's
block spans the whole globe, so every point is settled exactly.

Work is bounded by the stations near each point, not by all stations, and
each level's result is checkpointed to the shared checkpoint folder so a
lost executor recomputes at most one level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewash.functions.geo import EARTH_RADIUS_KM, haversine_km
from ridewash.session import reliable_checkpoint

FIRST_CELL_DEGREES = 0.01
CELL_GROWTH = 8


def grid_levels(first: float = FIRST_CELL_DEGREES, growth: int = CELL_GROWTH) -> list[float]:
    """Cell sizes in degrees, ending with one whose 3x3 block covers the globe."""
    sizes, s = [], first
    while s < 360.0:
        sizes.append(s)
        s *= growth
    sizes.append(360.0)
    return sizes


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("long")


def safe_radius_km(lat: Column, lng: Column, ci: Column, cj: Column, size: float) -> Column:
    """A distance below which no station outside the point's 3x3 block can lie.

    Latitude: any point outside the block differs in latitude by at least
    the gap to the block's top or bottom edge.  Longitude: any point outside
    the (clamped) block's longitude arc is at least as far as the meridian
    at the nearer edge, i.e. ``asin(cos(lat) * sin(dlng))`` radians away.
    """
    lat_lo = (ci - 1).cast("double") * size
    lat_hi = (ci + 2).cast("double") * size
    dlat = F.least(lat - lat_lo, lat_hi - lat)
    lng_lo = F.greatest((cj - 1).cast("double") * size, F.lit(-180.0))
    lng_hi = F.least((cj + 2).cast("double") * size, F.lit(180.0))
    dlng = F.least(F.greatest(F.least(lng - lng_lo, lng_hi - lng), F.lit(0.0)), F.lit(90.0))
    across = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(F.radians(dlng))))
    return F.lit(EARTH_RADIUS_KM) * F.least(F.radians(F.greatest(dlat, F.lit(0.0))), across)


def _block_stations(stations: DataFrame, size: float) -> DataFrame:
    """Each station keyed by the nine cells whose 3x3 block contains it."""
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (
        stations.select(
            "station_id",
            F.col("lat").alias("s_lat"),
            F.col("lng").alias("s_lng"),
            _cell(F.col("lat"), size).alias("ci0"),
            _cell(F.col("lng"), size).alias("cj0"),
        )
        .withColumn("di", F.explode(offsets))
        .withColumn("dj", F.explode(offsets))
        .select("station_id", "s_lat", "s_lng", (F.col("ci0") + F.col("di")).alias("ci"), (F.col("cj0") + F.col("dj")).alias("cj"))
    )


def nearest_for_points(points: DataFrame, stations: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """For distinct (lat, lng) points: the nearest station id and the distance in km.

    Ties go to the smallest ``station_id``.  Triggers one checkpoint per
    grid level reached (eager), so it is not lazy.
    """
    from ridewash.operators.joins import MAX_BROADCAST_ROWS

    stations = stations.select("station_id", "lat", "lng").filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    # Every level ships each station nine times; count once to bound that.
    small = 9 * stations.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    pending = reliable_checkpoint(points.select(F.col(lat).alias("p_lat"), F.col(lng).alias("p_lng")).distinct())
    levels = grid_levels()
    settled = []
    for level, size in enumerate(levels):
        final = level == len(levels) - 1
        cand = F.broadcast(_block_stations(stations, size)) if small else _block_stations(stations, size)
        keyed = pending.select(
            "p_lat", "p_lng", _cell(F.col("p_lat"), size).alias("ci"), _cell(F.col("p_lng"), size).alias("cj")
        )
        best = (
            keyed.join(cand, ["ci", "cj"], "inner")
            .groupBy("p_lat", "p_lng", "ci", "cj")
            .agg(
                F.min(
                    F.struct(
                        haversine_km("p_lat", "p_lng", "s_lat", "s_lng").alias("km"), F.col("station_id").alias("sid")
                    )
                ).alias("best")
            )
        )
        # Points with no station in their block are unsettled too.
        result = keyed.join(best, ["p_lat", "p_lng", "ci", "cj"], "left").withColumn(
            "settled",
            F.lit(True)
            if final
            else F.coalesce(
                F.col("best.km") < safe_radius_km(F.col("p_lat"), F.col("p_lng"), F.col("ci"), F.col("cj"), size),
                F.lit(False),
            ),
        )
        result = reliable_checkpoint(result)
        settled.append(
            result.filter("settled").select(
                "p_lat", "p_lng", F.col("best.sid").alias("nearest_station_id"), F.col("best.km").alias("km")
            )
        )
        pending = result.filter(~F.col("settled")).select("p_lat", "p_lng")
        if final or pending.isEmpty():
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("p_lat", lat).withColumnRenamed("p_lng", lng)


def nearest_station_for_unnamed(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest directory station for every trip that starts with coordinates but no name."""
    unnamed = trips.filter(
        F.col("start_station_name").isNull() & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
    ).select("ride_id", "file_id", "started_at", F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"))
    nearest = nearest_for_points(unnamed.select("lat", "lng"), stations)
    return unnamed.join(nearest, ["lat", "lng"], "inner").select(
        "ride_id", "file_id", "started_at", "nearest_station_id", (F.col("km") * F.lit(1000.0)).alias("distance_m")
    )


def brute_force_nearest(points: list[tuple[float, float]], stations: list[tuple[str, float, float]]):
    """Plain-Python brute force used by tests: nearest (station_id, km) per point."""
    out = []
    for plat, plng in points:
        best = None
        for sid, slat, slng in stations:
            p1, p2 = math.radians(plat), math.radians(slat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(slng - plng) / 2) ** 2
            km = 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))
            if best is None or (km, sid) < best:
                best = (km, sid)
        out.append((best[1], best[0]) if best else (None, None))
    return out
