"""Operators that relate trips to the station directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewash.functions import names as nm
from ridewash.functions.geo import haversine_km
from ridewash.operators.joins import bounded_broadcast
from ridewash.operators.quantiles import exact_medians
from ridewash.rules import NameRules
from ridewash.schema import RAW_COLUMNS

# Stations of the directory that a name is compared with at a time.
NAMES_PER_BLOCK = 512


def enrich_with_directory(trips: DataFrame, stations: DataFrame, cols=("kind", "capacity")) -> DataFrame:
    """Attach directory attributes to both ends by station id; NULL when unmatched."""
    dim = bounded_broadcast(stations.select("station_id", *cols))
    out = trips
    for end, id_col in (("start", "start_station_id"), ("end", "end_station_id")):
        side = dim.select(F.col("station_id").alias(f"_{end}_sid"), *[F.col(c).alias(f"{end}_{c}") for c in cols])
        out = out.join(side, out[id_col] == side[f"_{end}_sid"], "left").drop(f"_{end}_sid")
    return out


def trips_at_retired_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips starting at a station on a date after the directory retired it."""
    retired = bounded_broadcast(
        stations.filter(F.col("retired_on").isNotNull()).select(F.col("station_id").alias("_sid"), "retired_on")
    )
    return (
        trips.join(retired, trips["start_station_id"] == retired["_sid"], "inner")
        .filter(F.to_date("started_at") > F.col("retired_on"))
        .select(*RAW_COLUMNS, "retired_on")
    )


def station_id_name_conflicts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids recorded with two or more raw names, against the directory name."""
    pairs = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("name")),
                F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("name")),
            )
        )
    ).filter(F.col("station_id").isNotNull() & F.col("name").isNotNull())
    per_id = (
        pairs.groupBy("station_id", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("raw_names"), F.sum("n").cast("long").alias("trips"))
        .filter(F.col("raw_names") >= 2)
    )
    directory = bounded_broadcast(stations.select("station_id", F.col("station_name").alias("directory_name")))
    return per_id.join(directory, "station_id", "left").select("station_id", "raw_names", "trips", "directory_name")


def station_name_variants(cleaned: DataFrame) -> DataFrame:
    """Per cleaned name, the distinct raw spellings merged into it (sorted)."""
    pairs = cleaned.select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_name_3").alias("name_3"), F.col("start_station_name").alias("raw")),
                F.struct(F.col("end_station_name_3").alias("name_3"), F.col("end_station_name").alias("raw")),
            )
        )
    ).distinct()
    return pairs.groupBy("name_3").agg(
        F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("raw")).alias("raw_names")
    )


def unknown_station_names(cleaned: DataFrame, stations: DataFrame, rules: NameRules) -> DataFrame:
    """Cleaned names that match no normalized directory name, with uses at each end."""
    uses = (
        cleaned.select(
            F.inline(
                F.array(
                    F.struct(F.col("start_station_name_3").alias("name_3"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                    F.struct(F.col("end_station_name_3").alias("name_3"), F.lit(0).alias("s"), F.lit(1).alias("e")),
                )
            )
        )
        .groupBy("name_3")
        .agg(F.sum("s").cast("long").alias("start_uses"), F.sum("e").cast("long").alias("end_uses"))
    )
    known = bounded_broadcast(
        stations.select(nm.normalize_name("station_name", rules).alias("name_3")).distinct()
    )
    return uses.join(known, "name_3", "left_anti")


def closest_directory_names(names: DataFrame, stations: DataFrame, rules: NameRules, block: int = NAMES_PER_BLOCK) -> DataFrame:
    """The directory stations whose normalized name is the fewest edits away from each ``name_3`` of ``names``.

    Both are compared in lower case.  Edits are characters to insert, delete or replace; ties give
    several rows.  The directory is cut into blocks of about ``block`` stations.  Each block gives a name its
    best matches, so that no pair of names becomes a row unless it may be an answer, and all blocks of
    all names are compared in parallel.
    """
    blocks = max(-(-stations.count() // block), 1)
    known = F.struct(F.lower(nm.normalize_name("station_name", rules)).alias("name"), "station_id", "station_name")
    known = stations.groupBy(F.pmod(F.xxhash64("station_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(known).alias("known"))
    asked = names.select("name_3", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    edits = F.transform("known", lambda k: F.struct(F.levenshtein(F.lower("name_3"), k["name"]).alias("edits"), F.struct(k["station_id"], k["station_name"]).alias("station")))

    def closer(best, found):
        alone, tied = F.array(found["station"]), F.concat(best["stations"], F.array(found["station"]))
        pick = lambda stations: F.struct(found["edits"].alias("edits"), stations.alias("stations"))
        return F.when(best["edits"].isNull() | (found["edits"] < best["edits"]), pick(alone)).when(found["edits"] == best["edits"], pick(tied)).otherwise(best)

    none = F.struct(F.lit(None).cast("int").alias("edits"), F.array().cast("array<struct<station_id:string,station_name:string>>").alias("stations"))
    best = asked.join(known, "block").select("name_3", F.aggregate(edits, none, closer).alias("best")).select("name_3", "best.*").filter("edits IS NOT NULL")
    best = best.withColumn("least", F.min("edits").over(Window.partitionBy("name_3"))).filter("edits = least")
    return best.select("name_3", F.inline("stations"), "edits").toDF("name_3", "station_id", "station_name", "edits")


def median_position(df: DataFrame, key: str) -> DataFrame:
    """Rides with a start position, and exact median start coordinates, per ``key`` (NULL keys excluded)."""
    df = df.filter(F.col(key).isNotNull())
    return exact_medians(df, [key], ["start_lat", "start_lng"], ["median_lat", "median_lng"], rows="rides")


def classic_starts(df: DataFrame) -> DataFrame:
    return df.filter(
        (F.col("rideable_type") == F.lit("classic_bike")) & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
    )


def directory_position_drift(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distance from each station's directory position to its observed median start."""
    observed = median_position(
        classic_starts(trips).filter(F.col("start_station_id").isNotNull()).withColumnRenamed("start_station_id", "station_id"),
        "station_id",
    )
    directory = bounded_broadcast(stations.select("station_id", "lat", "lng"))
    return observed.join(directory, "station_id", "inner").select(
        "station_id",
        "rides",
        "median_lat",
        "median_lng",
        (haversine_km("lat", "lng", "median_lat", "median_lng") * F.lit(1000.0)).alias("drift_m"),
    )


def station_observed_position(cleaned: DataFrame) -> DataFrame:
    """Median observed classic-bike start position per cleaned start station."""
    return median_position(classic_starts(cleaned), "start_station_name_3")
