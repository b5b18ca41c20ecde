"""Live alerts for docked stations that must have run out of bikes.

Two stream queries share the work, and all their state lives in Spark's state store:

* ``ride_versions_stream`` keeps the versions of each ride.  When a file delivers a ride, it writes the
  departures and arrivals of every version, each marked as current or replaced.
* ``station_alerts_stream`` keeps these by station and day.  When one changes, it works out that day's
  alert anew, which raises, corrects or withdraws it.

A version that was replaced never becomes current again, and both queries keep sets.  So neither the
order of the files nor a batch that runs twice after a failure changes an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridewash.operators.versions import file_rank
from ridewash.schema import RAW_COLUMNS
from ridewash.streaming.trips import ANY_AGE, _epoch_writer, _run, read_latest_per_key, read_trip_stream, stream_session

ENDS_SCHEMA = "station_id string, day date, moment timestamp_ntz, bikes_out int, row long, current boolean"

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("alerted_at", T.TimestampNTZType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)


def docks_with_capacity(stations: DataFrame) -> DataFrame:
    """The docked stations whose number of docks is known."""
    return stations.filter("kind = 'dock' AND capacity IS NOT NULL").select("station_id", "capacity")


def ride_versions_stream(
    spark: SparkSession, landing: str, ends: str, checkpoint: str, files: DataFrame, stations: DataFrame, available_now: bool = True
) -> StreamingQuery:
    """Write the departures and arrivals at docked stations of every ride that a file delivers to ``ends``."""
    docks = docks_with_capacity(stations).select("station_id")
    # A hash of the whole row tells copies, which count once, from different rows of a ride.  The hash passes
    # over missing values, so it has to be told where they are.
    row = F.xxhash64(*RAW_COLUMNS, *[F.isnull(name) for name in RAW_COLUMNS])
    version = F.struct(
        file_rank(F.col("published_at"), F.col("file_id")).alias("file"), row.alias("row"), "start_station_id", "started_at", "end_station_id", "ended_at"
    )
    rides = (
        read_trip_stream(spark, landing)
        .join(files.select("file_id", "published_at"), "file_id", "left")
        .groupBy("ride_id")
        .agg(F.collect_set(version).alias("versions"))
    )
    end = lambda station, moment, bikes_out: F.struct(
        F.col(station).alias("station_id"), F.to_date(moment).alias("day"), F.col(moment).alias("moment"), F.lit(bikes_out).alias("bikes_out")
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        versions = batch.select(F.array_max("versions")["file"].alias("latest"), F.explode("versions").alias("v")).select("latest", "v.*")
        both = versions.select(
            "row",
            (F.col("file") == F.col("latest")).alias("current"),
            F.explode(F.array(end("start_station_id", "started_at", 1), end("end_station_id", "ended_at", -1))).alias("end"),
        )
        changed = both.select("end.*", "row", "current").filter("moment IS NOT NULL").join(docks, "station_id", "left_semi")
        changed.write.mode("overwrite").parquet(f"{ends}/epoch={epoch_id}")

    return _run(rides.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def first_shortages(days: DataFrame) -> DataFrame:
    """For each station and day, the first moment at which it must have been empty, or NULL.

    ``days`` has ``station_id``, ``day``, ``capacity`` and ``ends``, the day's departures and arrivals.
    However many bikes stood there at midnight, none is left once departures exceed arrivals by the
    station's capacity.
    """
    keys = ["station_id", "day", "capacity"]
    # All steps work within a station's day, so it is brought together once, while it is still one row.
    ends = days.repartition("station_id", "day").select(*keys, F.explode("ends").alias("end")).select(*keys, "end.*")
    current = ends.groupBy(*keys, "row", "moment", "bikes_out").agg(F.min("current").alias("current"))
    moments = current.groupBy(*keys, "moment").agg(F.sum(F.when(F.col("current"), F.col("bikes_out"))).alias("bikes_out"))
    so_far = Window.partitionBy(*keys).orderBy("moment")
    # A moment of which no version is current any more has a NULL sum and can't raise an alert.
    empty = F.col("bikes_out").isNotNull() & (F.sum("bikes_out").over(so_far) >= F.col("capacity"))
    return moments.withColumn("empty", empty).groupBy(*keys).agg(F.min(F.when(F.col("empty"), F.col("moment"))).alias("alerted_at"))


def station_alerts_stream(
    spark: SparkSession, ends: str, target: str, checkpoint: str, stations: DataFrame, available_now: bool = True
) -> StreamingQuery:
    """Keep the alert of each station and day up to date with what ``ride_versions_stream`` writes.

    A batch writes a row for each station and day that it touched; ``alerted_at`` is NULL where there is
    no alert, or no longer one.
    """
    docks = docks_with_capacity(stations)
    changes = stream_session(spark).readStream.schema(ENDS_SCHEMA).option("maxFileAge", ANY_AGE).parquet(f"{ends}/epoch=*")
    days = changes.groupBy("station_id", "day").agg(F.collect_set(F.struct("row", "moment", "bikes_out", "current")).alias("ends"))
    write_epoch = _epoch_writer(target)

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(first_shortages(batch.join(docks, "station_id")).select(*ALERTS_SCHEMA.fieldNames()), epoch_id)

    return _run(days.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that stand now."""
    return read_latest_per_key(spark, target, ALERTS_SCHEMA, ["station_id", "day"]).filter("alerted_at IS NOT NULL")
