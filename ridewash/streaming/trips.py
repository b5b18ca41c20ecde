"""Streaming versions of the cleaning job and its running aggregates.

Source: a landing folder of Parquet trip files with the declared 14-column
schema.  A micro-batch takes all files that have arrived, up to ``BATCH_BYTES``,
so a backlog of many small files costs few batches.  Progress and aggregation
state live in each query's checkpoint folder, so a restarted query resumes
without losing or repeating rows.

Every aggregate writes each micro-batch's output to its own
``epoch=<batch id>`` folder, overwriting that folder if the batch is
replayed after a failure, so results are exact and idempotent without
ever rewriting earlier output.  Running station counts keep their state in
the query's state store (update mode; reading takes each key's newest
epoch); hourly departures and the ingest log write per-batch increments
that reading adds up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridewash.operators.joins import bounded_broadcast
from ridewash.plans.steps import CleanOptions, clean_trips, kept
from ridewash.rules import NameRules
from ridewash.schema import TRIPS_SCHEMA
from ridewash.sources.writers import path_exists


ANY_AGE = "36500d"
BATCH_BYTES = 1 << 30
# Tasks that list the files of a micro-batch; Spark would start one for each file.
LISTING_TASKS = 32
# A few thousand stations need few state stores, and each costs files in every micro-batch.
STATION_STATE_PARTITIONS = 16


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for one stream query, with the settings of ``spark`` but for those that many small files need.

    A query keeps the number of its state stores for as long as its checkpoint lives.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
    if state_partitions:
        own.conf.set("spark.sql.shuffle.partitions", min(state_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return own


def read_trip_stream(
    spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES, state_partitions: int | None = None
) -> DataFrame:
    """Stream of delivered trip rows, oldest file first, in micro-batches of whole files with about ``batch_bytes``.

    A file counts whatever its age: Spark would otherwise ignore files that are more than a week
    older than the newest one seen.
    """
    return (
        stream_session(spark, state_partitions)
        .readStream.schema(TRIPS_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", ANY_AGE)
        .parquet(landing)
    )


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def clean_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    rules: NameRules,
    options: CleanOptions = CleanOptions(),
    available_now: bool = True,
) -> StreamingQuery:
    """Clean each arriving row on its own and append it to the Parquet table ``target``.

    The file sink commits each micro-batch atomically with its metadata
    log, so replays after a restart never duplicate rows.
    """
    stream = clean_trips(read_trip_stream(spark, landing), rules, options)
    return _run(stream.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint, available_now)


def read_clean_output(spark: SparkSession, target: str) -> DataFrame:
    """The rows committed by ``clean_stream`` (read through its metadata log)."""
    from ridewash.schema import CLEAN_SCHEMA

    return spark.read.schema(CLEAN_SCHEMA).parquet(target)


def _epoch_writer(target: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").parquet(
            f"{target}/epoch={epoch_id}"
        )

    return write


def read_latest_per_key(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Newest row per key across the epoch folders written by an update-mode query."""
    cols = schema.fieldNames()
    full = T.StructType(list(schema.fields) + [T.StructField("_epoch", T.LongType())])
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).option("basePath", target).parquet(f"{target}/epoch=*")
    values = [c for c in cols if c not in keys]
    newest = F.max(F.struct(F.col("_epoch"), *[F.col(c) for c in values])).alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values]).select(*cols)


STATION_COUNTS_SCHEMA = T.StructType(
    [T.StructField("start_station_name_3", T.StringType()), T.StructField("count_station", T.LongType())]
)


def station_counts_stream(
    spark: SparkSession, landing: str, target: str, checkpoint: str, rules: NameRules, available_now: bool = True
) -> StreamingQuery:
    """Running count of cleaned trips per start station, kept in the query's state store."""
    counts = (
        clean_trips(read_trip_stream(spark, landing, state_partitions=STATION_STATE_PARTITIONS), rules)
        .groupBy("start_station_name_3")
        .agg(F.count(F.lit(1)).alias("count_station"))
    )
    return _run(counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(target)), checkpoint, available_now)


def read_station_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_latest_per_key(spark, target, STATION_COUNTS_SCHEMA, ["start_station_name_3"])


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("start_station_name_3", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("departures", T.LongType()),
    ]
)


MARKS_SCHEMA = "file_id long, before timestamp_ntz, latest timestamp_ntz"


def _delay_micros(delay_hours: float) -> int:
    return int(round(delay_hours * 3600 * 1_000_000))


def hourly_departures_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    rules: NameRules,
    files: DataFrame | None = None,
    delay_hours: float = 72.0,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Hourly departures per cleaned start station with late rows dropped.

    Each delivery sees the watermark of all earlier ones: the greatest
    ``started_at`` among their rows, cleaned or not, minus ``delay_hours``.
    Rows whose one-hour window ends at or before it are dropped.  A delivery
    may arrive as several Parquet files, one after the other; its parts share
    one watermark.  A micro-batch may hold many deliveries: they are put in order
    of arrival, by the times of their files, and each gets its own watermark.
    The batch writes the last one's mark to ``<target>/marks/epoch=<id>`` and
    its window counts to ``<target>/counts/epoch=<id>``; reading sums the
    counts per window.  Replaying a batch overwrites its own folders, and a
    batch only reads the mark of the one before it, so a restart gives the
    same rows.

    Spark's built-in watermark is not used here because its late-row
    filter lags one further micro-batch behind (it applies the previous
    batch's watermark), which would keep rows this rule drops.  With
    ``files``, rows of files not listed there are ignored entirely.
    """
    from ridewash.operators.timeseries import hour_index_floor, hour_start

    marks_path, counts_path = f"{target}/marks", f"{target}/counts"
    dim = bounded_broadcast(files.select("file_id")) if files is not None else None
    delay = F.lit(-_delay_micros(delay_hours))

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.join(dim, "file_id", "left_semi") if dim is not None else batch
        last_marks = f"{marks_path}/epoch={epoch_id - 1}"
        last = spark.read.schema(MARKS_SCHEMA).parquet(last_marks).first() if path_exists(spark, last_marks) else None
        file_id, before, latest = last or (None, None, None)
        deliveries = rows.groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"), F.max("started_at").alias("latest"))
        marks = []
        for delivery in deliveries.orderBy("arrived_at", "file_id").collect():
            if delivery.file_id != file_id:
                file_id, before = delivery.file_id, latest
            latest = max(filter(None, (latest, delivery.latest)), default=None)
            marks.append((file_id, before, latest))
        hour = hour_index_floor("started_at")
        limits = F.broadcast(spark.createDataFrame(marks, MARKS_SCHEMA).select("file_id", F.timestamp_add("MICROSECOND", delay, "before").alias("limit")))
        cleaned = clean_trips(rows, rules).join(limits, "file_id")
        on_time = cleaned.filter(F.col("limit").isNull() | (hour_start(hour + 1) > F.col("limit")))
        counts = on_time.groupBy("start_station_name_3", hour_start(hour).alias("window_start")).agg(
            F.count(F.lit(1)).alias("departures")
        )
        counts.write.mode("overwrite").parquet(f"{counts_path}/epoch={epoch_id}")
        mark = spark.createDataFrame([(file_id, before, latest)], MARKS_SCHEMA)
        mark.write.mode("overwrite").parquet(f"{marks_path}/epoch={epoch_id}")

    trips = read_trip_stream(spark, landing, batch_bytes).select("*", F.col("_metadata.file_modification_time").alias("arrived_at"))
    return _run(trips.writeStream.foreachBatch(write), checkpoint, available_now)


def read_hourly_departures(spark: SparkSession, target: str) -> DataFrame:
    counts_path = f"{target}/counts"
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return (
        spark.read.schema(HOURLY_SCHEMA)
        .parquet(f"{counts_path}/epoch=*")
        .groupBy("start_station_name_3", "window_start")
        .agg(F.sum("departures").cast("long").alias("departures"))
    )


INGEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("cleaned_rows", T.LongType()),
    ]
)


def ingest_log_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    rules: NameRules,
    files: DataFrame,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one log row per delivered file: rows received and rows that pass cleaning.

    Each micro-batch holds whole files, and its counts are kept by file; a replayed batch overwrites its own log folder, so no file is
    logged twice.
    """
    dim = bounded_broadcast(files.select("file_id", "file_name", "published_at"))
    keep = kept(rules)

    def write(batch: DataFrame, epoch_id: int) -> None:
        log = (
            batch.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(keep).alias("cleaned_rows"))
            .join(dim, "file_id", "left")
            .select(*INGEST_LOG_SCHEMA.fieldNames())
        )
        log.write.mode("overwrite").parquet(f"{target}/epoch={epoch_id}")

    return _run(read_trip_stream(spark, landing).writeStream.foreachBatch(write), checkpoint, available_now)


def read_ingest_log(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], INGEST_LOG_SCHEMA)
    parts = spark.read.schema(INGEST_LOG_SCHEMA).parquet(f"{target}/epoch=*")
    # A delivery may arrive as several Parquet files, each logged by its own micro-batch.
    return parts.groupBy("file_id", "file_name", "published_at").agg(F.sum("rows").alias("rows"), F.sum("cleaned_rows").alias("cleaned_rows"))
