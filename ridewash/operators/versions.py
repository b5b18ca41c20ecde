"""Delivered files and trip versions: lineage, row-count checks, latest versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewash.operators.joins import bounded_broadcast
from ridewash.schema import RAW_COLUMNS
from ridewash.session import stored


def tag_with_file(trips: DataFrame, files: DataFrame, cols=("file_name", "published_at")) -> DataFrame:
    """Every trip row plus its file's attributes (NULL for an unknown file)."""
    dim = bounded_broadcast(files.select("file_id", *cols))
    return trips.join(dim, "file_id", "left").select(*RAW_COLUMNS, *cols)


def file_row_count_check(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Actual against declared row count for every delivered file."""
    actual = trips.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.col("actual_rows"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return (
        files.select("file_id", "file_name", "declared_rows")
        .join(actual, "file_id", "left")
        .withColumn("actual_rows", F.coalesce("actual_rows", F.lit(0)).cast("long"))
        .withColumn("status", status)
        .select("file_id", "file_name", "declared_rows", "actual_rows", "status")
    )


def late_rows_by_file(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Rows per file and how many started before or after the file's period."""
    dim = bounded_broadcast(files.select("file_id", "period_start", "period_end", F.lit(True).alias("_known")))
    joined = trips.select("file_id", "started_at").join(dim, "file_id", "left")
    known = F.max(F.col("_known").isNotNull())
    return joined.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(known, F.count_if(F.col("started_at") < F.col("period_start"))).alias("late_rows"),
        F.when(known, F.count_if(F.col("started_at") >= F.col("period_end"))).alias("early_rows"),
    )


def file_rank(published_at: Column, file_id: Column) -> Column:
    """Sort key of a file in delivery order: unknown files first, then by time, then id."""
    return F.struct(published_at.isNotNull().alias("known"), published_at.alias("published_at"), file_id.alias("file_id"))


def latest_files(trips: DataFrame, files: DataFrame) -> DataFrame:
    """The latest published file that carries each ride: ``ride_id`` and ``version``, its ``file_rank``."""
    dim = bounded_broadcast(files.select("file_id", "published_at"))
    ranked = trips.select("ride_id", "file_id").join(dim, "file_id", "left")
    return ranked.groupBy("ride_id").agg(F.max(file_rank(F.col("published_at"), F.col("file_id"))).alias("version"))


def repeated_rides(trips: DataFrame) -> DataFrame:
    """Ids of the rides with more than one row, as a stored table.

    Few rides are delivered twice, so jobs that compare the rows of a ride find these ids first, by
    shuffling one narrow column, and move whole rows for them only.
    """
    counts = trips.groupBy("ride_id").agg(F.count("*").alias("n"))
    return stored(counts.filter("n > 1").select("ride_id"), "repeated-rides")


def rows_of(trips: DataFrame, rides: DataFrame) -> DataFrame:
    """The rows of ``trips`` whose ride is in ``rides``."""
    return trips.join(rides, trips["ride_id"].eqNullSafe(rides["ride_id"]), "left_semi")


def rows_without(trips: DataFrame, rides: DataFrame) -> DataFrame:
    """The rows of ``trips`` whose ride is not in ``rides``."""
    return trips.join(rides, trips["ride_id"].eqNullSafe(rides["ride_id"]), "left_anti")


def latest_versions(trips: DataFrame, files: DataFrame) -> DataFrame:
    """The distinct rows of each ride in the latest published file that carries it.

    A ride with one row is its own latest version.  Only the rows of the other rides are shuffled.
    """
    trips = trips.select(*RAW_COLUMNS)
    repeated = repeated_rides(trips)
    copies = rows_of(trips, repeated)
    latest = latest_files(copies, files).select("ride_id", "version.file_id")
    return rows_without(trips, repeated).unionByName(
        copies.join(latest, ["ride_id", "file_id"], "left_semi").select(*RAW_COLUMNS).distinct()
    )


def version_history(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each ride, with ``valid_from`` and ``valid_to``, the period in which it was current.

    A version is the ride's distinct rows in a file.  It is current from the file's publication, or since
    ever if the file is not listed, until that of the next file with the ride; NULL means that it still
    is.  Versions that another file replaced at the same moment never were current and are left out.
    Only rides with several rows are shuffled.
    """
    trips, files = trips.select(*RAW_COLUMNS), files.select("file_id", "published_at")
    repeated = repeated_rides(trips)
    once = tag_with_file(rows_without(trips, repeated), files, ["published_at"])
    once = once.select(*RAW_COLUMNS, F.col("published_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    copies = rows_of(trips, repeated)
    carried = tag_with_file(copies, files, ["published_at"]).select("ride_id", "file_id", "published_at").distinct()
    order = Window.partitionBy("ride_id").orderBy(file_rank(F.col("published_at"), F.col("file_id")))
    replaced_at_once = F.lead("file_id").over(order).isNotNull() & F.lead("published_at").over(order).eqNullSafe(F.col("published_at"))
    periods = carried.select(
        "ride_id", "file_id", F.col("published_at").alias("valid_from"), F.lead("published_at").over(order).alias("valid_to"), replaced_at_once.alias("gone")
    )
    several = copies.distinct().join(periods.filter("NOT gone").drop("gone"), ["ride_id", "file_id"])
    return once.unionByName(several.select(*once.columns))


def file_ingest_counts(trips: DataFrame, files: DataFrame, kept: Column) -> DataFrame:
    """Rows per delivered file and how many pass cleaning, with file name and time."""
    counts = trips.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(kept).alias("cleaned_rows")
    )
    dim = bounded_broadcast(files.select("file_id", "file_name", "published_at"))
    return counts.join(dim, "file_id", "left").select("file_id", "file_name", "published_at", "rows", "cleaned_rows")
