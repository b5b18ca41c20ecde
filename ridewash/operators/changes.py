"""What each delivered file changes: rides it adds, corrects or repeats, and monthly counts it moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewash.operators.versions import file_rank, repeated_rides, rows_of, rows_without
from ridewash.plans.steps import kept
from ridewash.rules import NameRules
from ridewash.schema import RAW_COLUMNS, TRIP_COLUMNS


def deliveries(trips: DataFrame, files: DataFrame) -> DataFrame:
    """One row for each ride and file that carries it: the ride's files before and after, and its place among them."""
    carried = trips.select("ride_id", "file_id").distinct().join(files.select("file_id", "published_at"), "file_id", "left")
    order = Window.partitionBy("ride_id").orderBy("rank")
    return carried.withColumn("rank", file_rank(F.col("published_at"), F.col("file_id"))).select(
        "ride_id",
        "file_id",
        F.lag("file_id").over(order).alias("previous_file_id"),
        F.lead("file_id").over(order).alias("next_file_id"),
        F.row_number().over(order).alias("n"),
    )


def _as_text(trips: DataFrame, column: str) -> Column:
    """The exact value as text; both zeros of a double read the same."""
    value = F.col(column)
    return (value + 0.0 if trips.schema[column].dataType.typeName() == "double" else value).cast("string")


def change_log(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Whether each file's version of a ride is new, corrected or a repetition of the one before.

    A version is the set of the ride's distinct rows in the file.  Every value of such a set is
    followed through the ride's files: where it appears or vanishes, its column has changed.  So no
    version is ever gathered in one place, however many rows it has.
    """
    repeated = repeated_rides(trips)
    once = rows_without(trips, repeated).select(
        "file_id", "ride_id", F.lit(None).cast("long").alias("previous_file_id"), F.lit("new").alias("change"), F.array().cast("array<string>").alias("changed_columns")
    )
    copies = rows_of(trips, repeated)
    steps = deliveries(copies, files)
    values = [_as_text(trips, c) for c in TRIP_COLUMNS]
    # The last entry is the whole row: rows can differ although each column holds the same values.
    entries = F.posexplode(F.array(*values, F.to_json(F.array(*values)))).alias("place", "value")
    held = copies.join(steps, ["ride_id", "file_id"]).select("ride_id", "n", F.col("next_file_id").isNull().alias("last"), entries).distinct()
    through = Window.partitionBy("ride_id", "place", "value").orderBy("n")
    appears = (F.col("n") > 1) & ~F.lag("n").over(through).eqNullSafe(F.col("n") - 1)
    vanishes = ~F.col("last") & ~F.lead("n").over(through).eqNullSafe(F.col("n") + 1)
    changed = (
        held.select("ride_id", "place", F.array(F.when(appears, F.col("n")), F.when(vanishes, F.col("n") + 1)).alias("at"))
        .select("ride_id", "place", F.explode("at").alias("n"))
        .filter("n IS NOT NULL")
        .groupBy("ride_id", "n")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    names = F.array(*[F.lit(c) for c in TRIP_COLUMNS])
    columns = F.transform(F.filter("places", lambda p: p < len(TRIP_COLUMNS)), lambda p: F.get(names, p))
    change = F.when(F.col("n") == 1, "new").when(F.col("places").isNull(), "repeated").otherwise("corrected")
    several = steps.join(changed, ["ride_id", "n"], "left").select(
        "file_id", "ride_id", "previous_file_id", change.alias("change"), F.coalesce(columns, F.array().cast("array<string>")).alias("changed_columns")
    )
    return once.unionByName(several)


def monthly_rides_as_published(trips: DataFrame, files: DataFrame, rules: NameRules) -> DataFrame:
    """How every file moved the number of cleaned rides of each month.

    A file adds the rides of its versions and takes away those of the versions they replace, so one
    pass over the trips gives the counts after every file.
    """
    month = F.trunc(F.to_date("started_at"), "month").alias("month_start")
    repeated = repeated_rides(trips)
    once = rows_without(trips, repeated).filter(kept(rules)).select("file_id", month, F.lit(1).alias("change"))
    copies = rows_of(trips, repeated)
    following = deliveries(copies, files).select("ride_id", "file_id", "next_file_id")
    moves = F.array(
        F.struct("file_id", "month_start", F.lit(1).alias("change")),
        F.struct(F.col("next_file_id").alias("file_id"), "month_start", F.lit(-1).alias("change")),
    )
    several = (
        copies.select(*RAW_COLUMNS).distinct().filter(kept(rules)).select("ride_id", "file_id", month)
        .join(following, ["ride_id", "file_id"])
        .select(F.inline(moves))
        .filter("file_id IS NOT NULL")
    )
    changes = once.unionByName(several).groupBy("file_id", "month_start").agg(F.sum("change").alias("change")).filter("change <> 0")
    so_far = Window.partitionBy("month_start").orderBy(file_rank(F.col("published_at"), F.col("file_id"))).rowsBetween(Window.unboundedPreceding, 0)
    return changes.join(files.select("file_id", "published_at"), "file_id", "left").select(
        "file_id", "published_at", "month_start", F.sum("change").over(so_far).alias("rides"), "change"
    )
