"""Riders over time: who was active, who becomes a member, and who is likely to."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewash.session import stored

# Log2 of a sketch's registers.  Its estimates have a standard error of 0.8 %.
SKETCH_SIZE = 14

HORIZON_DAYS = 90
FEATURES = ["rides", "recent_rides", "active_days", "days_since_first", "days_since_last", "workday_share", "commute_share", "minutes"]


def rides_of_riders(trips: DataFrame, accounts: DataFrame) -> DataFrame:
    """The trips whose rider is known, with ``rider_id``."""
    known = accounts.filter(F.col("rider_id").isNotNull()).select("ride_id", "rider_id")
    return trips.join(known, "ride_id")


def daily_activity(trips: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per day with sketches of the riders and start stations of that day.

    Sketches can be merged, so a table of them answers how many riders or stations were active in any
    period, which daily counts can't: those count a rider once for each day.
    """
    rides = trips.select("ride_id", F.to_date("started_at").alias("day"), "start_station_id").join(
        accounts.select("ride_id", "rider_id"), "ride_id", "left"
    )
    return rides.groupBy("day").agg(
        F.hll_sketch_agg("rider_id", SKETCH_SIZE).alias("riders"), F.hll_sketch_agg("start_station_id", SKETCH_SIZE).alias("stations")
    )


def active_in_periods(activity: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimates of the riders and start stations active in each period, from ``daily_activity`` alone.

    ``periods`` has ``first_day`` and ``last_day``, both included, and its other columns are kept.
    Periods without a ride are left out.
    """
    days = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return (
        days.join(activity, "day")
        .groupBy(*periods.columns)
        .agg(F.hll_union_agg("riders").alias("riders"), F.hll_union_agg("stations").alias("stations"))
        .select(
            *periods.columns,
            F.hll_sketch_estimate("riders").cast("double").alias("active_riders"),
            F.hll_sketch_estimate("stations").cast("double").alias("start_stations"),
        )
    )


def _first(member_casual: str) -> Column:
    return F.min(F.when(F.col("member_casual") == member_casual, F.col("started_at")))


def conversion_by_month(trips: DataFrame, accounts: DataFrame) -> DataFrame:
    """How many casual riders of each first month became members, and when.

    ``joined_month`` is NULL for those who never did.  Riders whose first casual ride didn't come
    before their first member ride are left out.  Only sums leave the rides of a very busy rider, and
    adaptive execution splits them where they meet the rider's dates.
    """
    rides = rides_of_riders(trips, accounts).select("ride_id", "rider_id", "member_casual", "started_at")
    riders = rides.groupBy("rider_id").agg(_first("casual").alias("first_casual"), _first("member").alias("joined_at"))
    riders = riders.filter("first_casual IS NOT NULL AND (joined_at IS NULL OR joined_at > first_casual)")
    casual = rides.filter("member_casual = 'casual'").groupBy("ride_id", "rider_id").agg(F.min("started_at").alias("started_at"))
    before = (
        casual.join(riders, "rider_id")
        .filter("joined_at IS NULL OR started_at < joined_at")
        .groupBy("rider_id", "first_casual", "joined_at")
        .agg(F.count("*").alias("casual_rides"))
    )
    month = lambda column: F.to_date(F.date_trunc("month", column))
    cells = before.groupBy(month("first_casual").alias("first_month"), month("joined_at").alias("joined_month")).agg(
        F.count("*").alias("riders"), F.avg("casual_rides").alias("mean_casual_rides")
    )
    starters = before.groupBy(month("first_casual").alias("first_month")).agg(F.count("*").alias("starters"))
    return cells.join(starters, "first_month").select(
        "first_month", "joined_month", "riders", (F.col("riders") / F.col("starters")).alias("share"), "mean_casual_rides"
    )


def casual_rider_features(rides: DataFrame, as_of: Column) -> DataFrame:
    """One row per rider who rode before ``as_of``, but never as a member, with what their rides show.

    ``joins`` tells whether they took a member ride within the horizon from then on, ``joined`` whether
    they ever did.  The features use rides before ``as_of`` alone.
    """
    start = F.col("started_at")
    past, member = start < as_of, F.col("member_casual") == "member"
    casual = past & (F.col("member_casual") == "casual")
    day = F.to_date(start)
    days_ago = F.datediff(as_of, start)
    hour = F.hour(start)
    workday = F.weekday(start) < 5
    commute = workday & (hour.between(6, 9) | hour.between(16, 18))
    minutes = F.timestamp_diff("SECOND", start, F.col("ended_at")) / 60
    share = lambda condition: F.avg(F.when(casual, condition.cast("double")))
    riders = rides.groupBy("rider_id").agg(
        F.count_if(past & member).alias("member_rides"),
        F.log1p(F.count_if(casual)).alias("rides"),
        F.log1p(F.count_if(casual & (days_ago <= 30))).alias("recent_rides"),
        F.log1p(F.approx_count_distinct(F.when(casual, day))).alias("active_days"),
        F.log1p(F.max(F.when(casual, days_ago)).cast("double")).alias("days_since_first"),
        F.log1p(F.min(F.when(casual, days_ago)).cast("double")).alias("days_since_last"),
        share(workday).alias("workday_share"),
        share(commute).alias("commute_share"),
        F.log1p(F.coalesce(F.avg(F.when(casual & minutes.between(0, 1440), minutes)), F.lit(0.0))).alias("minutes"),
        F.count_if(casual).alias("casual_rides"),
        F.max(member & ~past).alias("later"),
        F.max(member & ~past & (start < as_of + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS"))).alias("soon"),
    )
    riders = riders.filter("casual_rides > 0 AND member_rides = 0")
    yes = lambda column: F.coalesce(column, F.lit(False))
    return riders.select("rider_id", *FEATURES, yes(F.col("later")).alias("joined"), yes(F.col("soon")).cast("double").alias("joins"))


def conversion_scores(trips: DataFrame, accounts: DataFrame) -> DataFrame:
    """How likely each casual rider is to take a member ride within 90 days, as of two moments.

    E is the end of the data and T lies 90 days before it.  Each model learns from the riders as they
    were 90 days before its moment, so it never sees what came after.  Where those riders hold only one
    outcome, everybody gets the same score: the share that joined, with one rider of each outcome added.
    """
    columns = ["rider_id", "member_casual", "started_at", "ended_at"]
    rides = stored(rides_of_riders(trips, accounts).filter("member_casual IN ('casual', 'member')").select(*columns), "rider-rides")
    last_day = trips.agg(F.max(F.to_date("started_at"))).first()[0]
    at = lambda horizons: F.date_add(F.lit(last_day).cast("date"), 1 - HORIZON_DAYS * horizons).cast("timestamp_ntz")
    scored = []
    riders = [stored(casual_rider_features(rides, at(k)), "casual-riders") for k in (0, 1, 2)]
    for k in (1, 0):
        scores = _scores(learn=riders[k + 1], apply=riders[k])
        joined = F.col("joined") if k else F.lit(None).cast("boolean")
        scored.append(scores.select(at(k).alias("as_of"), "rider_id", "score", joined.alias("joined")))
    return scored[0].unionByName(scored[1])


def _scores(learn: DataFrame, apply: DataFrame) -> DataFrame:
    riders, joined = learn.agg(F.count("*"), F.sum("joins")).first()
    if not 0 < (joined or 0) < riders:
        return apply.withColumn("score", F.lit(((joined or 0) + 1) / (riders + 2)))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True).fit(assembler.transform(learn))
    ready = lambda df: scaler.transform(assembler.transform(df))
    model = LogisticRegression(labelCol="joins", regParam=0.01).fit(ready(learn))
    return model.transform(ready(apply)).withColumn("score", vector_to_array("probability")[1])
