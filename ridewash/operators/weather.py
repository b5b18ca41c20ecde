"""How riding responds to the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewash.operators.timeseries import hour_index_floor

DEGREES_PER_BAND = 5


def response_to_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides per class, temperature band and wet or dry hours, against the usual rides at such times.

    Usual rides are the class's mean over all hours of the same month, hour of day and part of the week,
    so seasons and rush hours don't pass for effects of the weather.  Hours without a complete reading,
    or before the first or after the last ride, are left out.  Rides are counted by hour before they
    meet the weather.
    """
    rides = (
        trips.filter("member_casual IN ('member', 'casual')")
        .groupBy("member_casual", hour_index_floor("started_at").alias("hour"))
        .agg(F.count_distinct("ride_id").alias("rides"))
    )
    span = rides.agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("temperature_c", "precipitation_mm"))
    hours = (
        weather.filter((F.date_trunc("hour", "observed_at") == F.col("observed_at")) & F.expr(complete))
        .withColumn("hour", hour_index_floor("observed_at"))
        .join(F.broadcast(span), F.col("hour").between(F.col("first_hour"), F.col("last_hour")))
        .withColumn("member_casual", F.explode(F.array(F.lit("member"), F.lit("casual"))))
    )
    alike = Window.partitionBy(
        "member_casual", F.date_trunc("month", "observed_at"), F.hour("observed_at"), F.weekday("observed_at") < 5
    )
    counted = hours.join(rides, ["member_casual", "hour"], "left").withColumn("rides", F.coalesce("rides", F.lit(0)))
    band = (F.floor(F.col("temperature_c") / DEGREES_PER_BAND) * DEGREES_PER_BAND).cast("int")
    return (
        counted.withColumn("usual", F.avg("rides").over(alike))
        .groupBy("member_casual", band.alias("temperature_from"), (F.col("precipitation_mm") > 0).alias("wet"))
        .agg(F.count("*").alias("hours"), F.sum("rides").alias("rides"), F.sum("usual").alias("usual_rides"))
        .withColumn("ratio", F.try_divide("rides", "usual_rides"))
    )
