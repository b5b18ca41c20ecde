"""Rides to expect on routes that nobody has ridden yet."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewash.operators.tiles import TILE, in_tiles
from ridewash.session import stored

ROUTE = ["start_station_name_3", "end_station_name_3"]
RANK = 8
FEATURES = ["departures", "arrivals", "affinity", "way_back", "round_trip"]


def monthly_routes(cleaned: DataFrame) -> DataFrame:
    """Rides per route and calendar month."""
    month = F.to_date(F.date_trunc("month", "started_at")).alias("month_start")
    return cleaned.groupBy(*ROUTE, month).agg(F.count("*").alias("rides"))


def _number(station: str) -> Column:
    """A whole number for a station's name; the few stations that share one also share their factors."""
    return F.pmod(F.xxhash64(station), F.lit(2**31 - 1)).cast("int")


def unridden_routes(monthly: DataFrame, month: Column) -> DataFrame:
    """The routes not ridden before ``month`` between stations in use before it, with what speaks for them.

    Affinity comes from factors of the matrix of rides between stations: it is high where stations used
    like the start send rides to stations used like the end.
    """
    start, end = ROUTE
    past = stored(monthly.filter(F.col("month_start") < month).groupBy(*ROUTE).agg(F.sum("rides").alias("rides")), "ridden-routes")
    numbered = past.groupBy(_number(start).alias("user"), _number(end).alias("item")).agg(F.log1p(F.sum("rides")).cast("float").alias("rating"))
    if past.isEmpty():
        factors = [monthly.sparkSession.createDataFrame([], "id int, features array<float>")] * 2
    else:
        model = ALS(rank=RANK, maxIter=5, regParam=0.1, implicitPrefs=True, alpha=10.0, seed=1).fit(numbered)
        factors = [model.userFactors, model.itemFactors]
    sides = []
    for station, total, factor in ((start, "departures", factors[0]), (end, "arrivals", factors[1])):
        used = past.groupBy(F.col(station).alias("station")).agg(F.log(F.sum("rides")).alias(total)).withColumn("id", _number("station"))
        sides.append(stored(used.join(factor, "id").select("station", total, F.col("features").alias(f"{total}_factors")), "station-factors"))
    starts, ends = in_tiles(*sides, "station")
    affinity = sum((F.col("departures_factors")[k] * F.col("arrivals_factors")[k] for k in range(1, RANK)), F.col("departures_factors")[0] * F.col("arrivals_factors")[0])
    pairs = starts.withColumnRenamed("station", start).join(ends.withColumnRenamed("station", end), TILE)
    pairs = pairs.select(*ROUTE, "departures", "arrivals", affinity.cast("double").alias("affinity"))
    back = past.select(F.col(end).alias(start), F.col(start).alias(end), F.log1p("rides").alias("way_back"))
    return (
        pairs.join(past, ROUTE, "left_anti")
        .join(back, ROUTE, "left")
        .withColumn("way_back", F.coalesce("way_back", F.lit(0.0)))
        .withColumn("round_trip", (F.col(start) == F.col(end)).cast("double"))
    )


def expected_rides(monthly: DataFrame) -> DataFrame:
    """Rides to expect on every unridden route in the last month of the data and in the month after it.

    How much each sign weighs is learned from the month before the target: which routes unridden until
    then were first ridden in it.  With rides at random moments, a chance p of any ride in a month means
    -ln(1 - p) rides.  Where no such month exists, or it shows only one outcome, the expected rides are
    in proportion to the start's departures times the end's arrivals.
    """
    monthly = stored(monthly, "monthly-routes")
    last = monthly.agg(F.max("month_start")).first()[0]
    month = lambda k: F.add_months(F.lit(last).cast("date"), k)
    routes = {k: stored(unridden_routes(monthly, month(k)), "unridden-routes") for k in (-1, 0, 1)}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    targets = []
    for k in (0, 1):
        ridden = monthly.filter(F.col("month_start") == month(k - 1)).select(*ROUTE, F.lit(1.0).alias("ridden"))
        learn = routes[k - 1].join(ridden, ROUTE, "left").fillna(0.0, ["ridden"])
        count, hits = learn.agg(F.count("*"), F.sum("ridden")).first()
        if 0 < (hits or 0) < count:
            model = LogisticRegression(labelCol="ridden", regParam=1e-5).fit(assembler.transform(learn))
            chance = F.least(vector_to_array("probability")[1], F.lit(1 - 1e-12))
            scored = model.transform(assembler.transform(routes[k])).withColumn("expected_rides", -F.log1p(-chance))
        else:
            all_rides = monthly.filter(F.col("month_start") < month(k)).agg(F.sum("rides")).first()[0] or 1
            scored = routes[k].withColumn("expected_rides", F.exp(F.col("departures") + F.col("arrivals")) / F.lit(float(all_rides)))
        targets.append(scored.select(month(k).alias("month_start"), *ROUTE, "expected_rides"))
    return targets[0].unionByName(targets[1])
