"""Models over cleaned trips, built with Spark MLlib.

Features are assembled with built-in expressions and ``FeatureHasher`` (no
vocabulary is collected to the driver), and models train with MLlib's
distributed optimisers, so training data never leaves the executors.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.functions.geo import haversine_km
from ridewash.operators import timeseries
from ridewash.session import reliable_checkpoint

NUMERIC_FEATURES = ("log_minutes", "minutes", "km", "has_coords", "round_trip", "weekend", "hour_sin", "hour_cos")
CATEGORICAL_FEATURES = ("rideable_type", "day_of_week", "month", "start_hour_s", "start_station_name_3", "end_station_name_3")


def trip_features(df: DataFrame) -> DataFrame:
    """Model inputs derived from a cleaned trip's attributes (never its id, file or class)."""
    import math

    minutes = F.col("trip_duration_minutes").cast("double")
    have = F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull() & F.col("end_lat").isNotNull() & F.col("end_lng").isNotNull()
    hour = F.col("start_hour").cast("double")
    return df.withColumns(
        {
            "minutes": minutes,
            "log_minutes": F.log1p(F.greatest(minutes, F.lit(0.0))),
            "km": F.when(have, haversine_km("start_lat", "start_lng", "end_lat", "end_lng")).otherwise(F.lit(0.0)),
            "has_coords": have.cast("double"),
            "round_trip": (F.col("start_station_name_3") == F.col("end_station_name_3")).cast("double"),
            "weekend": F.col("day_of_week").isin("SAT", "SUN").cast("double"),
            "hour_sin": F.sin(hour * F.lit(2 * math.pi / 24)),
            "hour_cos": F.cos(hour * F.lit(2 * math.pi / 24)),
            "start_hour_s": F.col("start_hour").cast("string"),
        }
    )


def member_classifier_pipeline(num_features: int = 1 << 14, reg: float = 0.01) -> Pipeline:
    hashed = FeatureHasher(inputCols=list(CATEGORICAL_FEATURES), outputCol="cat", numFeatures=num_features)
    numeric = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="num_raw", handleInvalid="keep")
    scaled = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    both = VectorAssembler(inputCols=["num", "cat"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[hashed, numeric, scaled, both, lr])


def is_test_row(ride_id: str = "ride_id", digits: str = "012"):
    """Hold-out rule: rides whose id ends in one of ``digits``."""
    return F.substring(F.col(ride_id), -1, 1).isin(*list(digits))


def member_type_predictions(cleaned: DataFrame) -> DataFrame:
    """Train on labelled rides outside the hold-out, predict the hold-out.

    Labelled rows have ``member_casual`` exactly 'member' or 'casual'.
    Returns ride_id, member_casual, p_member and predicted per hold-out row.
    """
    labelled = cleaned.filter(F.col("member_casual").isin("member", "casual"))
    data = trip_features(labelled).withColumn("label", (F.col("member_casual") == "member").cast("double"))
    train = data.filter(~is_test_row())
    test = data.filter(is_test_row())
    model = member_classifier_pipeline().fit(train)
    scored = model.transform(test).withColumn("p_member", vector_to_array("probability")[1])
    return scored.select(
        "ride_id",
        "member_casual",
        F.col("p_member").cast("double"),
        F.when(F.col("p_member") >= 0.5, F.lit("member")).otherwise(F.lit("casual")).alias("predicted"),
    )


def roc_auc(scored: DataFrame, label_col: str = "member_casual", positive: str = "member", score_col: str = "p_member") -> float:
    """Area under the ROC curve, computed with MLlib's distributed evaluator."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select((F.col(label_col) == positive).cast("double").alias("label"), F.col(score_col).alias("raw"))
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", metricName="areaUnderROC").evaluate(data)


def hourly_departures(df: DataFrame, station: str = "start_station_name_3") -> DataFrame:
    """Departures per station and wall-clock hour index (hours since the epoch)."""
    return df.groupBy(station, timeseries.hour_index_floor("started_at").alias("h")).agg(F.count(F.lit(1)).alias("n"))


def demand_forecast(df: DataFrame, horizon_hours: int = 168, station: str = "start_station_name_3") -> DataFrame:
    """Seasonal forecast of hourly departures per station for the next ``horizon_hours``.

    For each station and hour of the week, the forecast is the mean count over all past weeks
    (zeros included: a slot's count is divided by how often that slot occurs in the history).
    History ends at the last observed hour, and forecasts start at the hour after it.  Output:
    station, forecast_hour, expected_departures, for every station and hour.
    """
    hourly = reliable_checkpoint(hourly_departures(df, station))
    first, last = hourly.agg(F.min("h"), F.max("h")).first()
    if last is None:
        return df.sparkSession.createDataFrame([], f"{station} string, forecast_hour timestamp_ntz, expected_departures double")
    # Hour 0 of the epoch (1970-01-01) is a Thursday; the slot is the hour of the week.
    slot = F.pmod(F.col("h") + F.lit(72), F.lit(168)).alias("slot")
    per_slot = hourly.groupBy(station, slot).agg(F.sum("n").alias("n"))
    ahead = F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon_hours))).alias("h")
    wanted = per_slot.select(station).distinct().select(station, ahead).select(station, "h", slot)
    # The history holds the hours h - 168, h - 336, ... that are not before its first one.
    weeks_back = F.ceil((F.col("h") - F.lit(last)) / 168)
    occurrences = F.floor((F.col("h") - weeks_back * 168 - F.lit(first)) / 168) + 1
    rate = F.when(F.col("n").isNull(), 0.0).otherwise(F.col("n") / occurrences)
    return wanted.join(per_slot, [station, "slot"], "left").select(
        station, timeseries.hour_start(F.col("h")).alias("forecast_hour"), rate.alias("expected_departures")
    )


def dockless_start_clusters(trips: DataFrame, k: int | None = None, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """K-means clusters of dockless trip start points, as candidate station sites.

    Points are projected to kilometres on a local plane (longitude scaled by
    the cosine of the mean latitude) so distances are comparable in both
    directions.  Without ``k``, the number of sites follows the data: the root of half the number
    of distinct points.  Output: cluster_id, center_lat, center_lng, trips, and
    mean_km, the mean distance of members to the centre.
    """
    # k-means passes over the points many times: it gets each distinct one once, weighted by its
    # trips, from a checkpoint that survives the loss of an executor.
    pts = reliable_checkpoint(
        trips.filter(F.col("start_station_name").isNull() & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
        .groupBy("start_lat", "start_lng")
        .agg(F.count(F.lit(1)).cast("double").alias("trips"))
    )
    mean_lat, points = pts.agg(F.sum(F.col("start_lat") * F.col("trips")) / F.sum("trips"), F.count(F.lit(1))).first()
    if mean_lat is None:
        return trips.sparkSession.createDataFrame(
            [], "cluster_id int, center_lat double, center_lng double, trips long, mean_km double"
        )
    k = k or math.ceil(math.sqrt(points / 2))
    kx = 111.32 * math.cos(math.radians(mean_lat))
    ky = 110.57
    xy = pts.select("start_lat", "start_lng", "trips", (F.col("start_lng") * kx).alias("x"), (F.col("start_lat") * ky).alias("y"))
    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(xy)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id", weightCol="trips").fit(feats)
    assigned = model.transform(feats)
    centers = trips.sparkSession.createDataFrame(
        [(i, float(c[1]) / ky, float(c[0]) / kx) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, center_lat double, center_lng double",
    )
    return (
        assigned.join(F.broadcast(centers), "cluster_id")
        .groupBy("cluster_id", "center_lat", "center_lng")
        .agg(
            F.sum("trips").cast("long").alias("trips"),
            (F.sum(haversine_km("start_lat", "start_lng", "center_lat", "center_lng") * F.col("trips")) / F.sum("trips")).alias("mean_km"),
        )
    )
