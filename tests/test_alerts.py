"""Alerts for empty stations are raised, corrected and withdrawn as made-up trip files arrive."""

import datetime as dt

import pytest

from ridewash.schema import STATIONS_SCHEMA, TRIP_FILES_SCHEMA, TRIPS_SCHEMA
from ridewash.streaming import alerts


def at(hour, day=1):
    return dt.datetime(2023, 5, day, hour)


def ride(name, file_id, start=None, started=None, end=None, ended=None):
    return (name, "classic_bike", started, ended, None, start, None, end, None, None, None, None, "member", file_id)


OLD, NEW = 1, 2
DELIVERIES = {
    "first": [ride("a", OLD, "S", at(8)), ride("b", OLD, "S", at(9), "S", at(20)), ride("b", OLD, "S", at(9), "S", at(20))],
    "raises": [ride("c", OLD, "S", at(10)), ride("d", OLD, None, at(7), "S", None)],
    "corrects": [ride("a", NEW, "S", at(11))],
    "withdraws": [ride("c", NEW, "R", at(10))],
}
STANDING = {"first": set(), "raises": {at(10)}, "corrects": {at(11)}, "withdraws": set()}


@pytest.mark.parametrize("order", [["first", "raises", "corrects", "withdraws"], ["corrects", "first", "withdraws", "raises"]])
def test_alerts_follow_the_latest_versions(spark, tmp_path, order):
    """Every delivery restarts both queries from their checkpoints."""
    stations = spark.createDataFrame([("S", "S", "dock", 0.0, 0.0, 3, None, None), ("R", "R", "public_rack", 0.0, 0.0, 0, None, None)], STATIONS_SCHEMA)
    files = spark.createDataFrame([(n, str(n), None, None, at(0, 10 + n), None) for n in (OLD, NEW)], TRIP_FILES_SCHEMA)
    landing, ends, out = (str(tmp_path / name) for name in ("landing", "ends", "alerts"))
    for step in order:
        spark.createDataFrame(DELIVERIES[step], TRIPS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        alerts.ride_versions_stream(spark, landing, ends, str(tmp_path / "c1"), files, stations).awaitTermination()
        alerts.station_alerts_stream(spark, ends, out, str(tmp_path / "c2"), stations).awaitTermination()
        standing = alerts.read_alerts(spark, out).collect()
        if order[0] == "first":
            assert {r.alerted_at for r in standing} == STANDING[step]
            assert all((r.station_id, r.day, r.capacity) == ("S", dt.date(2023, 5, 1), 3) for r in standing)
    assert standing == []


def test_shortages_move_each_day_once(spark):
    day = (("S", dt.date(2023, 5, 1), 1, [(7, at(8), 1, True)]),)
    days = spark.createDataFrame(day, "station_id string, day date, capacity int, ends array<struct<row: long, moment: timestamp_ntz, bikes_out: int, current: boolean>>")
    found = alerts.first_shortages(days)
    assert [r.alerted_at for r in found.collect()] == [at(8)]
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_rides_that_miss_different_values_are_different(spark, tmp_path):
    """Both rides of one id are current, though the hash of a row skips what is missing."""
    stations = spark.createDataFrame([("S", "S", "dock", 0.0, 0.0, 2, None, None)], STATIONS_SCHEMA)
    files = spark.createDataFrame([(OLD, "1", None, None, at(0), None)], TRIP_FILES_SCHEMA)
    landing, ends, out = (str(tmp_path / name) for name in ("landing", "ends", "alerts"))
    first = ride("a", OLD, "S", at(8))
    # The same name stands once as that of the start and once as that of the end.
    rides = [first[:4] + ("x", "S", None) + first[7:], first[:4] + (None, "S", "x") + first[7:]]
    spark.createDataFrame(rides, TRIPS_SCHEMA).coalesce(1).write.parquet(landing)
    alerts.ride_versions_stream(spark, landing, ends, str(tmp_path / "c1"), files, stations).awaitTermination()
    alerts.station_alerts_stream(spark, ends, out, str(tmp_path / "c2"), stations).awaitTermination()
    assert [r.alerted_at for r in alerts.read_alerts(spark, out).collect()] == [at(8)]
