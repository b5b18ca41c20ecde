"""What delivered files change, on small made-up deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridewash.operators.changes import change_log
from ridewash.operators.versions import latest_versions, version_history
from ridewash.schema import TRIP_FILES_SCHEMA, TRIPS_SCHEMA
from ridewash.sources.ledger import FileLedger
from ridewash.sources.ride_tables import TripChangeLog, TripHistory
from ridewash.sources.tables import read_trip_files, scan_trips

NOON = dt.datetime(2023, 5, 1, 12)


def trip(ride, file_id, kind="classic_bike", end="A", lat=1.0):
    return (ride, kind, NOON, NOON + dt.timedelta(minutes=9), "A", "1", end, "2", lat, 1.0, None, None, "member", file_id)


def tables(spark, rows, order):
    files = [(f, f"f{f}", NOON, NOON, NOON + dt.timedelta(days=day), None) for day, f in enumerate(order)]
    return spark.createDataFrame(rows, TRIPS_SCHEMA), spark.createDataFrame(files, TRIP_FILES_SCHEMA)


def entries(log):
    return {(r.ride_id, r.file_id): (r.previous_file_id, r.change, r.changed_columns) for r in log.collect()}


def test_versions_are_sets_of_rows(spark):
    rows = [
        trip("once", 1),
        # Copies do not count, and neither does the sign of a zero.
        trip("same", 1, lat=0.0), trip("same", 1, lat=0.0), trip("same", 2, lat=-0.0),
        trip("fixed", 1, end=None), trip("fixed", 2, end="B"), trip("fixed", 3, end="B"),
        # Each column keeps its two values, but they pair up differently.
        trip("swapped", 1, "x", "B"), trip("swapped", 1, "y", "C"), trip("swapped", 2, "x", "C"), trip("swapped", 2, "y", "B"),
        # One of two rows goes.
        trip("fewer", 1, end="B"), trip("fewer", 1, end="C"), trip("fewer", 3, end="C"),
        # File 9 is not in the list of files, so it comes first.
        trip("unlisted", 9), trip("unlisted", 1),
    ]
    trips, files = tables(spark, rows, order=[1, 3, 2])
    assert entries(change_log(trips, files)) == {
        ("once", 1): (None, "new", []),
        ("same", 1): (None, "new", []),
        ("same", 2): (1, "repeated", []),
        ("fixed", 1): (None, "new", []),
        ("fixed", 3): (1, "corrected", ["end_station_name"]),
        ("fixed", 2): (3, "repeated", []),
        ("swapped", 1): (None, "new", []),
        ("swapped", 2): (1, "corrected", []),
        ("fewer", 1): (None, "new", []),
        ("fewer", 3): (1, "corrected", ["end_station_name"]),
        ("unlisted", 9): (None, "new", []),
        ("unlisted", 1): (9, "repeated", []),
    }


def test_log_grows_by_the_new_files_only(spark, tmp_path):
    rows = [trip("a", 1), trip("b", 1), trip("a", 2, end="B"), trip("c", 2), trip("a", 3, end="B")]
    trips, files = tables(spark, rows, order=[1, 2, 3])
    log = TripChangeLog(spark, str(tmp_path / "log"))
    assert log.read().isEmpty()
    steps = [log.append(trips.filter(f"file_id <= {last}"), files) for last in (1, 1, 3, 3)]
    assert steps == [1, 1, 2, 2]
    assert log.read().count() == 5
    assert entries(log.read()) == entries(change_log(trips, files))


@pytest.mark.parametrize("table,whole", [(TripChangeLog, change_log), (TripHistory, version_history)])
def test_files_may_arrive_in_any_order(spark, tmp_path, table, whole):
    rows = [trip("a", 1), trip("b", 1), trip("a", 2, end="B"), trip("c", 2), trip("a", 3, end="B"), trip("b", 3, end="C"), trip("d", 3)]
    trips, files = tables(spark, rows, order=[1, 2, 3])
    wanted = sorted(map(str, whole(trips, files).collect()))
    for arrival in [(3, 1, 2), (2, 3, 1)]:
        stored = table(spark, str(tmp_path / "-".join(map(str, arrival))))
        for i in range(3):
            stored.append(trips.filter(F.col("file_id").isin(*arrival[: i + 1])), files)
        assert sorted(map(str, stored.read().collect())) == wanted


def test_a_step_that_stops_before_it_is_recorded_leaves_no_trace(spark, tmp_path, monkeypatch):
    rows = [trip("a", 1), trip("b", 1), trip("a", 2, end="B"), trip("c", 2)]
    trips, files = tables(spark, rows, order=[1, 2])
    log = TripChangeLog(spark, str(tmp_path / "log"))
    log.append(trips.filter("file_id = 1"), files)
    before = entries(log.read())
    with monkeypatch.context() as stop:
        # Made-up failure: the data is written, the ledger is not.
        stop.setattr(FileLedger, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            log.append(trips, files)
    assert entries(log.read()) == before
    log.append(trips, files)
    assert log.read().count() == 4 and entries(log.read()) == entries(change_log(trips, files))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_gives_the_rides_as_known_on_any_date(spark, tmp_path, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    trips, files = scan_trips(spark, folder), read_trip_files(spark, folder)
    history = TripHistory(spark, str(tmp_path / "history"))
    history.append(trips.filter("file_id % 2 = 0"), files)
    history.append(trips, files)
    moments = sorted({r.published_at for r in files.collect()})
    for moment in (moments[0] - dt.timedelta(days=1), moments[len(moments) // 2], moments[-1]):
        later = files.filter(F.col("published_at") > moment).select("file_id")
        wanted = latest_versions(trips.join(later, "file_id", "left_anti"), files)
        found = history.as_of(moment)
        assert found.count() == wanted.count() and found.exceptAll(wanted).isEmpty()
