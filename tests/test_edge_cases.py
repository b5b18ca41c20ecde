"""Rides, files and networks that the delivered tables do not contain."""

import datetime as dt
import os

import numpy as np

from ridewash.operators.graph import pagerank
from ridewash.operators.timeseries import bikes_in_use_by_hour
from ridewash.sources.tables import scan_trips
from ridewash.streaming.trips import read_trip_stream


def test_hours_in_use_start_at_the_first_start(spark):
    at = lambda day, minute: dt.datetime(2023, 1, day, 8, minute)
    rides = spark.createDataFrame([(at(3, 5), at(3, 20)), (at(3, 10), at(2, 10))], "started_at timestamp_ntz, ended_at timestamp_ntz")
    assert [tuple(r) for r in bikes_in_use_by_hour(rides).collect()] == [(at(3, 0), 0)]


def test_small_nodes_are_as_exact_as_large_ones(spark):
    pairs = [(f"a{i}", f"b{i}", 1) for i in range(3000)] + [("x", "y", 1), ("y", "x", 1)]
    scores = {r.node: r.score for r in pagerank(spark.createDataFrame(pairs, "src string, dst string, weight long")).collect()}
    a, b, x = 1.0, 1.85, 1 / 0.15
    total = 3000 * (a + b) + 2 * x
    assert np.allclose([scores["a5"], scores["b5"], scores["x"]], [a / total, b / total, x / total], rtol=1e-4)


def test_streams_take_files_of_any_age(spark, sf001, tmp_path):
    landing, ages = tmp_path / "landing", [0, 400, 1]
    landing.mkdir()
    part = scan_trips(spark, sf001).limit(5).coalesce(1)
    counts = []
    for i, days in enumerate(ages):
        part.write.parquet(str(tmp_path / f"part{i}"))
        name = next(f for f in os.listdir(tmp_path / f"part{i}") if f.endswith(".parquet"))
        os.rename(tmp_path / f"part{i}" / name, landing / f"{i}.parquet")
        when = dt.datetime.now().timestamp() - days * 86400
        os.utime(landing / f"{i}.parquet", (when, when))
        query = (
            read_trip_stream(spark, str(landing)).writeStream.foreachBatch(lambda batch, _: counts.append(batch.count()))
            .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    assert sum(counts) == 15
