"""Stations that can be reached from each other by rides within a given time."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.operators.quantiles import exact_median
from ridewash.operators.tiles import TILE_ROWS
from ridewash.session import reliable_checkpoint

# Medians of hundredths of a minute are whole thousandths, which add up without error.
PARTS = 1000


def ride_times(cleaned: DataFrame) -> DataFrame:
    """(from_station, to_station, time): the median ride between different stations, in thousandths of a minute."""
    rides = cleaned.select(F.col("start_station_name_3").alias("from_station"), F.col("end_station_name_3").alias("to_station"), "trip_duration_minutes")
    medians = exact_median(rides.filter("from_station <> to_station"), ["from_station", "to_station"], "trip_duration_minutes", "time")
    return medians.withColumn("time", F.round(F.col("time") * PARTS).cast("long"))


def reachable_within(times: DataFrame, minutes: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The pairs of different stations with a chain of rides of at most ``minutes``, and the shortest one's time.

    Every round joins the ways found so far end to end, which doubles the rides that a way may have, and
    ends when none gets shorter.  In a busy network nearly every pair of stations has a way, and each pair
    can change bikes nearly anywhere.  So the stations are cut into strips of about ``tile_rows``, and a
    task compares the ways between two strips through a third one, of which it returns only the shortest.
    """
    limit = minutes * PARTS
    ways = reliable_checkpoint(times.filter(F.col("time") <= limit))
    strips = math.ceil(ways.select(F.explode(F.array("from_station", "to_station"))).distinct().count() / tile_rows)
    strip = lambda name: F.pmod(F.xxhash64(name), F.lit(strips)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(strips - 1)))
    tile = ["start", "change", "end"]

    def join_ways(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
        return _shortest_of_two(first, second, limit)

    shorter = strips > 0
    while shorter:
        first = ways.select("*", strip("from_station").alias("start"), strip("to_station").alias("change"), every.alias("end"))
        step = [F.col("from_station").alias("at"), F.col("to_station").alias("next"), F.col("time").alias("more")]
        second = ways.select(*step, every.alias("start"), strip("from_station").alias("change"), strip("to_station").alias("end"))
        longer = first.groupBy(*tile).cogroup(second.groupBy(*tile)).applyInPandas(join_ways, "from_station string, to_station string, time long")
        both = ways.withColumn("known", F.col("time")).unionByName(longer.withColumn("known", F.lit(None).cast("long")))
        found = reliable_checkpoint(both.groupBy("from_station", "to_station").agg(F.min("time").alias("time"), F.min("known").alias("known")))
        shorter = not found.filter("known IS NULL OR time < known").isEmpty()
        ways = found.drop("known")
    return ways.select("from_station", "to_station", (F.col("time").cast("decimal(18,0)") / PARTS).cast("decimal(15,3)").alias("minutes"))


def _shortest_of_two(first: pd.DataFrame, second: pd.DataFrame, limit: int) -> pd.DataFrame:
    """The shortest ways of at most ``limit`` that are one of ``first`` followed by one of ``second``."""
    if first.empty or second.empty:
        return pd.DataFrame(columns=["from_station", "to_station", "time"], dtype=object)
    starts, from_names = pd.factorize(first["from_station"])
    ends, to_names = pd.factorize(second["next"])
    changes, names = pd.factorize(pd.concat([first["to_station"], second["at"]]))
    before = np.full((len(names), len(from_names)), limit + 1, np.int64)
    after = np.full((len(names), len(to_names)), limit + 1, np.int64)
    before[changes[: len(first)], starts] = first["time"]
    after[changes[len(first) :], ends] = second["more"]
    least = np.full((len(from_names), len(to_names)), limit + 1, np.int64)
    sums = np.empty_like(least)
    for to_change, from_change in zip(before, after):
        np.minimum(least, np.add(to_change[:, None], from_change, out=sums), out=least)
    i, j = np.nonzero(least <= limit)
    found = pd.DataFrame({"from_station": np.asarray(from_names, object)[i], "to_station": np.asarray(to_names, object)[j], "time": least[i, j]})
    return found[found["from_station"] != found["to_station"]]
