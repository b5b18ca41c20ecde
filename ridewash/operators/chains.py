"""Chains of rides that typically come before a station runs out of bikes or free docks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewash.operators.timeseries import epoch_micros
from ridewash.session import stored

# Rides count if they happened at most this long before the shortage.
LEAD = "INTERVAL 2 HOURS"
# The next ride of a chain starts at most this many minutes after the last one ended.
PAUSE_MINUTES = 30
# A chain is typical if it came before at least this many of a station's shortages, and one in this many.
LEAST_SHORTAGES = 2
ONE_IN = 5


def shortages(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """The first moment of each day at which a docked station must have been empty, or full.

    Whatever stood there at midnight, a station is empty once departures exceed arrivals by its
    capacity, and full once arrivals exceed departures by it.
    """
    docks = stations.filter("kind = 'dock' AND capacity > 0").select("station_id", "capacity")
    end = lambda station, moment, bikes_out: F.struct(F.col(station).alias("station_id"), F.col(moment).alias("at"), F.lit(bikes_out).alias("n"))
    ends = rides.select(F.inline(F.array(end("origin", "left_at", 1), end("target", "reached_at", -1))))
    # Rides are summed by moment before the running total sees them.
    moments = ends.join(docks, "station_id").groupBy("station_id", "capacity", "at").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("station_id", F.to_date("at")).orderBy("at"))
    kind = F.when(so_far >= F.col("capacity"), "empty").when(-so_far >= F.col("capacity"), "full")
    found = moments.withColumn("shortage", kind).filter("shortage IS NOT NULL")
    return found.groupBy("station_id", "shortage", F.to_date("at").alias("day")).agg(F.min("at").alias("at"))


def shortage_chains(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Typical chains of one or two rides in the two hours before a station ran empty or full.

    ``chain`` lists the station ids that the rides connect.  Its last ride leaves the station that runs
    empty, or reaches the one that fills; with two rides, the first one ended where the last one started,
    up to half an hour before.  ``shortages`` counts the station's shortages that the chain came before,
    and ``share`` relates them to all.  Rides that miss a station, or end before they start, are left out.
    """
    columns = [F.col("start_station_id").alias("origin"), F.col("started_at").alias("left_at"), F.col("end_station_id").alias("target"), F.col("ended_at").alias("reached_at")]
    rides = trips.select("ride_id", *columns).filter("origin IS NOT NULL AND target IS NOT NULL AND reached_at >= left_at")
    rides = stored(rides.distinct(), "station-rides")
    short = stored(shortages(rides, stations), "shortages")
    last = []
    for kind, station, moment in (("empty", "origin", "left_at"), ("full", "target", "reached_at")):
        at_station = rides.withColumn("station_id", F.col(station)).withColumn("day", F.to_date(moment))
        near = F.col(moment).between(F.col("at") - F.expr(LEAD), F.col("at"))
        last.append(at_station.join(short.filter(F.col("shortage") == kind), ["station_id", "day"]).filter(near))
    last = last[0].unionByName(last[1])
    # Rides meet where and when one ends and the next starts: in the same half hour or the one before.
    slot = lambda moment: F.floor(epoch_micros(moment) / (PAUSE_MINUTES * 60_000_000))
    before = rides.select(
        F.col("ride_id").alias("first_ride"), F.col("origin").alias("first_origin"), F.col("target").alias("origin"), F.col("reached_at").alias("met_at"), slot("reached_at").alias("slot")
    )
    pause = F.expr(f"INTERVAL {PAUSE_MINUTES} MINUTES")
    pairs = (
        last.withColumn("slot", F.explode(F.array(slot("left_at") - 1, slot("left_at"))))
        .join(before, ["origin", "slot"])
        .filter(F.col("met_at").between(F.col("left_at") - pause, F.col("left_at")) & (F.col("first_ride") != F.col("ride_id")))
    )
    keys = ["station_id", "shortage"]
    chains = last.select(*keys, "at", F.array("origin", "target").alias("chain")).unionByName(
        pairs.select(*keys, "at", F.array("first_origin", "origin", "target").alias("chain"))
    )
    counts = chains.distinct().groupBy(*keys, "chain").agg(F.count("*").alias("shortages"))
    totals = short.groupBy(*keys).agg(F.count("*").alias("all_shortages"))
    typical = (F.col("shortages") >= LEAST_SHORTAGES) & (F.col("shortages") * ONE_IN >= F.col("all_shortages"))
    return counts.join(totals, keys).filter(typical).select(*keys, "chain", "shortages", (F.col("shortages") / F.col("all_shortages")).alias("share"))
