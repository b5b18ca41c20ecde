"""Bikes to move between stations overnight, with the least driving."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.functions.geo import EARTH_RADIUS_KM

MOVES = "day date, from_station_id string, to_station_id string, bikes long, distance_km double"
# Ways whose lengths differ by less than this, in km, are equally long.
SAME_KM = 1e-9
# Tasks among which the days are dealt out.
DAY_TASKS = 200


def station_gains(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """(day, station_id, gain, lat, lng): arrivals minus departures, for stations of the directory where they differ.

    An end without a station or a time is left out; the other end still counts.  Ends are added up in
    every task before they are shuffled, so a busy station sends few rows.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("day"), F.lit(-1).alias("bikes")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("day"), F.lit(1).alias("bikes")),
    )
    gains = rides.select(F.inline(ends)).filter("station_id IS NOT NULL AND day IS NOT NULL").groupBy("day", "station_id").agg(F.sum("bikes").alias("gain"))
    return gains.filter("gain <> 0").join(stations.select("station_id", "lat", "lng"), "station_id")


def rebalancing_moves(gains: DataFrame) -> DataFrame:
    """The moves that undo each day's ``gains`` with the fewest bike kilometres.

    Stations that gained bikes send them to those that lost some, until one side is settled.  A day has
    at most one row for each station, however many rides it had, so each is planned in one task.  Its rows
    are few but take long, so the number of tasks is fixed: Spark would choose it by the rows' size.
    """
    return gains.select("day", "station_id", "gain", "lat", "lng").repartition(DAY_TASKS, "day").groupBy("day").applyInPandas(_moves_of_day, MOVES)


def _moves_of_day(gains: pd.DataFrame) -> pd.DataFrame:
    gains = gains.sort_values("station_id")
    senders, receivers = gains[gains["gain"] > 0], gains[gains["gain"] < 0]
    km = _distances(senders, receivers)
    bikes = cheapest_flow(km, senders["gain"].to_numpy(), -receivers["gain"].to_numpy())
    i, j = np.nonzero(bikes)
    ids = senders["station_id"].to_numpy()[i], receivers["station_id"].to_numpy()[j]
    return pd.DataFrame({"day": gains["day"].iloc[0], "from_station_id": ids[0], "to_station_id": ids[1], "bikes": bikes[i, j], "distance_km": km[i, j]})


def _distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Haversine distances in km from every row of ``a`` to every row of ``b``."""
    (lat_a, lng_a), (lat_b, lng_b) = (np.radians(side[["lat", "lng"]].to_numpy(np.float64)).T for side in (a, b))
    part = np.sin((lat_b - lat_a[:, None]) / 2) ** 2 + np.cos(lat_a)[:, None] * np.cos(lat_b) * np.sin((lng_b - lng_a[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(part, 1)))


def cheapest_flow(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """How much each sender (row) gives to each receiver (column), at the least total cost.

    As much is moved as the smaller side allows.  Each round finds the cheapest way from a sender with
    something left to every receiver, where a way may also take back what was given before, and sends
    along these ways what they can carry.  So what has been moved is always moved at the least cost.
    """
    if supply.sum() < demand.sum():
        return cheapest_flow(cost.T, demand, supply).T
    left, wanted, flow = supply.copy(), demand.copy(), np.zeros(cost.shape, np.int64)
    while wanted.any():
        length, giver, taken_from = _cheapest_ways(cost, flow, left)
        for receiver in np.argsort(length, kind="stable"):
            if wanted[receiver]:
                way = [(giver[receiver], receiver)]
                while (back := taken_from[way[-1][0]]) >= 0:
                    way.append((giver[back], back))
                # Between two steps, a sender gives less to the receiver that the next step serves instead.
                less = [(way[i][0], way[i + 1][1]) for i in range(len(way) - 1)]
                amount = min([wanted[receiver], left[way[-1][0]], *(flow[step] for step in less)])
                for step in way:
                    flow[step] += amount
                for step in less:
                    flow[step] -= amount
                wanted[receiver] -= amount
                left[way[-1][0]] -= amount
    return flow


def _cheapest_ways(cost: np.ndarray, flow: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each receiver the cost of its way and who gives to it; for each sender the receiver it takes from, or -1."""
    to_sender, taken_from = np.where(left > 0, 0.0, np.inf), np.full(len(left), -1)
    to_receiver, giver = np.full(cost.shape[1], np.inf), np.full(cost.shape[1], -1)
    places = np.arange(cost.shape[1])
    given_by, given_to = np.nonzero(flow)
    new = np.flatnonzero(left > 0)
    while True:
        ways = to_sender[new, None] + cost[new]
        best = ways.argmin(axis=0)
        shorter = ways[best, places] < to_receiver - SAME_KM
        to_receiver, giver = np.where(shorter, ways[best, places], to_receiver), np.where(shorter, new[best], giver)
        back = to_receiver[given_to] - cost[given_by, given_to]
        order = np.lexsort((back, given_by))
        senders, first = np.unique(given_by[order], return_index=True)
        order = order[first]
        shorter = back[order] < to_sender[senders] - SAME_KM
        if not shorter.any():
            return to_receiver, giver, taken_from
        new = senders[shorter]
        to_sender[new], taken_from[new] = back[order][shorter], given_to[order][shorter]
