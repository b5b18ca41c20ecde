"""Weeks in which a station's share of all departures changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewash.session import stored

LEAST_WEEKS = 4
SAME_COST = 1e-9


def demand_shifts(cleaned: DataFrame, station: str = "start_station_name_3", least_weeks: int = LEAST_WEEKS) -> DataFrame:
    """The boundaries between runs of weeks with a steady share of all departures, for each station that has any.

    Weeks run from Monday to Sunday.  Among all ways to cut them into runs of at least ``least_weeks``, the
    one that explains the station's departures best is taken, where each boundary has to earn its place.  A
    share hides season and weather, which move all stations alike.

    Rides are counted by station and week before anything else, so a station has one row a week.
    """
    week = F.trunc(F.to_date("started_at"), "week").alias("week")
    counts = stored(cleaned.groupBy(F.col(station).alias("station"), week).agg(F.count("*").alias("rides")), "weekly-departures")
    weeks = counts.groupBy("week").agg(F.sum("rides").alias("rides")).orderBy("week").toPandas()

    def shifts(own: pd.DataFrame) -> pd.DataFrame:
        rides = own.set_index("week")["rides"].reindex(weeks["week"], fill_value=0).to_numpy()
        cuts = best_cuts(rides, weeks["rides"].to_numpy(), least_weeks)
        edges = [0, *cuts, len(weeks)]
        shares = [rides[a:b].sum() / weeks["rides"].to_numpy()[a:b].sum() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({station: own["station"].iloc[0], "changed_on": weeks["week"].to_numpy()[cuts], "share_before": shares[:-1], "share_after": shares[1:]})

    return counts.groupBy("station").applyInPandas(shifts, f"{station} string, changed_on date, share_before double, share_after double")


def best_cuts(rides: np.ndarray, all_rides: np.ndarray, least: int) -> list[int]:
    """Where to cut the weeks into runs of at least ``least``, so that the total cost is the lowest.

    A run with C of S rides costs -C * ln(C / S), and each cut ln(weeks).  Equal totals are settled by
    fewer cuts, then by the earlier first difference.  The best cuts of the last weeks are found first
    and then used for longer and longer stretches.
    """
    weeks = len(rides)
    if weeks < 2 * least:
        return []
    own, total = (np.concatenate([[0], np.cumsum(n)]).astype(np.float64) for n in (rides, all_rides))
    cost, number, following = np.full(weeks, np.inf), np.zeros(weeks, np.int64), np.full(weeks, weeks)
    for start in range(weeks - least, -1, -1):
        # A run ends with the last week, or at a cut from which the rest can be cut further.
        ends = np.array([weeks, *range(start + least, weeks - least + 1)])
        c, s = own[ends] - own[start], total[ends] - total[start]
        run = -c * np.log(np.where(c > 0, c, s) / s)
        costs, cuts = run, np.zeros(len(ends), np.int64)
        costs[1:] += np.log(weeks) + cost[ends[1:]]
        cuts[1:] = 1 + number[ends[1:]]
        equal = np.flatnonzero(costs <= costs.min() + SAME_COST)
        best = min(equal, key=lambda i: (cuts[i], ends[i]))
        cost[start], number[start], following[start] = costs[best], cuts[best], ends[best]
    found, at = [], following[0]
    while at < weeks:
        found.append(int(at))
        at = following[at]
    return found
