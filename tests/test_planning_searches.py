"""Searches for the best moves, names, chains and cuts, each against trying everything."""

import datetime as dt
import heapq
import itertools
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import scale_dir
from ridewash.operators.directory import closest_directory_names
from ridewash.operators.reach import reachable_within
from ridewash.operators.rebalance import cheapest_flow, rebalancing_moves
from ridewash.operators.shifts import best_cuts
from ridewash.plans import directory, network, planning
from ridewash.plans.cleaning import cleaned
from ridewash.plans.files import latest_trip_versions, merged_cleaned_trips
from ridewash.sources.tables import load_name_rules, read_stations


def test_flows_cost_the_least_of_all():
    draw = np.random.default_rng(1)
    for _ in range(200):
        supply, demand = (draw.integers(1, 4, n) for n in draw.integers(1, 4, 2))
        cost = draw.random((len(supply), len(demand))).round(1)
        flow = cheapest_flow(cost, supply, demand)
        senders, receivers = np.repeat(np.arange(len(supply)), supply), np.repeat(np.arange(len(demand)), demand)
        if len(senders) < len(receivers):
            least = min(cost[senders, list(p)].sum() for p in set(itertools.permutations(receivers.tolist(), len(senders))))
        else:
            least = min(cost[list(p), receivers].sum() for p in set(itertools.permutations(senders.tolist(), len(receivers))))
        assert math.isclose((flow * cost).sum(), least, abs_tol=1e-6)
        assert flow.min() >= 0 and flow.sum() == min(supply.sum(), demand.sum())
        assert (flow.sum(axis=1) <= supply).all() and (flow.sum(axis=0) <= demand).all()


def km(a, b):
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371.0 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2))


def test_nights_are_planned_in_tasks_of_their_own(spark):
    gains = [(dt.date(2023, 1, day), name, gain, 41.0, lng) for day in range(1, 21) for name, gain, lng in (("a", 2, -87.0), ("b", -2, -87.5))]
    moves = rebalancing_moves(spark.createDataFrame(gains, "day date, station_id string, gain long, lat double, lng double"))
    tasks = [r.task for r in moves.select(F.spark_partition_id().alias("task")).collect()]
    assert len(tasks) == 20 and len(set(tasks)) > 10


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_no_change_of_a_nights_moves_saves_driving(spark, scale):
    folder = scale_dir(scale)
    gains, place = defaultdict(dict), {r.station_id: (r.lat, r.lng) for r in read_stations(spark, folder).collect()}
    for r in latest_trip_versions(spark, folder).collect():
        for station, at, bikes in ((r.start_station_id, r.started_at, -1), (r.end_station_id, r.ended_at, 1)):
            if station in place and at is not None:
                gains[at.date()][station] = gains[at.date()].get(station, 0) + bikes
    moves = defaultdict(dict)
    for r in planning.overnight_rebalancing_moves(spark, folder).collect():
        assert r.bikes > 0 and math.isclose(r.distance_km, km(place[r.from_station_id], place[r.to_station_id]), abs_tol=1e-9)
        moves[r.day][r.from_station_id, r.to_station_id] = r.bikes
    for day, gain in gains.items():
        plus, minus = {s: g for s, g in gain.items() if g > 0}, {s: -g for s, g in gain.items() if g < 0}
        sent, got = defaultdict(int), defaultdict(int)
        for (a, b), n in moves[day].items():
            sent[a] += n
            got[b] += n
        assert all(n <= plus.get(s, 0) for s, n in sent.items()) and all(n <= minus.get(s, 0) for s, n in got.items())
        assert sum(sent.values()) == min(sum(plus.values()), sum(minus.values()))
        # A plan is the cheapest if no round trip through changed moves is shorter than nothing.
        ways = {("pool", s): 0.0 for s in plus if sent[s] < plus[s]} | {(s, "pool"): 0.0 for s in plus if sent[s]}
        if sum(plus.values()) < sum(minus.values()):
            ways = {(s, "pool"): 0.0 for s in minus if got[s] < minus[s]} | {("pool", s): 0.0 for s in minus if got[s]}
        ways |= {(a, b): km(place[a], place[b]) for a in plus for b in minus} | {(b, a): -km(place[a], place[b]) for a, b in moves[day]}
        length = dict.fromkeys([*gain, "pool"], 0.0)
        for _ in range(len(length) + 1):
            shorter = False
            for (a, b), d in ways.items():
                if length[a] + d < length[b] - 1e-7:
                    length[b], shorter = length[a] + d, True
            if not shorter:
                break
        assert not shorter


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("block", [7, 512])
def test_closest_names_match_a_comparison_with_all(spark, block):
    folder = scale_dir("sf0.001")
    rules, stations = load_name_rules(spark, folder), read_stations(spark, folder)
    from ridewash.functions import names as nm

    known = [(r.station_id, r.station_name, r.n.lower()) for r in stations.select("station_id", "station_name", nm.normalize_name("station_name", rules).alias("n")).collect()]
    unknown = directory.unknown_station_names(spark, folder).select("name_3")
    # Made-up names: nothing, a tie, and far from all.
    asked = unknown.unionByName(spark.createDataFrame([("",), ("Ünknown & ünknown",), (known[0][1].upper(),)], "name_3 string"))
    found = {tuple(r) for r in closest_directory_names(asked, stations, rules, block).collect()}
    wanted = set()
    for (name,) in asked.collect():
        far = [(edits(name.lower(), n), i, s) for i, s, n in known]
        wanted |= {(name, i, s, e) for e, i, s in far if e == min(far)[0]}
    assert found == wanted
    assert closest_directory_names(asked, stations.limit(0), rules).count() == 0


def test_shortest_chains_match_dijkstra(spark):
    folder = scale_dir("sf0.001")
    rides = defaultdict(list)
    for r in cleaned(spark, folder).select("start_station_name_3", "end_station_name_3", "trip_duration_minutes").collect():
        rides[r[0], r[1]].append(Fraction(r[2]))
    ways = defaultdict(dict)
    for (a, b), times in rides.items():
        times.sort()
        ways[a][b] = (times[(len(times) - 1) // 2] + times[len(times) // 2]) / 2
    wanted = {}
    for start in list(ways):
        done, queue = {}, [(Fraction(0), start)]
        while queue:
            time, at = heapq.heappop(queue)
            if at not in done and time <= 30:
                done[at] = time
                for b, more in ways[at].items():
                    heapq.heappush(queue, (time + more, b))
        wanted |= {(start, b): time for b, time in done.items() if b != start}
    found = {(r.from_station, r.to_station): Fraction(r.minutes) for r in network.stations_within_30_minutes(spark, folder).collect()}
    assert found == wanted and any(b not in ways[a] or t < ways[a][b] for (a, b), t in found.items())


def test_shortest_chains_across_strips_of_stations(spark):
    """A made-up ring of 23 stations with a few shortcuts, in strips of about four stations."""
    draw, n = np.random.default_rng(4), 23
    time = np.full((n, n), 10**6)
    time[np.arange(n), (np.arange(n) + 1) % n] = draw.integers(1000, 3000, n)
    time[draw.integers(0, n, 9), draw.integers(0, n, 9)] = draw.integers(2000, 40000, 9)
    rides = [(f"s{a}", f"s{b}", int(time[a, b])) for a in range(n) for b in range(n) if a != b and time[a, b] < 10**6]
    for change in range(n):
        time = np.minimum(time, time[:, change, None] + time[change])
    found = reachable_within(spark.createDataFrame(rides, "from_station string, to_station string, time long"), 30, tile_rows=4).collect()
    wanted = {(f"s{a}", f"s{b}", int(time[a, b])) for a in range(n) for b in range(n) if a != b and time[a, b] <= 30000}
    assert {(r.from_station, r.to_station, int(r.minutes * 1000)) for r in found} == wanted and len(found) == len(wanted)


def all_cuts(weeks, least, start=0):
    yield []
    for cut in range(start + least, weeks - least + 1):
        yield from ([cut, *rest] for rest in all_cuts(weeks, least, cut))


def cost_of(cuts, rides, total):
    edges = [0, *cuts, len(rides)]
    runs = [(sum(rides[a:b]), sum(total[a:b])) for a, b in zip(edges, edges[1:])]
    return sum(-c * math.log(c / s) for c, s in runs if c) + len(cuts) * math.log(len(rides))


def test_cuts_match_an_exhaustive_search():
    draw = np.random.default_rng(2)
    some = 0
    for _ in range(150):
        weeks = int(draw.integers(1, 19))
        total = draw.integers(50, 90, weeks) if draw.random() < 0.7 else np.full(weeks, 60)
        rides = draw.binomial(total, np.where(np.arange(weeks) < draw.integers(1, 19), draw.choice([0, 0.1, 0.4]), draw.choice([0, 0.1, 0.4])))
        ways = [(cost_of(cuts, rides.tolist(), total.tolist()), len(cuts), cuts) for cuts in all_cuts(weeks, 4)]
        least = min(ways)[0]
        wanted = min((n, cuts) for cost, n, cuts in ways if cost <= least + 1e-9)[1]
        assert best_cuts(rides, total, 4) == wanted
        some += bool(wanted)
    assert some > 20


def test_shares_on_both_sides_of_a_shift(spark):
    folder = scale_dir("sf0.01")
    found = planning.station_demand_shifts(spark, folder).collect()
    weekly = merged_cleaned_trips(spark, folder).groupBy("start_station_name_3", F.date_trunc("week", "started_at").cast("date").alias("week")).count().collect()
    total, own = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for station, week, n in weekly:
        total[week] += n
        own[station][week] += n
    weeks = sorted(total)
    wanted = set()
    for station, counts in own.items():
        rides = np.array([counts[w] for w in weeks])
        every = np.array([total[w] for w in weeks])
        edges = [0, *best_cuts(rides, every, 4), len(weeks)]
        share = [rides[a:b].sum() / every[a:b].sum() for a, b in zip(edges, edges[1:])]
        wanted |= {(station, weeks[cut], round(a, 12), round(b, 12)) for cut, a, b in zip(edges[1:-1], share, share[1:])}
    assert {(r[0], r[1], round(r[2], 12), round(r[3], 12)) for r in found} == wanted and wanted
