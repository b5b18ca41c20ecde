"""Jobs without a SQL statement, recomputed by brute force over the smallest tables."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from compare import duck, scale_dir
from ridewash.plans import cleaning, models, network
from ridewash.plans.cleaning_sql import CLEANED_CTE
from ridewash.sources.tables import load_name_rules
from test_name_rules_random import plain_normalize


@pytest.fixture(scope="module")
def small():
    return scale_dir("sf0.001")


@pytest.fixture(scope="module")
def con(small):
    c = duck(small)
    c.execute(f"CREATE TEMP TABLE cleaned AS WITH {CLEANED_CTE} SELECT * FROM cleaned")
    return c


def test_fixpoint_by_brute_force(spark, small, con):
    rules = load_name_rules(spark, small)
    names = [r[0] for r in con.execute(
        "SELECT start_station_name FROM trips WHERE start_station_name IS NOT NULL "
        "UNION SELECT end_station_name FROM trips WHERE end_station_name IS NOT NULL").fetchall()]
    want = {}
    for raw in names:
        name, rounds = raw, 0
        while True:
            _, nxt, _ = plain_normalize(name, rules)
            if nxt == name:
                break
            name, rounds = nxt, rounds + 1
        want[raw] = (name, rounds)
    got = {r.raw_name: (r.final_name, r.rounds) for r in cleaning.strip_affixes_to_fixpoint(spark, small).collect()}
    assert got == want


def test_pagerank_by_power_iteration(spark, small, con):
    edges = con.execute("SELECT start_station_name_3, end_station_name_3, count(*) FROM cleaned GROUP BY ALL").fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[b], ix[a]] += c
    out = w.sum(axis=0)
    m = np.where(out > 0, w / np.where(out > 0, out, 1), 0)
    p = np.full(n, 1 / n)
    for _ in range(3000):
        p = 0.85 * (m @ p) + (0.85 * p[out == 0].sum() + 0.15) / n
    got = {r.station: r.score for r in network.station_pagerank(spark, small).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - p[ix[v]]) / p[ix[v]] for v in nodes) < 1e-4


def test_communities_by_label_propagation(spark, small, con):
    rows = con.execute("SELECT start_station_name_3, end_station_name_3, count(*) FROM cleaned GROUP BY ALL").fetchall()
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    weight = defaultdict(float)
    for a, b, c in rows:
        if a != b:
            weight[(a, b)] += c
            weight[(b, a)] += c
    neighbours = defaultdict(list)
    for (a, b), c in weight.items():
        neighbours[a].append((b, c))
    label = {v: v for v in nodes}
    while True:
        wishes = {}
        for v in nodes:
            votes = defaultdict(float)
            for u, c in neighbours[v]:
                votes[label[u]] += c
            if votes:
                new = min(votes, key=lambda k: (-votes[k], k))
                if votes[new] > votes.get(label[v], 0):
                    wishes[v] = (new, votes[new] - votes.get(label[v], 0))
        if not wishes:
            break
        clash = lambda v, u: u in wishes and (wishes[v][0] == label[u] or wishes[u][0] == label[v])
        first = lambda v: (-wishes[v][1], v)
        moves = {v: new for v, (new, _) in wishes.items() if not any(clash(v, u) and first(u) < first(v) for u, _ in neighbours[v])}
        label.update(moves)
    got = {r.station: (r.community, r.community_size) for r in network.station_communities(spark, small).collect()}
    sizes = defaultdict(int)
    for v in nodes:
        sizes[label[v]] += 1
    assert got == {v: (label[v], sizes[label[v]]) for v in nodes}


def test_forecast_is_the_seasonal_mean(spark, small, con):
    hourly = con.execute(
        "SELECT start_station_name_3, epoch(date_trunc('hour', started_at))::BIGINT // 3600 AS h, count(*) "
        "FROM cleaned GROUP BY ALL").fetchall()
    lo = min(h for _, h, _ in hourly)
    last = max(h for _, h, _ in hourly)
    first = lo
    occ = defaultdict(int)
    for h in range(first, last + 1):
        occ[(h + 72) % 168] += 1
    per_slot = defaultdict(int)
    for s, h, c in hourly:
        if h >= first:
            per_slot[(s, (h + 72) % 168)] += c
    want = {}
    for h in range(last + 1, last + 169):
        slot = (h + 72) % 168
        for s in {s for s, _ in per_slot}:
            want[(s, h)] = per_slot.get((s, slot), 0) / occ[slot] if occ[slot] else 0
    got = {}
    for r in models.station_demand_forecast(spark, small).collect():
        h = int((r.forecast_hour - dt.datetime(1970, 1, 1)).total_seconds()) // 3600
        got[(r.start_station_name_3, h)] = r.expected_departures
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


def test_clusters_hold_the_points_nearest_to_them(spark, small, con):
    pts = con.execute(
        "SELECT start_lat, start_lng FROM trips WHERE start_station_name IS NULL "
        "AND start_lat IS NOT NULL AND start_lng IS NOT NULL").fetchall()
    mean_lat = sum(p[0] for p in pts) / len(pts)
    kx, ky = 111.32 * math.cos(math.radians(mean_lat)), 110.57
    clusters = models.start_point_clusters(spark, small, k=6).collect()
    centers = {r.cluster_id: (r.center_lng * kx, r.center_lat * ky) for r in clusters}
    counts = defaultdict(int)
    for lat, lng in pts:
        x, y = lng * kx, lat * ky
        best = min(centers, key=lambda c: ((x - centers[c][0]) ** 2 + (y - centers[c][1]) ** 2, c))
        counts[best] += 1
    assert {r.cluster_id: r.trips for r in clusters} == dict(counts)
