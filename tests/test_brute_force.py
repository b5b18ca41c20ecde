"""Jobs without a SQL restatement, checked against brute force or stated bounds."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck, scale_dir
from ridewash.operators import graph, nearest
from ridewash.plans import approximate, models, network
from ridewash.plans.cleaning_sql import CLEANED_CTE


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(3)
    # Made-up station positions: a dense city cluster plus a few far away ones.
    stations = [(f"S{i:03d}", 41.8 + rnd.uniform(-0.2, 0.2), -87.7 + rnd.uniform(-0.2, 0.2)) for i in range(60)]
    stations += [("F1", -33.9, 151.2), ("F2", 64.1, -21.9), ("F3", 41.8, 179.99), ("T1", 41.85, -87.65), ("T0", 41.85, -87.65)]
    points = [(41.8 + rnd.uniform(-0.5, 0.5), -87.7 + rnd.uniform(-0.5, 0.5)) for _ in range(200)]
    points += [(41.85, -87.65), (-33.0, 150.0), (41.8, -179.99), (0.0, 0.0), (89.9, 10.0), (-89.9, -170.0)]
    sdf = spark.createDataFrame(stations, "station_id string, lat double, lng double")
    pdf = spark.createDataFrame(points, "lat double, lng double")
    got = {(r.lat, r.lng): (r.nearest_station_id, r.km) for r in nearest.nearest_for_points(pdf, sdf).collect()}
    want = nearest.brute_force_nearest(points, stations)
    assert len(got) == len(set(points))
    for p, (sid, km) in zip(points, want):
        assert got[p][0] == sid, (p, got[p], sid, km)
        assert math.isclose(got[p][1], km, rel_tol=1e-9, abs_tol=1e-9)


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(5)
    # Made-up weighted route graph with a dangling node and a self loop.
    edges = [(f"n{rnd.randrange(12)}", f"n{rnd.randrange(12)}", rnd.randint(1, 9)) for _ in range(50)]
    edges += [("n3", "dangling", 2), ("n4", "n4", 3)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    got = {r.node: r.score for r in graph.pagerank(df).collect()}
    nodes = sorted(got)
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, wt in edges:
        w[ix[d], ix[s]] += wt
    out = w.sum(axis=0)
    m = np.where(out > 0, w / np.where(out > 0, out, 1), 0)
    p = np.full(n, 1 / n)
    for _ in range(2000):
        p = 0.85 * (m @ p) + (0.85 * p[out == 0].sum() + 0.15) / n
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in nodes:
        assert abs(got[v] - p[ix[v]]) / p[ix[v]] < 1e-4


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    # Made-up name/id pairs forming several components.
    pairs = {(f"name{rnd.randrange(40)}", f"id{rnd.randrange(30):02d}") for _ in range(45)}
    df = spark.createDataFrame(sorted(pairs), "name string, id string")
    got = {(r.side, r.node): (r.component, r.component_size) for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(("left", a))] = find(("right", b))
    groups = {}
    for node in {("left", a) for a, _ in pairs} | {("right", b) for _, b in pairs}:
        groups.setdefault(find(node), []).append(node)
    for members in groups.values():
        label = min(v for side, v in members if side == "right")
        for node in members:
            assert got[node] == (label, len(members))
    assert len(got) == sum(len(m) for m in groups.values())


@pytest.fixture(scope="module")
def exact(sf001):
    con = duck(sf001)
    con.execute(f"CREATE TEMP TABLE cleaned AS WITH {CLEANED_CTE} SELECT * FROM cleaned")
    return con


def test_approx_distinct_within_5_percent(spark, sf001, exact):
    want = dict(exact.execute("SELECT month, count(DISTINCT start_station_name_3) FROM cleaned GROUP BY 1").fetchall())
    got = {r.month: r.distinct_start_stations for r in approximate.approx_distinct_stations_by_month(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_bound(spark, sf001, exact):
    got = approximate.approx_duration_quantiles_by_member(spark, sf001).collect()
    groups = {}
    for m, d in exact.execute("SELECT member_casual, trip_duration_minutes::DOUBLE FROM cleaned").fetchall():
        groups.setdefault(m, []).append(d)
    assert len(got) == 5 * len(groups)
    for r in got:
        vals = sorted(groups[r.member_casual])
        n = len(vals)
        lo = vals[max(0, math.floor((r.p - 0.01) * n) - 1)]
        hi = vals[min(n - 1, math.ceil((r.p + 0.01) * n))]
        assert lo <= r.minutes <= hi and r.minutes in vals


def test_approx_median_by_station(spark, sf001, exact):
    groups = {}
    for s, d in exact.execute("SELECT start_station_name_3, trip_duration_minutes::DOUBLE FROM cleaned").fetchall():
        groups.setdefault(s, []).append(d)
    for r in approximate.approx_median_duration_by_station(spark, sf001).collect():
        vals = sorted(groups[r.start_station_name_3])
        n = len(vals)
        assert r.rides == n
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i for i, v in enumerate(vals, start=1) if v == r.median_minutes]
        assert any(abs(k - n / 2) <= slack + 1 for k in ranks)


def test_heavy_hitter_routes(spark, sf001, exact):
    n = exact.execute("SELECT count(*) FROM cleaned").fetchall()[0][0]
    counts = dict(
        ((a, b), c)
        for a, b, c in exact.execute("SELECT start_station_name_3, end_station_name_3, count(*) FROM cleaned GROUP BY ALL").fetchall()
    )
    got = {(r.start_station_name_3, r.end_station_name_3): r.rides_estimate for r in approximate.approx_top_routes(spark, sf001).collect()}
    for k, c in counts.items():
        if c >= 0.005 * n:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.0025 * n and abs(est - counts[k]) <= 0.001 * n


def test_stratified_sample_bounds(spark):
    table = scale_dir("sf0.1")
    sample = approximate.stratified_trip_sample(spark, table, seed=11)
    other = approximate.stratified_trip_sample(spark, table, seed=12)
    from ridewash.plans.cleaning import cleaned

    sizes = dict(cleaned(spark, table).groupBy("member_casual").count().collect())
    got = dict(sample.groupBy("member_casual").count().collect())
    for m, n in sizes.items():
        k = got.get(m, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    a = {r.ride_id for r in sample.select("ride_id").collect()}
    b = {r.ride_id for r in other.select("ride_id").collect()}
    assert a != b


def test_member_classifier_auc(spark, sf001):
    from ridewash.operators.ml import roc_auc

    scored = models.member_type_classifier(spark, scale_dir("sf0.01"))
    assert scored.filter(~F.substring("ride_id", -1, 1).isin("0", "1", "2")).count() == 0
    assert scored.filter((F.col("p_member") < 0) | (F.col("p_member") > 1)).count() == 0
    assert roc_auc(scored) >= 0.6


def test_demand_forecast_is_seasonal_mean(spark, sf001, exact):
    fc = models.station_demand_forecast(spark, sf001)
    rows = fc.collect()
    assert rows and len(rows) == 168 * len({r.start_station_name_3 for r in rows})
    hours = sorted({r.forecast_hour for r in rows})
    assert (hours[-1] - hours[0]).total_seconds() <= 167 * 3600
    last = exact.execute("SELECT max(date_trunc('hour', started_at)) FROM cleaned").fetchall()[0][0]
    assert hours[0] > last


def test_start_point_clusters_cover_dockless_starts(spark, sf001):
    out = models.start_point_clusters(spark, sf001, k=5)
    from ridewash.sources.tables import scan_trips

    n = scan_trips(spark, sf001).filter(
        F.col("start_station_name").isNull() & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
    ).count()
    assert out.agg(F.sum("trips")).first()[0] == n
    assert out.count() <= 5


def test_communities_cover_every_station(spark, sf001):
    out = network.station_communities(spark, sf001)
    from ridewash.plans.cleaning import cleaned

    c = cleaned(spark, sf001)
    stations = {r[0] for r in c.select("start_station_name_3").union(c.select("end_station_name_3")).distinct().collect()}
    rows = out.collect()
    assert {r.station for r in rows} == stations
    assert all(r.community in stations for r in rows)


def test_exact_median_matches_statistics(spark):
    import statistics

    from ridewash.operators.quantiles import exact_median, exact_medians

    rnd = random.Random(31)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3001)]
    rows += [("even", float(x)) for x in (4, 1, 3, 2)]
    rows += [("ties", 5.0)] * 6 + [("ties", 7.0)] * 6
    rows += [("one", 2.5), ("nulls", None), ("nulls", 9.0), ("nulls", 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "x").collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert got == {g: statistics.median(v) for g, v in groups.items()}
    both = {r.g: (r.a, r.b) for r in exact_medians(df.withColumn("y", -F.col("x")), ["g"], ["x", "y"], ["a", "b"]).collect()}
    assert all(both[g] == (statistics.median(v), -statistics.median(v)) for g, v in groups.items())
