"""Stations used alike, and demand on unridden routes, against plain recomputations."""

import numpy as np
import pytest

from compare import scale_dir
from ridewash.operators.rhythms import most_alike, station_rhythms
from ridewash.plans import network
from ridewash.plans.cleaning import cleaned


@pytest.mark.parametrize("scale, tile_rows", [("sf0.001", 1024), ("sf0.01", 17), ("odd", 5)])
def test_alike_stations_match_a_comparison_with_all(spark, scale, tile_rows):
    trips = cleaned(spark, scale_dir(scale))
    rides = trips.select("start_station_name_3", "started_at", "end_station_name_3", "ended_at").collect()
    counts = {}
    for r in rides:
        for station, moment, first in ((r[0], r[1], 0), (r[2], r[3], 48)):
            counts.setdefault(station, np.zeros(96))[first + 24 * (moment.weekday() >= 5) + moment.hour] += 1
    names = sorted(counts)
    unit = np.stack([counts[n] / np.linalg.norm(counts[n]) for n in names])
    exact = unit @ unit.T
    found = {}
    for r in most_alike(station_rhythms(trips), tile_rows=tile_rows).collect():
        found.setdefault(r.station, {})[r.alike_station] = r.similarity
    assert set(found) == (set(names) if len(names) > 1 else set())
    for i, name in enumerate(names):
        best = np.sort(np.delete(exact[i], i))[::-1][:10]
        assert name not in found[name]
        assert sorted(found[name].values(), reverse=True) == pytest.approx(best.tolist())
        assert all(exact[i, names.index(other)] == pytest.approx(s) for other, s in found[name].items())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_unridden_routes_are_complete_and_well_ranked(spark, scale):
    rides = cleaned(spark, scale_dir(scale)).select("started_at", "start_station_name_3", "end_station_name_3").toPandas()
    rides.columns = ["at", "start", "end"]
    rides["month"] = rides["at"].dt.to_period("M")
    rows = network.unridden_route_demand(spark, scale_dir(scale)).toPandas()
    rows.columns = ["month", "start", "end", "expected"]
    assert (rows["expected"] >= 0).all() and np.isfinite(rows["expected"]).all()
    last = rides["month"].max()
    for month in (last, last + 1):
        before = rides[rides["month"] < month]
        ridden = set(zip(before["start"], before["end"]))
        wanted = {(a, b) for a in before["start"].unique() for b in before["end"].unique()} - ridden
        listed = rows[rows["month"].astype(str) == str(month.start_time.date())]
        assert len(listed) == len(wanted) and set(zip(listed["start"], listed["end"])) == wanted
        if month == last:
            now = rides[rides["month"] == month]
            first = set(zip(now["start"], now["end"])) & wanted
            out, back = before["start"].value_counts(), before["end"].value_counts()
            popularity = listed["start"].map(out) * listed["end"].map(back)
            hits = lambda score: len(first & set(zip(*listed.assign(s=score).nlargest(len(first), "s")[["start", "end"]].to_numpy().T)) if first else ())
            if len(first) >= 500:
                assert hits(listed["expected"]) >= 0.9 * hits(popularity)
