"""Exact medians of groups of very different sizes."""

import random
import statistics

from ridewash.operators.quantiles import exact_medians, in_pieces, value_counts


def test_medians_of_a_busy_station_and_small_ones(spark):
    rng = random.Random(5)
    groups = {
        "busy": [rng.gauss(40, 0.01) for _ in range(6001)] + [0.0],
        "one": [3.5],
        "two": [1.0, 2.0],
        "copies": [7.0] * 500 + [8.0] * 500,
        "uneven": [1.0] * 3 + [5.0] * 4,
    }
    rows = [(k, v, -v) for k, values in groups.items() for v in values] + [("two", None, 9.0), ("none", None, None)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = {r.k: r for r in exact_medians(df, ["k"], ["x", "y"], ["mx", "my"]).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].rows == len(values)
        assert abs(got[k].mx - statistics.median(values)) < 1e-12
    assert abs(got["busy"].my + statistics.median(groups["busy"])) < 1e-12
    assert got["two"].my == -1.0


def test_a_group_of_different_values_is_spread_evenly(spark):
    df = spark.range(20_000).selectExpr("1 AS k", "sqrt(id) AS x")
    pieces = in_pieces(value_counts(df, ["k"], "x"), ["k"]).groupBy("_piece").count().collect()
    assert len(pieces) == 64
    assert max(r["count"] for r in pieces) < 20_000 / 64 * 1.5
