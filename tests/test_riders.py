"""Riders' activity, conversion and response to weather, against statements over the same tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, duck, duck_rows, scale_dir
from ridewash.operators.riders import active_in_periods, conversion_scores, daily_activity
from ridewash.plans import riders

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["casual_to_member_conversion", "ride_response_to_weather"])
def test_matches_its_statement(spark, scale, name):
    folder = scale_dir(scale)
    assert_same_bag(getattr(riders, name)(spark, folder), duck(folder), getattr(riders, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", SCALES)
def test_activity_estimates_are_within_five_percent(spark, scale):
    folder = scale_dir(scale)
    exact = {day: counts for day, *counts in duck_rows(duck(folder), riders.ACTIVE_RIDERS_EXACT_SQL)}
    rows = riders.active_riders_any_period(spark, folder).collect()
    assert sorted(r.day for r in rows) == sorted(exact)
    for r in rows:
        for estimate, count in zip((r.active_riders, r.start_stations), exact[r.day]):
            assert abs(estimate - count) <= 0.05 * count


RIDES = "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_id string, member_casual string"


def test_stored_days_answer_any_period(spark):
    day = lambda d: dt.datetime(2023, 5, d, 8)
    trips = spark.createDataFrame([(str(i), day(i), day(i), "a", "casual") for i in (1, 2, 3)] + [("x", day(3), None, None, None)], RIDES)
    accounts = spark.createDataFrame([("1", 7), ("2", 7), ("3", 8), ("x", None)], "ride_id string, rider_id long")
    periods = spark.createDataFrame(
        [("two", dt.date(2023, 5, 1), dt.date(2023, 5, 2)), ("all", dt.date(2023, 4, 1), dt.date(2023, 6, 1)), ("none", dt.date(2023, 6, 1), dt.date(2023, 6, 2))],
        "name string, first_day date, last_day date",
    )
    found = active_in_periods(daily_activity(trips, accounts), periods).collect()
    assert {(r.name, r.active_riders, r.start_stations) for r in found} == {("two", 1, 1), ("all", 2, 1)}


def test_scores_rank_future_members_first(spark):
    rows = riders.rider_conversion_scores(spark, scale_dir("sf0.1")).toPandas()
    assert not rows.duplicated(["as_of", "rider_id"]).any() and rows["score"].between(0, 1).all()
    then = rows[rows["joined"].notna()]
    joined = then["joined"].astype(bool)
    assert joined.sum() >= 100 and (~joined).sum() >= 100
    ranks = then["score"].rank()
    area = (ranks[joined].sum() - joined.sum() * (joined.sum() + 1) / 2) / (joined.sum() * (~joined).sum())
    assert area >= 0.6, area


def test_scores_do_not_depend_on_later_rides(spark):
    """Made-up riders: what they do after a moment must not change their score as of that moment."""
    start = dt.datetime(2023, 1, 1, 8)
    ride = lambda i, d, kind: (f"{i}-{d}", start + dt.timedelta(d), start + dt.timedelta(d, 600), "a", kind)
    past = [ride(i, d, "casual") for i in range(20) for d in range(i % 7, 200, 11 + i)]
    past += [ride(i, 120 + i, "member") for i in range(0, 20, 4)]
    score = lambda rides: {
        r.rider_id: r.score
        for r in conversion_scores(
            spark.createDataFrame(rides, RIDES), spark.createDataFrame([(r[0], int(r[0].split("-")[0])) for r in rides], "ride_id string, rider_id long")
        ).filter(F.col("joined").isNotNull()).collect()
    }
    end = ride(99, 299, "casual")
    assert score([*past, end]) == pytest.approx(score([*past, end, *[ride(i, 250, "member") for i in range(10)]]))


def test_no_rides_give_no_scores(spark):
    assert conversion_scores(spark.createDataFrame([], RIDES), spark.createDataFrame([], "ride_id string, rider_id long")).count() == 0
