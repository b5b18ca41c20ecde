"""Durations against Python's Decimal arithmetic on generated timestamps."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ridewash.functions import calendar as cal


def minutes(micros: int) -> Decimal:
    return (Decimal(micros) / Decimal(60_000_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def clock_micros(t: dt.datetime) -> int:
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond


def test_durations_match_decimal_rounding(spark):
    rnd = random.Random(41)
    base = dt.datetime(2023, 3, 11, 0, 0)
    rows = []
    for _ in range(2000):
        start = base + dt.timedelta(microseconds=rnd.randrange(0, 3 * 86_400_000_000))
        step = rnd.choice([300_000, 600_000, 59_999_999, 60_000_000, 60_300_000, 86_400_000_000])
        end = start + dt.timedelta(microseconds=rnd.randrange(-2 * step, 3 * step))
        rows.append((start, end))
    # Exact half-way cases: 0.005 minutes is 300,000 microseconds.
    rows += [(base, base + dt.timedelta(microseconds=m)) for m in (300_000, -300_000, 900_000, 60_300_000, -60_300_000)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = df.select(
        "s", "e", cal.duration_minutes("s", "e", "clock").alias("c"), cal.duration_minutes("s", "e", "elapsed").alias("x"),
        cal.duration_minutes(F.col("s"), F.col("e"), "clock").alias("c2"),
    ).collect()
    for r in got:
        elapsed = (r.e - r.s) // dt.timedelta(microseconds=1)
        assert r.x == minutes(elapsed), (r.s, r.e)
        assert r.c == r.c2 == minutes(clock_micros(r.e) - clock_micros(r.s)), (r.s, r.e)


def test_clock_durations_ignore_dates_on_both_sides_of_1970(spark):
    rows = [(dt.datetime(1969, 12, 30, 23, 50), dt.datetime(1970, 1, 2, 0, 10, 0, 1)), (dt.datetime(1970, 1, 1), dt.datetime(1960, 2, 29, 12)), (None, dt.datetime(1970, 1, 1))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(cal.duration_minutes("s", "e")).collect()] == [Decimal("-1420.00"), Decimal("720.00"), None]
