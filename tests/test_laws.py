"""Laws that tie jobs together, checked on the delivered tables."""

from collections import Counter

from pyspark.sql import functions as F

from ridewash.operators import audit
from ridewash.plans import cleaning, files
from ridewash.plans.cleaning import cleaned
from ridewash.schema import RAW_COLUMNS
from ridewash.sources.tables import scan_trips


def bag(df):
    return Counter(map(tuple, df.select(*RAW_COLUMNS).collect()))


def test_rejected_plus_cleaned_is_the_input(spark, odd):
    rejected = cleaning.rejected_trips_with_reason(spark, odd)
    kept = cleaning.clean_trips(spark, odd)
    assert bag(rejected) + bag(kept) == bag(scan_trips(spark, odd))
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_funnel_never_grows_and_ends_at_cleaned(spark, odd):
    rows = [r.rows for r in cleaning.cleaning_funnel(spark, odd).orderBy("stage_no").collect()]
    assert rows == sorted(rows, reverse=True)
    assert rows[-1] == cleaning.clean_trips(spark, odd).count()


def test_station_counts_sum_to_cleaned(spark, odd):
    total = cleaning.start_station_counts(spark, odd).agg(F.sum("count_station")).first()[0]
    assert total == cleaning.clean_trips(spark, odd).count()


def test_latest_versions_cover_every_ride(spark, odd):
    latest = files.latest_trip_versions(spark, odd)
    rides = scan_trips(spark, odd).select("ride_id").distinct()
    assert latest.select("ride_id").distinct().count() == rides.count()


def test_short_trip_count_on_cleaned_steps(spark, odd):
    from ridewash.plans.audits import short_trip_count
    from ridewash.operators import clean as op
    from ridewash.sources.tables import load_name_rules

    rules = load_name_rules(spark, odd)
    before_drop = (
        scan_trips(spark, odd)
        .transform(op.require_endpoints)
        .transform(op.exclude_category)
        .transform(op.exclude_non_service_trips, rules)
        .transform(op.add_duration_minutes)
    )
    assert audit.count_short_trips(before_drop).first()[0] == short_trip_count(spark, odd).first()[0]


def test_cleaned_keep_unnamed_is_a_superset(spark, odd):
    base = bag(cleaned(spark, odd))
    wide = bag(cleaning.clean_trips_keep_unnamed(spark, odd))
    assert not (base - wide)
    extra = wide - base
    assert all(r[4] is None or r[6] is None for r in extra.elements())
