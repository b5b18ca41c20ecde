"""Hand-built trips that pin each cleaning rule, including its quirks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridewash.functions import names as nm
from ridewash.operators import audit, rank
from ridewash.operators import clean as op
from ridewash.plans.steps import CleanOptions, clean_trips
from ridewash.rules import DEFAULT_RULE_ROWS, NameRules
from ridewash.schema import CLEAN_COLUMNS, NAME_RULES_SCHEMA, TRIPS_SCHEMA

RULES = NameRules.default()
BASE = dict(
    rideable_type="classic_bike",
    started_at=dt.datetime(2023, 1, 3, 8, 0, 0),
    ended_at=dt.datetime(2023, 1, 3, 8, 12, 30),
    start_station_name="Alder St",
    start_station_id="S1",
    end_station_name="Birch Ave",
    end_station_id="S2",
    start_lat=41.5,
    start_lng=-87.5,
    end_lat=41.75,
    end_lng=-87.25,
    member_casual="member",
    file_id=1,
)


def row(case, **change):
    r = dict(BASE, ride_id=case, **change)
    return tuple(r[c] for c in TRIPS_SCHEMA.fieldNames())


def t(h, m, s=0, us=0, day=3, month=1):
    return dt.datetime(2023, month, day, h, m, s, us)


CASES = [
    row("F01"),
    row("F02"),
    row("F02"),
    row("F03"),
    row("F03", member_casual="casual"),
    row("F04", end_station_name=None, end_station_id=None, end_lat=None, end_lng=None),
    row("F05", start_station_name=None, start_station_id=None, start_lng=None),
    row("F06", end_station_name=None, end_station_id=None),
    row("F07", start_station_name=None),
    row("F08", start_station_id=None),
    row("F09", end_lat=None, end_lng=None),
    row("F10", rideable_type="docked_bike"),
    row("F11", rideable_type=None),
    row("F12", start_station_name="Alder St - TESTING"),
    row("F13", end_station_name="Birch Ave - test"),
    row("F14", start_station_name="Alder St - Test*"),
    row("F15", ended_at=t(8, 0, 30)),
    row("F16", ended_at=t(8, 1, 0)),
    row("F17", ended_at=t(8, 1, 1)),
    row("F18", ended_at=t(8, 1, 0, 299000)),
    row("F19", started_at=t(23, 50), ended_at=t(0, 10, day=4)),
    row("F20", ended_at=t(8, 10, day=4)),
    row("F21", ended_at=None),
    row("F22", ended_at=t(8, 10, day=2)),
    row("F23", started_at=t(1, 50, day=12, month=3), ended_at=t(3, 10, day=12, month=3)),
    row("F24", start_station_name=""),
]


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(CASES, TRIPS_SCHEMA)


def ids(df):
    return sorted(r["ride_id"] for r in df.select("ride_id").collect())


def test_filter_stages(trips):
    s1 = op.require_endpoints(trips)
    s2 = op.exclude_category(s1)
    s3 = op.exclude_non_service_trips(op.fill_missing_labels(s2), RULES)
    assert (trips.count(), s1.count(), s2.count(), s3.count()) == (26, 24, 22, 19)
    out = clean_trips(trips, RULES)
    assert out.count() == 14
    assert ids(out) == sorted(
        ["F01", "F02", "F02", "F03", "F03", "F08", "F09", "F13", "F14", "F17", "F20", "F22", "F23", "F24"]
    )
    assert tuple(out.columns) == CLEAN_COLUMNS


def test_derived_values(trips):
    out = {r["ride_id"]: r for r in clean_trips(trips, RULES).collect()}
    f01 = out["F01"]
    assert (f01.day_of_week, f01.month, f01.start_hour, f01.end_hour) == ("TUES", "JAN", 8, 8)
    assert f01.trip_duration_minutes == Decimal("12.50")
    assert out["F08"].start_station_id_1 == "Out Of Station"
    assert out["F14"].start_station_name_3 == "Alder St - Test"
    assert out["F17"].trip_duration_minutes == Decimal("1.02")
    assert out["F20"].trip_duration_minutes == Decimal("10.00")
    assert out["F22"].trip_duration_minutes == Decimal("10.00")
    f23 = out["F23"]
    assert (f23.day_of_week, f23.month, f23.start_hour, f23.end_hour, f23.trip_duration_minutes) == (
        "SUN",
        "MAR",
        1,
        3,
        Decimal("80.00"),
    )
    assert out["F24"].start_station_name_3 == ""


def test_result_does_not_depend_on_session_zone(spark, trips):
    before = sorted(map(tuple, clean_trips(trips, RULES).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        after = sorted(map(tuple, clean_trips(trips, RULES).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_audits(trips):
    def one(df):
        return df.first()[0]

    assert audit.find_duplicate_rows(trips).count() == 1
    assert one(audit.count_where(trips, audit.any_null())) == 6
    assert audit.sample_null_pattern(trips).count() == 1
    assert one(audit.count_where(trips, audit.is_category())) == 1
    assert one(audit.count_where(trips, audit.has_affix(RULES))) == 1
    assert one(audit.count_where(trips, audit.at_service_station(RULES))) == 1
    nulls = audit.null_profile(trips).first().asDict()
    assert nulls["start_station_name_count"] == 2 and nulls["end_station_id_count"] == 2
    assert nulls["rideable_type_count"] == 1 and nulls["ended_at_count"] == 1 and nulls["start_lng_count"] == 1
    assert nulls["ride_id_count"] == 0 and nulls["start_lat_count"] == 0


def test_short_trip_audit(spark, trips):
    from ridewash.plans.audits import short_trip_predicate

    assert trips.filter(short_trip_predicate(RULES)).count() == 2


def test_station_counts(trips):
    counts = [tuple(r) for r in rank.station_counts(clean_trips(trips, RULES)).collect()]
    assert counts == [("Alder St", 12), ("", 1), ("Alder St - Test", 1)]


def test_options(trips):
    kept = ids(clean_trips(trips, RULES, CleanOptions(keep_unnamed=True)))
    assert "F06" in kept and "F07" in kept and len(kept) == 16
    elapsed = {r.ride_id: r.trip_duration_minutes for r in clean_trips(trips, RULES, CleanOptions(basis="elapsed")).collect()}
    assert elapsed["F19"] == Decimal("20.00") and elapsed["F20"] == Decimal("1450.00") and "F22" not in elapsed


def test_empty_input_counts_are_zero(spark):
    empty = spark.createDataFrame([], TRIPS_SCHEMA)
    assert audit.count_where(empty, audit.any_null()).first()[0] == 0
    assert set(audit.null_profile(empty).first().asDict().values()) == {0}
    assert clean_trips(empty, RULES).count() == 0


NAME_CASES = [
    ("Oak**", "Oak*", "Oak*"),
    ("Oak (Temp)*", "Oak (Temp)", "Oak (Temp)"),
    ("Oak N", "Oak", "Oak"),
    ("Oak - N", "Oak -", "Oak -"),
    ("Oak - W", "Oak -", "Oak -"),
    ("Oak - NW", "Oak -", "Oak -"),
    ("Oak - SW", "Oak -", "Oak -"),
    ("Oak - NE", "Oak", "Oak"),
    ("Oak NE", "Oak NE", "Oak NE"),
    ("Oak - midblock south", "Oak", "Oak"),
    ("Oak (south)", "Oak", "Oak"),
    ("Oak (South)", "Oak (South)", "Oak (South)"),
    ("City Rack - Oak", "Oak", "Oak"),
    ("City Rack - Oak N", "City Rack - Oak", "City Rack - Oak"),
    ("Public Rack - Oak", "Public Rack - Oak", "Oak"),
    ("Public Rack - Oak - SW", "Public Rack - Oak -", "Oak -"),
    ("City Rack - Public Rack - Oak", "Public Rack - Oak", "Oak"),
    ("Public Rack - City Rack - Oak", "Public Rack - City Rack - Oak", "City Rack - Oak"),
    ("Oak N\n", "Oak N\n", "Oak N\n"),
]


def test_name_rules_each_rule_fires(spark):
    names = [(f"Oak{r.literal}",) if r.kind == "suffix" else (f"{r.literal}Oak",) for r in RULES.first_pass]
    df = spark.createDataFrame(names, "raw string")
    got = [r[0] for r in df.select(nm.first_affix_rule_no("raw", RULES)).collect()]
    # Shadowed rules 8, 10 and 11 lose to the shorter rules 5, 7 and 6.
    assert got == [r.rule_no if r.rule_no not in (8, 10, 11) else {8: 5, 10: 7, 11: 6}[r.rule_no] for r in RULES.first_pass]


def test_name_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "raw string")
    n2 = nm.strip_first_affix("raw", RULES)
    got = df.select("raw", n2.alias("n2"), nm.strip_prefixes_once(n2, RULES.second_pass_prefixes).alias("n3")).collect()
    assert [tuple(r) for r in got] == NAME_CASES


def test_longest_first(spark):
    df = spark.createDataFrame([("Oak - W",), ("Oak - NW",), ("Oak - SW",), ("Oak - N",)], "raw string")
    got = [r[0] for r in df.select(nm.strip_first_affix("raw", RULES, longest_first=True)).collect()]
    assert got == ["Oak", "Oak", "Oak", "Oak -"]


def test_rules_from_table_match_default(spark, sf001):
    from ridewash.sources.tables import load_name_rules

    assert load_name_rules(spark, sf001) == RULES


def test_schema_check_rejects_mistyped_column(spark):
    from ridewash.schema import SchemaMismatch, check_schema

    bad = spark.createDataFrame([(1,)], "ride_id int")
    with pytest.raises(SchemaMismatch):
        check_schema(bad, TRIPS_SCHEMA)


def test_fixpoint_is_stable(spark, sf001):
    from ridewash.plans.cleaning import strip_affixes_to_fixpoint

    out = spark.createDataFrame(strip_affixes_to_fixpoint(spark, sf001).collect())
    again = out.select("final_name", nm.normalize_name("final_name", RULES).alias("next"))
    assert again.filter(F.col("final_name") != F.col("next")).count() == 0
    row = dict(
        (r.raw_name, (r.final_name, r.rounds))
        for r in out.filter(F.col("rounds") > 0).collect()
    )
    assert all(final != raw for raw, (final, _) in row.items())


def test_fixpoint_examples(spark, tmp_path):
    from ridewash.plans.cleaning import strip_affixes_to_fixpoint

    # Made-up station names for the test.
    rows = [row("a", start_station_name="Oak N*", end_station_name="Oak - SW")]
    d = tmp_path / "tables"
    spark.createDataFrame(rows, TRIPS_SCHEMA).write.parquet(str(d / "trips.parquet"))
    spark.createDataFrame(list(DEFAULT_RULE_ROWS), NAME_RULES_SCHEMA).write.parquet(str(d / "name_rules.parquet"))
    got = {r.raw_name: (r.final_name, r.rounds) for r in strip_affixes_to_fixpoint(spark, str(d)).collect()}
    assert got == {"Oak N*": ("Oak", 2), "Oak - SW": ("Oak -", 1)}


def test_rule_literals_with_quotes_and_backslashes(spark):
    # Made-up rules whose literals need escaping in SQL text.
    rules = NameRules.from_rows(
        [(1, "suffix", " O'Neil", "first_pass"), (2, "suffix", "\\x", "first_pass"), (3, "prefix", "A'\\ ", "first_pass")]
    )
    df = spark.createDataFrame([("Oak O'Neil",), ("Oak\\x",), ("A'\\ Oak",), ("Oak",)], "raw string")
    by_name = [r[0] for r in df.select(nm.strip_first_affix("raw", rules)).collect()]
    by_column = [r[0] for r in df.select(nm.strip_first_affix(F.col("raw"), rules)).collect()]
    assert by_name == by_column == ["Oak", "Oak", "Oak", "Oak"]
    assert [r[0] for r in df.select(nm.first_affix_rule_no("raw", rules)).collect()] == [1, 2, 3, None]


def test_schema_check_rejects_missing_column(spark, sf001):
    from ridewash.schema import SchemaMismatch, check_schema
    from ridewash.sources.tables import scan_trips

    with pytest.raises(SchemaMismatch, match="member_casual"):
        check_schema(scan_trips(spark, sf001).drop("member_casual"), TRIPS_SCHEMA)


def test_all_null_rows(spark):
    # Made-up rows where every column except the promised ones is NULL.
    blank = tuple(
        {"ride_id": "N1", "started_at": dt.datetime(2023, 1, 1), "file_id": 1}.get(c) for c in TRIPS_SCHEMA.fieldNames()
    )
    df = spark.createDataFrame([blank, blank], TRIPS_SCHEMA)
    assert clean_trips(df, RULES).count() == 0
    assert audit.find_duplicate_rows(df).first()["count"] == 2
    assert audit.count_rows_with_nulls(df).first()[0] == 2
    assert audit.count_affixed_names(df, RULES).first()[0] == 0
    assert audit.count_non_service_trips(df, RULES).first()[0] == 0
    assert audit.count_category(df).first()[0] == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from ridewash.plans.audits import raw_audit_summary
    from ridewash.sources.tables import load_name_rules, scan_trips

    rules = load_name_rules(spark, sf001)
    raw = scan_trips(spark, sf001)
    one = sorted(map(tuple, clean_trips(raw, rules).collect()))
    many = sorted(map(tuple, clean_trips(raw.repartition(7), rules).collect()))
    assert one == many
    counts = rank.station_counts(clean_trips(raw.repartition(5, "ride_id"), rules)).collect()
    assert [tuple(r) for r in counts] == [tuple(r) for r in rank.station_counts(clean_trips(raw, rules)).collect()]
    assert raw_audit_summary(spark, sf001).count() == 1


def test_edited_rule_table_is_read_again(spark, tmp_path):
    from ridewash.sources.tables import load_name_rules

    folder = str(tmp_path / "tables")
    path = folder + "/name_rules.parquet"
    spark.createDataFrame(list(DEFAULT_RULE_ROWS), NAME_RULES_SCHEMA).write.parquet(path)
    assert load_name_rules(spark, folder) == RULES
    fewer = [r for r in DEFAULT_RULE_ROWS if r[0] != 2]
    spark.createDataFrame(fewer, NAME_RULES_SCHEMA).write.mode("overwrite").parquet(path)
    assert [r.rule_no for r in load_name_rules(spark, folder).rules] == [r[0] for r in fewer]


def test_rewritten_table_is_checked_again(spark, tmp_path):
    from ridewash.schema import SchemaMismatch
    from ridewash.sources.tables import scan_trips

    folder = str(tmp_path / "tables")
    path = folder + "/trips.parquet"
    spark.createDataFrame(CASES[:3], TRIPS_SCHEMA).write.parquet(path)
    assert scan_trips(spark, folder).count() == 3
    assert scan_trips(spark, folder).count() == 3
    spark.createDataFrame(CASES[:3], TRIPS_SCHEMA).drop("member_casual").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_trips(spark, folder)
