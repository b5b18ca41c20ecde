"""Physical plans and write semantics."""

import pytest

from ridewash.plans import cleaning
from ridewash.sources.writers import TableExists, write_table


def plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_is_one_narrow_stage(spark, sf001):
    p = plan(cleaning.clean_trips(spark, sf001))
    assert "Exchange" not in p
    assert "Python" not in p and "BatchEvalPython" not in p
    assert "PushedFilters: [" in p and "IsNotNull(rideable_type)" in p


def test_top_k_plans_as_bounded_sort(spark, sf001):
    df = cleaning.top_start_stations(spark, sf001)
    df.collect()
    assert "TakeOrderedAndProject" in plan(df)


def test_ranking_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan(cleaning.top_start_stations(spark, sf001))
    schema = text[text.index("ReadSchema:"):].split("\n")[0]
    assert "member_casual" not in schema and "ride_id" not in schema and "file_id" not in schema
    assert "StringEndsWith(start_station_name" in text


def test_write_table_fails_if_exists(spark, sf001, tmp_path):
    target = str(tmp_path / "cleaned")
    df = cleaning.clean_trips(spark, sf001)
    write_table(df, target)
    assert spark.read.parquet(target).count() == df.count()
    with pytest.raises(TableExists):
        write_table(df, target)


def test_export_rerun_replaces_months(spark, sf001, tmp_path):
    target = str(tmp_path / "by_month")
    rows = cleaning.cleaned_with_month(spark, sf001)
    cleaning.export_by_month(rows, target)
    cleaning.export_by_month(rows, target)
    back = cleaning.read_export(spark, target)
    assert back.count() == rows.count()
    assert sorted(back.columns) == sorted(rows.columns)


def test_loader_rerun_loads_nothing_twice(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from ridewash.sources.loader import TripFileLoader
    from ridewash.sources.tables import read_trip_files, scan_trips

    trips = scan_trips(spark, sf001)
    loader = TripFileLoader(spark, str(tmp_path / "load"))
    first_files = trips.select("file_id").distinct().orderBy("file_id").limit(3)
    part = trips.join(first_files, "file_id", "left_semi")
    assert loader.load(part) == 1
    assert loader.load(part) == 1
    assert loader.raw().count() == part.count()
    assert loader.load(trips) == 2
    assert loader.load(trips) == 2
    assert loader.raw().count() == trips.count()
    report = loader.row_count_report(read_trip_files(spark, sf001))
    assert report.filter(F.col("status") == "match").count() == 0


def test_merge_in_steps_equals_one_merge(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from ridewash.plans.files import merged_cleaned_trips
    from ridewash.sources.merge import CleanedTableMerger
    from ridewash.sources.tables import load_name_rules, read_trip_files, scan_trips

    trips = scan_trips(spark, sf001)
    files = read_trip_files(spark, sf001)
    merger = CleanedTableMerger(spark, str(tmp_path / "merge"), load_name_rules(spark, sf001))
    order = [
        r.file_id
        for r in trips.select("file_id").distinct().join(files, "file_id", "left")
        .orderBy(F.col("published_at").isNotNull(), "published_at", "file_id").collect()
    ]
    half = order[: len(order) // 2]
    merger.merge(trips.filter(F.col("file_id").isin(half)), files)
    merger.merge(trips, files)
    step = merger.merge(trips, files)
    assert step == 2
    got = sorted(map(tuple, merger.current().collect()), key=repr)
    want = sorted(map(tuple, merged_cleaned_trips(spark, sf001).collect()), key=repr)
    assert got == want


def test_reports_run_on_a_written_cleaned_table(spark, sf001, tmp_path):
    from ridewash.operators import member
    from ridewash.sources.tables import read_cleaned

    target = str(tmp_path / "cleaned_for_reports")
    write_table(cleaning.clean_trips(spark, sf001), target)
    key = repr
    from_table = sorted(map(tuple, member.rides_by(read_cleaned(spark, target), "month").collect()), key=key)
    direct = sorted(map(tuple, member.rides_by(cleaning.clean_trips(spark, sf001), "month").collect()), key=key)
    assert len(from_table) == len(direct)
    assert all(a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-9 for a, b in zip(from_table, direct))


def test_merge_rewrites_only_touched_months(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from ridewash.sources.merge import CleanedTableMerger
    from ridewash.sources.tables import load_name_rules, read_trip_files, scan_trips

    trips = scan_trips(spark, sf001)
    files = read_trip_files(spark, sf001)
    merger = CleanedTableMerger(spark, str(tmp_path / "merge_months"), load_name_rules(spark, sf001))
    first = [r.file_id for r in files.orderBy("published_at", "file_id").limit(3).collect()]
    merger.merge(trips.filter(F.col("file_id").isin(first)), files)
    before = dict(merger._manifest())
    last = [r.file_id for r in files.orderBy(F.col("published_at").desc(), F.col("file_id").desc()).limit(1).collect()]
    merger.merge(trips.filter(F.col("file_id").isin(last)), files)
    after = dict(merger._manifest())
    kept = [m for m in before if after.get(m) == before[m]]
    assert kept, "a step that touches a few months must keep the other months' folders"
    assert all("/data/00000001-" in after[m] for m in kept)


def tree(df):
    text = plan(df)
    return text[: text.index("\n\n")]


def test_top_k_per_class_limits_before_the_shuffle(spark, sf001):
    from ridewash.plans import analytics

    assert "WindowGroupLimit" in tree(analytics.top_stations_by_member_type(spark, sf001))


def test_one_pass_reports_scan_once(spark, sf001):
    from ridewash.plans import audits

    for df in (audits.raw_audit_summary(spark, sf001), cleaning.cleaning_funnel(spark, sf001)):
        t = tree(df)
        assert t.count("Scan parquet") == 1
        assert "SortMergeJoin" not in t and "CartesianProduct" not in t and "BroadcastNestedLoopJoin" not in t


def test_grouped_counts_aggregate_before_the_shuffle(spark, sf001):
    from ridewash.plans import audits

    t = tree(audits.duplicate_rows(spark, sf001))
    exchange = t.index("Exchange")
    assert "HashAggregate" in t[exchange:]


def test_only_repeated_rides_are_shuffled_whole(spark, sf001):
    from ridewash.plans import audits

    for job in (audits.duplicate_rows, audits.ride_id_conflicts):
        t = tree(job(spark, sf001))
        assert "SortMergeJoin" not in t
        assert t.rindex("+- Exchange") < t.index("LeftSemi")


def test_graph_jobs_leave_the_session_settings_alone(spark):
    from ridewash.operators.graph import in_own_session

    names = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    before = [spark.conf.get(n) for n in names]
    seen = []

    def algorithm(edges):
        seen.append([[session.conf.get(n) for n in names] for session in (edges.sparkSession, spark)])
        return edges

    assert in_own_session(spark.range(3), algorithm).sparkSession is spark
    assert seen == [[["false", "1"], before]]


def test_broadcast_only_within_the_checked_size(spark):
    from ridewash.operators.joins import bounded_broadcast

    dim = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    assert bounded_broadcast(dim, max_rows=2) is dim
    hinted = bounded_broadcast(dim, max_rows=3)
    assert hinted is not dim
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()

def test_export_leaves_out_months_that_no_longer_occur(spark, sf001, tmp_path):
    target = str(tmp_path / "by_month")
    rows = cleaning.cleaned_with_month(spark, sf001)
    cleaning.export_by_month(rows, target)
    month = cleaning.read_export(spark, target).agg({"start_month": "min"}).first()[0]
    cleaning.export_by_month(rows.filter(rows["start_month"] != month), target)
    assert cleaning.read_export(spark, target).filter(f"start_month = '{month}'").isEmpty()


def test_a_file_without_a_column_fails_the_load(spark, sf001, tmp_path):
    import shutil

    from ridewash.plans.files import load_trip_files_incrementally
    from ridewash.sources.tables import scan_trips

    for name in ("trip_files", "name_rules"):
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    few = scan_trips(spark, sf001).limit(20)
    path = str(tmp_path / "trips.parquet")
    few.coalesce(1).write.parquet(path)
    load_trip_files_incrementally(spark, str(tmp_path), str(tmp_path / "first"))
    few.drop("member_casual").coalesce(1).write.mode("append").parquet(path)
    for job in (load_trip_files_incrementally, cleaning.write_clean_trips):
        with pytest.raises(ValueError, match="member_casual"):
            job(spark, str(tmp_path), str(tmp_path / "second"))


def test_load_reports_files_with_a_different_row_count(spark, sf001, tmp_path):
    from ridewash.plans import files
    from ridewash.sources.writers import latest_version

    files.load_trip_files_incrementally(spark, sf001, str(tmp_path))
    report = spark.read.parquet(latest_version(spark, str(tmp_path / "row_count_reports")))
    want = files.file_row_count_check(spark, sf001).filter("status <> 'match'")
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, want.collect()))


def test_merging_the_newest_files_first_changes_nothing(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from ridewash.operators.versions import latest_versions
    from ridewash.plans.steps import clean_trips
    from ridewash.sources.merge import CleanedTableMerger
    from ridewash.sources.tables import load_name_rules, read_trip_files, scan_trips

    files, rules = read_trip_files(spark, sf001), load_name_rules(spark, sf001)
    order = [r.file_id for r in files.orderBy("published_at", "file_id").collect()]
    trips = scan_trips(spark, sf001).filter(F.col("file_id").isin(order))
    # Made-up corrections: some rides of older files end at once in the newest file, so cleaning removes them.
    void = clean_trips(trips, rules).filter(F.col("file_id") != order[-1]).orderBy("ride_id").limit(50).select(*trips.columns)
    void = void.withColumn("ended_at", F.col("started_at")).withColumn("file_id", F.lit(order[-1]).cast("long"))
    trips = trips.unionByName(void)
    merger = CleanedTableMerger(spark, str(tmp_path / "backwards"), rules)
    for part in (order[-1:], order[len(order) // 2 : -1], order[: len(order) // 2]):
        merger.merge(trips.filter(F.col("file_id").isin(part)), files)
    want = clean_trips(latest_versions(trips, files), rules)
    assert sorted(map(tuple, merger.current().collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
