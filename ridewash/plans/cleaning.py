"""Cleaning jobs: the cleaned table, its options, its steps on their own,
the funnel, the quarantine and the monthly export.

SQL restatements of these jobs live in ``ridewash.plans.cleaning_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewash.functions import names as nm
from ridewash.operators import clean as op
from ridewash.operators import rank
from ridewash.plans.steps import CleanOptions, clean_trips as run_clean, kept, raw_duration
from ridewash.schema import CLEAN_SCHEMA, RAW_COLUMNS, TRIPS_SCHEMA
from ridewash.session import work_path
from ridewash.sources.tables import check_files, load_name_rules, read_cleaned, scan_trips, table_path
from ridewash.sources.writers import latest_version, write_table, write_version


def cleaned(spark: SparkSession, table_dir: str, options: CleanOptions = CleanOptions()) -> DataFrame:
    """The cleaned trips of a table folder (lazy)."""
    return run_clean(scan_trips(spark, table_dir), load_name_rules(spark, table_dir), options)


def clean_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned trips table: 14 raw columns plus 13 derived ones.

    Drops trips without endpoints, docked or untyped bikes, service or
    unnamed stations and trips of at most one minute; adds labelled and
    normalized station names, calendar parts and the duration.
    """
    return cleaned(spark, table_dir)


def clean_trips_keep_unnamed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned trips, keeping trips with a NULL station name as Out Of Station."""
    return cleaned(spark, table_dir, CleanOptions(keep_unnamed=True))


def clean_trips_elapsed_duration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned trips with the duration measured as real elapsed time."""
    return cleaned(spark, table_dir, CleanOptions(basis="elapsed"))


def write_clean_trips(spark: SparkSession, table_dir: str, target: str, options: CleanOptions = CleanOptions()) -> str:
    """Build the cleaned table and write it as a new table at ``target``.

    Fails if ``target`` exists.  The write is all-or-nothing (see
    ``sources.writers.write_table``), so a rerun after a stop leaves exactly
    one complete table.  Every trip file must hold all declared columns.
    """
    check_files(spark, table_path(table_dir, "trips"), TRIPS_SCHEMA, "trips")
    return write_table(cleaned(spark, table_dir, options), target)


def clean_trips_into_work_folder(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the cleaned trips as a new table in the work folder and read it back."""
    return read_cleaned(spark, write_clean_trips(spark, table_dir, work_path(spark, "cleaned")))


def top_start_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten busiest start stations after cleaning."""
    return rank.top_stations(cleaned(spark, table_dir), "start_station_name_3", 10)


def top_end_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten busiest end stations after cleaning."""
    return rank.top_stations(cleaned(spark, table_dir), "end_station_name_3", 10)


def start_station_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per cleaned start station, most used first."""
    return rank.station_counts(cleaned(spark, table_dir), "start_station_name_3")


def trips_with_endpoints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw trips with a reference point (name, id or both coordinates) at both ends."""
    return op.require_endpoints(scan_trips(spark, table_dir))


def out_of_station_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw trips plus station columns in which NULL reads Out Of Station."""
    return op.fill_missing_labels(scan_trips(spark, table_dir))


def calendar_and_duration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw trips plus weekday, month, start and end hour and duration."""
    return scan_trips(spark, table_dir).transform(op.add_calendar_parts).transform(op.add_duration_minutes)


def distinct_raw_names(trips: DataFrame) -> DataFrame:
    """Distinct non-NULL raw station names of either end, as ``raw_name``."""
    names = trips.select(
        F.explode(F.array(F.col("start_station_name"), F.col("end_station_name"))).alias("raw_name")
    )
    return names.filter(F.col("raw_name").isNotNull()).distinct()


def _normalized_names(spark: SparkSession, table_dir: str, longest_first: bool) -> DataFrame:
    rules = load_name_rules(spark, table_dir)
    names = distinct_raw_names(scan_trips(spark, table_dir))
    n2 = nm.strip_first_affix("raw_name", rules, longest_first)
    return names.select(
        "raw_name",
        n2.alias("name_2"),
        nm.strip_prefixes_once(n2, rules.second_pass_prefixes).alias("name_3"),
        nm.first_affix_rule_no("raw_name", rules, longest_first).alias("rule_no"),
    )


def normalized_station_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct raw station name with its normalized forms and the rule applied."""
    return _normalized_names(spark, table_dir, longest_first=False)


def normalized_names_longest_first(spark: SparkSession, table_dir: str) -> DataFrame:
    """Like ``normalized_station_names`` but trying longer suffixes first."""
    return _normalized_names(spark, table_dir, longest_first=True)


def strip_affixes_to_fixpoint(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply whole normalization rounds to each distinct raw name until it stops changing.

    A round (first-pass rule, then second-pass prefix) that changes a name
    shortens it, so ``length(name) + 1`` rounds always reach the fixpoint.
    The rounds run inside one Catalyst expression (``aggregate`` over a
    sequence), not as a driver-side loop of jobs.
    """
    rules = load_name_rules(spark, table_dir)
    names = distinct_raw_names(scan_trips(spark, table_dir))
    init = F.struct(F.col("raw_name").alias("name"), F.lit(0).alias("rounds"))

    def one_round(acc, _i):
        after = nm.normalize_name(acc["name"], rules)
        changed = after != acc["name"]
        return F.struct(after.alias("name"), (acc["rounds"] + changed.cast("int")).alias("rounds"))

    state = F.aggregate(F.sequence(F.lit(0), F.length("raw_name")), init, one_round)
    return names.select("raw_name", state.alias("_s")).select(
        "raw_name", F.col("_s.name").alias("final_name"), F.col("_s.rounds").cast("int").alias("rounds")
    )


FUNNEL_STAGES = ("input", "endpoints", "bike_type", "station_names", "duration")


def cleaning_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows left after each cumulative filter of the cleaning job, in one scan."""
    rules = load_name_rules(spark, table_dir)
    s1 = op.endpoints_present()
    s2 = s1 & op.category_kept()
    s3 = s2 & op.names_kept(rules)
    s4 = s3 & op.duration_kept(raw_duration())
    counts = scan_trips(spark, table_dir).agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(s1).alias("c1"),
        F.count_if(s2).alias("c2"),
        F.count_if(s3).alias("c3"),
        F.count_if(s4).alias("c4"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), F.col(f"c{i}").alias("rows"))
            for i, name in enumerate(FUNNEL_STAGES)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.col("stage_no").cast("int"), F.col("stage"), F.col("rows").cast("long")
    )


def rejected_trips(trips: DataFrame, rules, options: CleanOptions = CleanOptions()) -> DataFrame:
    """Raw rows the cleaning job removes, with the first test each one failed."""
    reason = (
        F.when(~op.endpoints_present(), F.lit("no_endpoint"))
        .when(F.coalesce(~op.category_kept(), F.lit(True)), F.lit("bike_type"))
        .when(F.coalesce(~op.names_kept(rules, keep_unnamed=options.keep_unnamed), F.lit(True)), F.lit("station_name"))
        .otherwise(F.lit("duration"))
    )
    return trips.filter(~kept(rules, options)).select(*RAW_COLUMNS, reason.alias("reason"))


def rejected_trips_with_reason(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw trip the cleaning job removes, with the first rule that removed it."""
    return rejected_trips(scan_trips(spark, table_dir), load_name_rules(spark, table_dir))


def write_quarantine(spark: SparkSession, table_dir: str, target: str) -> str:
    """Write the rejected trips as a new quarantine table at ``target``."""
    return write_table(rejected_trips_with_reason(spark, table_dir), target)


def quarantine_into_work_folder(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the rejected trips as a new quarantine table in the work folder and read it back."""
    return spark.read.parquet(write_quarantine(spark, table_dir, work_path(spark, "quarantine")))


def cleaned_with_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned trips plus ``start_month`` ('YYYY-MM' of ``started_at``)."""
    return cleaned(spark, table_dir).withColumn("start_month", F.date_format("started_at", "yyyy-MM"))


def export_by_month(df: DataFrame, target: str) -> str:
    """Write one folder per ``start_month`` as a new version of the export; return its folder."""
    return write_version(df, target, ["start_month"])


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read the newest version of a monthly export with its declared schema."""
    schema = T.StructType(list(CLEAN_SCHEMA.fields) + [T.StructField("start_month", T.StringType())])
    return spark.read.schema(schema).parquet(latest_version(spark, target))


def export_cleaned_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the cleaned trips by start month into the work folder and read them back."""
    target = work_path(spark, "cleaned_by_month")
    export_by_month(cleaned_with_month(spark, table_dir), target)
    return read_export(spark, target)
