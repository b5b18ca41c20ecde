"""Deliveries that arrive in several files."""

import os

import pytest

from ridewash.plans.cleaning import clean_trips
from ridewash.sources.tables import load_name_rules, read_stations, read_trip_files, scan_trips
from ridewash.streaming import alerts
from ridewash.streaming import trips as st


@pytest.mark.parametrize("batch_bytes, batches", [(1, 4), (st.BATCH_BYTES, 1)])
def test_parts_of_a_delivery_share_one_watermark(spark, sf001, tmp_path, batch_bytes, batches):
    from pyspark.sql import functions as F

    from ridewash.schema import RAW_COLUMNS

    row = clean_trips(spark, sf001).select(*RAW_COLUMNS).limit(1)
    landing = str(tmp_path / "landing")
    # (delivery, day): the third file belongs to the second delivery; the last one is late.
    for file_id, day in ((1, 1), (2, 20), (2, 2), (3, 3)):
        start = F.lit(f"2024-01-{day:02d} 08:00:00").cast("timestamp_ntz")
        rows = row.withColumn("started_at", start).withColumn("ended_at", start + F.expr("INTERVAL 20 MINUTES"))
        rows.withColumn("file_id", F.lit(file_id).cast("long")).coalesce(1).write.mode("append").parquet(landing)
    out, rules = str(tmp_path / "out"), load_name_rules(spark, sf001)
    st.hourly_departures_stream(spark, landing, out, str(tmp_path / "checkpoint"), rules, batch_bytes=batch_bytes).awaitTermination()
    assert sorted(r.window_start.day for r in st.read_hourly_departures(spark, out).collect()) == [1, 2, 20]
    assert len(os.listdir(f"{out}/marks")) == batches


@pytest.fixture
def landing(spark, sf001, tmp_path):
    """A folder in which five files have arrived."""
    scan_trips(spark, sf001).limit(500).repartition(5).write.parquet(str(tmp_path / "landing"))
    return str(tmp_path / "landing")


def batches_of(checkpoint):
    return [name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()]


def test_station_counts_take_waiting_files_at_once(spark, sf001, landing, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    st.station_counts_stream(spark, landing, out, checkpoint, load_name_rules(spark, sf001)).awaitTermination()
    assert batches_of(checkpoint) == ["0"]


def test_station_counts_keep_few_state_stores(spark, sf001, landing, tmp_path):
    many, checkpoint = spark.newSession(), str(tmp_path / "checkpoint")
    many.conf.set("spark.sql.shuffle.partitions", 40)
    st.station_counts_stream(many, landing, str(tmp_path / "out"), checkpoint, load_name_rules(spark, sf001)).awaitTermination()
    assert sum(name.isdigit() for name in os.listdir(f"{checkpoint}/state/0")) == st.STATION_STATE_PARTITIONS


def test_streams_list_many_files_in_few_tasks(spark, landing):
    own = st.read_trip_stream(spark, landing).sparkSession
    assert int(own.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) == st.LISTING_TASKS
    assert own.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")


def test_alerts_take_waiting_files_at_once(spark, sf001, landing, tmp_path):
    ends, checkpoint = str(tmp_path / "ends"), str(tmp_path / "checkpoint")
    alerts.ride_versions_stream(spark, landing, ends, checkpoint, read_trip_files(spark, sf001), read_stations(spark, sf001)).awaitTermination()
    assert batches_of(checkpoint) == ["0"]


def test_cleaning_takes_waiting_files_at_once(spark, sf001, landing, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    st.clean_stream(spark, landing, out, checkpoint, load_name_rules(spark, sf001)).awaitTermination()
    assert batches_of(checkpoint) == ["0"]


def test_ingest_log_takes_waiting_files_at_once(spark, sf001, landing, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    st.ingest_log_stream(spark, landing, out, checkpoint, load_name_rules(spark, sf001), read_trip_files(spark, sf001)).awaitTermination()
    assert batches_of(checkpoint) == ["0"]
