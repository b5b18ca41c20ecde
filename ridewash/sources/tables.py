"""Readers for the trip tables, each checking the declared schema on read."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridewash.rules import NameRules
from ridewash.schema import (
    CLEAN_SCHEMA,
    NAME_RULES_SCHEMA,
    RIDER_ACCOUNTS_SCHEMA,
    STATIONS_SCHEMA,
    TRIP_FILES_SCHEMA,
    TRIPS_SCHEMA,
    WEATHER_SCHEMA,
    check_schema,
)


def table_path(table_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, schema, name: str) -> DataFrame:
    """Read a Parquet table and check its schema against ``schema``.

    The schema is checked, not imposed, so a missing or mistyped column fails here.  The driver
    does nothing for each file beyond Spark's own listing.
    """
    return check_schema(spark.read.parquet(source), schema, name)


# How Parquet stores the column types of the trip tables, and what it says that the stored values mean.
STORED_AS = {
    "string": {("BYTE_ARRAY", "String")},
    "double": {("DOUBLE", "None")},
    "bigint": {("INT64", "None"), ("INT64", "Int 64")},
    "int": {("INT32", "None"), ("INT32", "Int 32")},
    "timestamp_ntz": {("INT64", "Timestamp")},
}


def _stored_type(column) -> tuple[str, str]:
    """The stored type and meaning of a Parquet column, as ``STORED_AS`` names them."""
    meaning = json.loads(column.logical_type.to_json())
    kind = meaning["Type"]
    if kind == "Int":
        kind += f" {meaning['bitWidth']}" if meaning["isSigned"] else " unsigned"
    if meaning.get("isAdjustedToUTC"):
        kind += " with zone"
    return column.physical_type, kind


def check_files(spark: SparkSession, source: str, schema: T.StructType, name: str) -> None:
    """Fail if a Parquet file under ``source`` lacks a column of ``schema`` or has it in another type.

    Spark takes the types from one file, and reads a column that others lack as NULL and a time with a
    zone as one without.  So jobs that take in new files call this first.  Spark lists the files and its tasks read their footers.
    """
    wanted = {f.name: STORED_AS[f.dataType.simpleString()] for f in schema.fields}

    def faults(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                filesystem, inside = fs.FileSystem.from_uri(path)
                with filesystem.open_input_file(inside) as file:
                    columns = pq.ParquetFile(file).schema
                stored = {columns.column(i).path: _stored_type(columns.column(i)) for i in range(len(columns))}
                found += [(path, column) for column, types in wanted.items() if stored.get(column) not in types]
            yield pd.DataFrame(found, columns=["path", "column"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).select("path")
    first = files.mapInPandas(faults, "path string, column string").take(5)
    if first:
        raise ValueError(f"{name}: missing or mistyped columns: " + "; ".join(f"{r.column} in {r.path}" for r in first))


def scan_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row and column of the delivered trips table."""
    return read_table(spark, table_path(table_dir, "trips"), TRIPS_SCHEMA, "trips")


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """A cleaned trips table written by ``write_clean_trips``, schema-checked.

    Reports built by the operators accept it directly, so a table cleaned
    once can feed many reports without repeating the cleaning.
    """
    return read_table(spark, path, CLEAN_SCHEMA, "cleaned trips")


def read_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "stations"), STATIONS_SCHEMA, "stations")


def read_trip_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "trip_files"), TRIP_FILES_SCHEMA, "trip_files")


def read_rider_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "rider_accounts"), RIDER_ACCOUNTS_SCHEMA, "rider_accounts")


def read_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "weather"), WEATHER_SCHEMA, "weather")


def read_name_rules_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_path(table_dir, "name_rules"), NAME_RULES_SCHEMA, "name_rules")


_RULES_CACHE: dict[tuple, NameRules] = {}


def _files_signature(spark: SparkSession, path: str) -> tuple:
    """(latest modification time, total bytes, file count) of the files under ``path``."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    it = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(jpath, True)
    latest, size, count = 0, 0, 0
    while it.hasNext():
        st = it.next()
        latest, size, count = max(latest, st.getModificationTime()), size + st.getLen(), count + 1
    return latest, size, count


def load_name_rules(spark: SparkSession, table_dir: str) -> NameRules:
    """The rule table as a ``NameRules`` set (collected after a size check).

    Parsed rule sets are reused while the table's files are unchanged (same
    latest modification time, total size and file count), which spares a
    Spark job per query; an edited table is read again.
    """
    path = table_path(table_dir, "name_rules")
    try:
        key = (spark.sparkContext.applicationId, path, _files_signature(spark, path))
    except Exception:
        # Sessions without a JVM gateway (Spark Connect) read the rules every time.
        key = None
    rules = _RULES_CACHE.get(key) if key else None
    if rules is None:
        rules = NameRules.from_dataframe(read_name_rules_table(spark, table_dir))
        if key:
            _RULES_CACHE[key] = rules
    return rules
