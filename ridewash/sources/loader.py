"""Incremental loading of delivered trip files into the raw trips table.

Each delivered file's rows are written to their own ``file_id=<id>`` folder
of the raw table with dynamic partition overwrite, so loading a file twice
replaces its folder instead of duplicating rows.  A ledger records each
loaded file after its rows are written; a rerun loads exactly the files the
ledger lacks, so no file is loaded twice and none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.operators import versions
from ridewash.schema import RAW_COLUMNS, TRIP_COLUMNS, TRIPS_SCHEMA, check_schema
from ridewash.sources.ledger import FileLedger
from ridewash.sources.writers import overwrite_partitions, path_exists
from ridewash.session import reliable_checkpoint


class TripFileLoader:
    """Loads delivered trip rows into ``<root>/raw`` and tracks them in ``<root>/ledger``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_path = f"{self.root}/raw"
        self.ledger = FileLedger(spark, f"{self.root}/ledger")

    def load(self, delivered: DataFrame) -> int:
        """Load the files of ``delivered`` that the ledger lacks; return the step number.

        ``delivered`` must carry the declared 14-column trip schema; a
        missing or mistyped column fails before anything is written.
        """
        delivered = check_schema(delivered, TRIPS_SCHEMA, "delivered trips").select(*RAW_COLUMNS)
        pending = reliable_checkpoint(self.ledger.pending(delivered))
        if pending.isEmpty():
            return self.ledger.last_step()[0]
        step = self.ledger.last_step()[0] + 1
        rows = delivered.join(F.broadcast(pending) if pending.count() <= 100_000 else pending, "file_id", "left_semi")
        overwrite_partitions(rows.select(*TRIP_COLUMNS, "file_id"), self.raw_path, ["file_id"])
        self.ledger.record(pending, self.raw_path, step)
        return step

    def raw(self) -> DataFrame:
        """The loaded raw trips table with the declared schema."""
        if not path_exists(self.spark, self.raw_path):
            return self.spark.createDataFrame([], TRIPS_SCHEMA)
        return self.spark.read.schema(TRIPS_SCHEMA).parquet(self.raw_path).select(*RAW_COLUMNS)

    def tagged(self, files: DataFrame) -> DataFrame:
        """Loaded rows tagged with their file's name and publication time."""
        return versions.tag_with_file(self.raw(), files)

    def row_count_report(self, files: DataFrame) -> DataFrame:
        """Files whose loaded row count differs from the declared count (or is undeclared)."""
        return versions.file_row_count_check(self.raw(), files).filter(F.col("status") != "match")
