"""Keep the cleaned table current by upserting delivered files by ride id.

Layout: the table is stored by start month (``start_month`` = 'YYYY-MM' of
``started_at``).  Every merge step writes new folders only for the months
it changes and a small manifest (month -> folder) for the whole table;
a ledger under ``<root>/ledger`` records which files each step covered
and which manifest it produced.  Readers follow the latest recorded
manifest, so a stop at any point leaves the last complete version intact
and the next run resumes at the first unmerged file.

A delivered file covers a period, and its rides (and their earlier
versions) start in few months, so a step rewrites those months only,
not the table.

Each ride takes the rows of its latest file in publication order (files
unknown to the file list first, then by ``published_at``, then
``file_id``), in whatever order and grouping the files are merged.  Beside
its manifest every step stores which file it took each ride from, rides
without a valid row included, and the months that hold the ride.  Later
steps skip older versions by it and find earlier ones without reading the
table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewash.operators.joins import bounded_broadcast
from ridewash.operators.versions import latest_files
from ridewash.plans.steps import CleanOptions, clean_trips
from ridewash.rules import NameRules
from ridewash.schema import CLEAN_SCHEMA, RAW_COLUMNS, TRIPS_SCHEMA, check_schema
from ridewash.session import reliable_checkpoint
from ridewash.sources.ledger import FileLedger
from ridewash.sources.writers import path_exists, write_table

MANIFEST_SCHEMA = T.StructType([T.StructField("start_month", T.StringType()), T.StructField("path", T.StringType())])
RIDES_SCHEMA = "ride_id string, version struct<known: boolean, published_at: timestamp_ntz, file_id: bigint>, months array<string>"


def start_month(col: str = "started_at"):
    return F.date_format(F.col(col), "yyyy-MM")


class CleanedTableMerger:
    def __init__(self, spark: SparkSession, root: str, rules: NameRules, options: CleanOptions = CleanOptions()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = rules
        self.options = options
        self.ledger = FileLedger(spark, f"{self.root}/ledger")

    def _manifest(self) -> list[tuple[str, str]]:
        """(month, folder) pairs of the latest recorded version; one row per month."""
        _, manifest = self.ledger.last_step()
        if manifest is None:
            return []
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).collect()
        return [(r.start_month, r.path) for r in rows]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], CLEAN_SCHEMA)
        return self.spark.read.schema(CLEAN_SCHEMA).parquet(*paths)

    def _applied(self) -> DataFrame:
        """The latest version merged of every ride, and the months that hold its rows."""
        steps = [f"{r.output}-rides" for r in self.ledger.entries().select("output").distinct().collect()]
        if not steps:
            return self.spark.createDataFrame([], RIDES_SCHEMA)
        rides = self.spark.read.schema(RIDES_SCHEMA).parquet(*steps)
        return rides.groupBy("ride_id").agg(F.max("version").alias("version"), F.max_by("months", "version").alias("months"))

    def current(self) -> DataFrame:
        """The cleaned table as of the last recorded merge step."""
        return self._read([p for _, p in self._manifest()])

    def merge(self, delivered: DataFrame, files: DataFrame) -> int:
        """Upsert every file of ``delivered`` not yet merged; return the step number.

        For each ride id in those files, the table's rows for the ride are
        replaced by the distinct cleaned rows of its latest file, or removed
        when none of them passes cleaning, unless the table already follows a
        later file.  Replaying merged files is a no-op because the ledger
        already lists them.
        """
        delivered = check_schema(delivered, TRIPS_SCHEMA, "delivered trips").select(*RAW_COLUMNS)
        pending = reliable_checkpoint(self.ledger.pending(delivered))
        last = self.ledger.last_step()[0]
        if pending.isEmpty():
            return last
        step = last + 1
        name = f"{step:08d}-{uuid.uuid4().hex[:8]}"
        manifest_path, folder = f"{self.root}/manifests/{name}", f"{self.root}/data/{name}"
        batch = delivered.join(bounded_broadcast(pending), "file_id", "left_semi")
        applied = self._applied().select("ride_id", F.col("version").alias("applied"), F.col("months").alias("old_months"))
        due = reliable_checkpoint(
            latest_files(batch, files)
            .join(applied, "ride_id", "left")
            .filter(F.col("applied").isNull() | (F.col("version") > F.col("applied")))
            .select("ride_id", "version", "old_months")
        )
        rows = batch.join(due.select("ride_id", "version.file_id"), ["ride_id", "file_id"], "left_semi").select(*RAW_COLUMNS).distinct()
        newest = clean_trips(rows, self.rules, self.options).withColumn("start_month", start_month())
        months_of = newest.groupBy("ride_id").agg(F.collect_set("start_month").alias("months"))
        rides = due.join(months_of, "ride_id", "left").withColumn("months", F.coalesce("months", F.array().cast("array<string>")))
        rides.select("ride_id", "version", "months").write.parquet(f"{manifest_path}-rides")
        new_months = self.spark.read.schema(RIDES_SCHEMA).parquet(f"{manifest_path}-rides").select(F.explode("months"))
        months = {r[0] for r in new_months.union(due.select(F.explode("old_months"))).distinct().collect()}
        manifest = dict(self._manifest())
        kept_old = (
            self._read([manifest[m] for m in months if m in manifest])
            .join(due, "ride_id", "left_anti")
            .withColumn("start_month", start_month())
        )
        write_table(kept_old.unionByName(newest), folder, partition_by=["start_month"])
        for m in months:
            manifest.pop(m, None)
            part = f"{folder}/start_month={m}"
            if path_exists(self.spark, part):
                manifest[m] = part
        self.spark.createDataFrame(sorted(manifest.items()), MANIFEST_SCHEMA).coalesce(1).write.parquet(manifest_path)
        self.ledger.record(pending, manifest_path, step)
        return step
