"""Tables about the versions of rides, which grow with every delivery of files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewash.operators.changes import change_log
from ridewash.operators.versions import rows_of, version_history
from ridewash.schema import TRIPS_SCHEMA
from ridewash.session import reliable_checkpoint
from ridewash.sources.ledger import FileLedger


class RideTable:
    """A stored table with rows for each ride, which depend on all files that carry it.

    A step adds the rows of the rides in new files.  Those that earlier files carry too get all
    their rows anew, and the step notes their ids, so that readers skip the older rows.  Few rides are
    delivered twice, so little is written again, and files may arrive in any order.

    A step's rows count only once the ledger lists them, so a stopped run leaves no half of a file and
    a rerun adds none twice.
    """

    schema: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = FileLedger(spark, f"{self.root}/ledger")

    def build(self, trips: DataFrame, files: DataFrame) -> DataFrame:
        """The rows of all rides in ``trips``."""
        raise NotImplementedError

    def append(self, trips: DataFrame, files: DataFrame) -> int:
        """Take in the files of ``trips`` that are new; return the step number.

        ``trips`` holds the rows of all files delivered so far.
        """
        pending = reliable_checkpoint(self.ledger.pending(trips))
        step = self.ledger.last_step()[0] + 1
        if pending.isEmpty():
            return step - 1
        output = f"{self.root}/steps/{step:08d}-{uuid.uuid4().hex[:8]}"
        if step > 1:
            trips = rows_of(trips, trips.join(pending, "file_id", "left_semi").select("ride_id").distinct())
        again = trips.join(pending, "file_id", "left_anti").select("ride_id").distinct()
        again.withColumn("step", F.lit(step)).write.parquet(f"{output}/again")
        self.build(trips, files).withColumn("step", F.lit(step)).write.parquet(f"{output}/rows")
        self.ledger.record(pending, output, step)
        return step

    def read(self) -> DataFrame:
        """The table after all steps."""
        outputs = [r.output for r in self.ledger.entries().select("output").distinct().collect()]
        if not outputs:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, step int").parquet(*[f"{output}/rows" for output in outputs])
        if len(outputs) > 1:
            again = self.spark.read.schema("ride_id string, step int").parquet(*[f"{output}/again" for output in outputs])
            latest = again.groupBy("ride_id").agg(F.max("step").alias("since"))
            rows = rows.join(latest, "ride_id", "left").filter("since IS NULL OR step >= since")
        return rows.select(*self.spark.createDataFrame([], self.schema).columns)


class TripChangeLog(RideTable):
    """What each delivered file changed: the rides that it adds, corrects or repeats."""

    schema = "file_id bigint, ride_id string, previous_file_id bigint, change string, changed_columns array<string>"

    def build(self, trips: DataFrame, files: DataFrame) -> DataFrame:
        return change_log(trips, files)


class TripHistory(RideTable):
    """Every version of each ride with the period in which it was current.

    A file that carries a ride again ends the period of the version before.
    """

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIPS_SCHEMA) + ", valid_from timestamp_ntz, valid_to timestamp_ntz"

    def build(self, trips: DataFrame, files: DataFrame) -> DataFrame:
        return version_history(trips, files)

    def as_of(self, moment) -> DataFrame:
        """The rides as they were known at ``moment``: the versions current at that time."""
        started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
        return self.read().filter(started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).drop("valid_from", "valid_to")
