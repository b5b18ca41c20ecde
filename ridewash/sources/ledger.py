"""A ledger of processed delivered files, kept as a Parquet table.

Each processing step appends one small folder ``step=<n>`` listing the
file ids it handled and the output it produced.  A step is recorded only
after its output is complete, so a rerun after a stop redoes at most the
unrecorded step and never skips a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewash.sources.writers import path_exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("output", T.StringType()),
        T.StructField("step", T.LongType()),
    ]
)


class FileLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def entries(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def last_step(self) -> tuple[int, str | None]:
        """The latest step number and its output (``(0, None)`` when empty)."""
        row = self.entries().agg(F.max(F.struct("step", "output")).alias("m")).first()
        if row is None or row["m"] is None:
            return 0, None
        return int(row["m"]["step"]), row["m"]["output"]

    def pending(self, file_ids: DataFrame) -> DataFrame:
        """The distinct ``file_id`` values of ``file_ids`` not yet recorded."""
        return file_ids.select("file_id").distinct().join(self.entries().select("file_id"), "file_id", "left_anti")

    def record(self, file_ids: DataFrame, output: str, step: int) -> None:
        rows = file_ids.select(F.col("file_id").cast("long"), F.lit(output).alias("output"))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/step={step}")
