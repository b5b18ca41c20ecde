"""Table writers with all-or-nothing semantics.

``write_table`` writes into a fresh staging folder beside the target and
renames it into place only after Spark has committed every task, so a
reader never sees a partial table and a rerun after a crash finds either
no table (and writes one) or one complete table (and refuses to overwrite).
A staging folder left behind by a stopped run is never reused or read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version-"


def _hadoop_fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _by_folder(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Gather the rows of each partition folder in few tasks; adaptive execution splits large folders."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


class TableExists(FileExistsError):
    """The target table already exists."""


def write_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Persist ``df`` as a new table at ``target``; fail if it exists.

    Returns ``target``.  The rename at the end is atomic on HDFS-like file
    systems and on the local file system.
    """
    spark = df.sparkSession
    fs, tgt = _hadoop_fs(spark, target)
    if fs.exists(tgt):
        raise TableExists(target)
    staging = f"{target.rstrip('/')}._staging-{uuid.uuid4().hex}"
    writer = (_by_folder(df, partition_by) if partition_by else df).write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    if fs.exists(tgt):
        raise TableExists(target)
    _, stg = _hadoop_fs(spark, staging)
    if not fs.rename(stg, tgt):
        raise OSError(f"could not move {staging} to {target}")
    return target


def _versions(spark: SparkSession, target: str) -> list[int]:
    fs, path = _hadoop_fs(spark, target)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n[len(VERSION):]) for n in names if n.startswith(VERSION) and n[len(VERSION):].isdigit())


def write_version(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``target`` and return the version's folder.

    Each version is a whole table in a folder of its own, so nothing of an earlier one shows in it.
    Earlier versions stay until their owner removes them.
    """
    number = max(_versions(df.sparkSession, target), default=0) + 1
    return write_table(df, f"{target.rstrip('/')}/{VERSION}{number:06d}", partition_by=partition_by)


def latest_version(spark: SparkSession, target: str) -> str:
    """The folder of the newest version that ``write_version`` completed at ``target``."""
    versions = _versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no version of a table at {target}")
    return f"{target.rstrip('/')}/{VERSION}{versions[-1]:06d}"


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str], fmt: str = "parquet") -> str:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Dynamic partition overwrite makes the write idempotent per partition:
    rerunning it replaces each partition's folder instead of appending.
    """
    (
        _by_folder(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(target)
    )
    return target
