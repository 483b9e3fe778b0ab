"""Where jobs write, and how a set of tables is published at once.

Tables are plain Parquet folders under a root location.  Jobs that must let
readers see either the old or the new state of several tables write every new
state into its own version folder and only then append one row to a commit
log; readers take the newest logged version.  A version number is chosen by
the writer (a stream's batch id, a timestamp), so replaying the same version
rewrites the same folder and the log read stays consistent.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

PACKAGE_DIR = "sanitas"


def output_root(spark: SparkSession, job: str, source: str, fresh: bool = False) -> str:
    """Location for the tables a job writes for input folder ``source``:
    under the session's warehouse directory (shared storage on a cluster).
    ``fresh`` adds a unique suffix so a run starts from nothing."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:10]
    path = f"{base}/{PACKAGE_DIR}/{job}/{tag}"
    if fresh:
        path = f"{path}/run-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
    return path


def shared_scratch(spark: SparkSession, job: str) -> str:
    """A new folder for stream checkpoints and intermediate tables, under the
    cluster's shared checkpoint directory (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; streams and merges need a shared folder")
    return f"{base.rstrip('/')}/{PACKAGE_DIR}-{job}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.  Its size is then known, so
    Spark broadcasts it where that pays, and a lost executor costs no recomputation."""
    path = shared_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """``df`` stored at ``path``, not yet in use, in buckets of ``key`` under the catalog name
    ``table``: joins and groupings by ``key`` then read it without a shuffle, however often
    they run.  A name for files elsewhere is taken over; the files stay."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a table that the catalog itself owns")
        spark.sql(f"DROP TABLE {table}")
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class VersionedTables:
    """A group of tables published together through a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.path}/_commits"

    def version_path(self, version: int, table: str) -> str:
        return f"{self.path}/v={version:020d}/{table}"

    def latest_version(self) -> int | None:
        log = read_parquet_or_none(self.spark, self.log_path)
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, table: str) -> DataFrame | None:
        version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version, table))

    def publish(self, tables: dict[str, DataFrame], version: int | None = None) -> int:
        """Write every table into a new version, then log the version."""
        version = version if version is not None else time.time_ns() // 1000
        for name, df in tables.items():
            write_table(df, self.version_path(version, name))
        entry = self.spark.createDataFrame([(version, ",".join(sorted(tables)))], "version bigint, tables string")
        entry.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.log_path)
        return version


class PartitionedVersions:
    """A table whose parts, such as months, are replaced on their own.

    A write puts only the parts it touches into a new version folder and then
    logs them in one step, so readers, and a run that follows a stop, find every
    part either wholly old or wholly new.  Parts are told apart by ``column``
    and must be few, like months or buckets: their list is held in memory.
    Replaced versions stay on storage for readers that still use them."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self.schema = schema

    def parts(self, before: int | None = None) -> dict[str, int]:
        """The newest version of every part, or the newest one below ``before``."""
        log = read_parquet_or_none(self.spark, f"{self.path}/_commits")
        if log is None:
            return {}
        if before is not None:
            log = log.where(F.col("version") < before)
        newest = log.groupBy("part").agg(F.max("version").alias("version"))
        return {row["part"]: row["version"] for row in newest.toLocalIterator()}

    def read(self, held: dict[str, int]) -> DataFrame:
        """The rows of the given parts in the given versions."""
        versions: dict[int, list[str]] = {}
        for part, version in held.items():
            versions.setdefault(version, []).append(part)
        rows = self.spark.createDataFrame([], self.schema)
        for number, (version, parts) in enumerate(sorted(versions.items())):
            stored = self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version:020d}")
            stored = stored.where(F.col(self.column).isin(parts)).select(*self.schema.fieldNames())
            rows = stored if number == 0 else rows.unionByName(stored)
        return rows

    def replace(self, rows: DataFrame, parts: list[str], version: int | None = None) -> None:
        """Store ``rows`` as the new content of ``parts``.  Writing a version
        again, as a replayed batch does, gives the same state."""
        if not parts:
            return
        version = version if version is not None else time.time_ns() // 1000
        write_table(rows, f"{self.path}/v={version:020d}", partition_by=[self.column])
        log = self.spark.createDataFrame([(part, version) for part in parts], "part string, version bigint")
        write_table(log.coalesce(1), f"{self.path}/_commits", mode="append")
