"""Reading inputs and storing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sanitas.sources.store import shared_scratch

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame, str], DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back: later steps start from the files, also after an executor is lost."""
    path = shared_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Store]:
    """Gives a function like ``stored`` for tables that only the steps of this block read.

    They are removed at its end, and each step's shuffle files as soon as it is written,
    so the steps of a long job don't add up on disk.  A result must be stored
    otherwise before the block ends."""
    folders: list[str] = []

    def store(df: DataFrame, name: str) -> DataFrame:
        path = shared_scratch(spark, name)
        folders.append(path)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield store
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def row_slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch``, few enough to hold as Python objects."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def fresh_name(wanted: str, taken: list[str]) -> str:
    """``wanted``, extended by underscores until no column of ``taken`` has it (case ignored)."""
    used = {name.lower() for name in taken}
    while wanted.lower() in used:
        wanted += "_"
    return wanted
