"""Streaming maintenance of bed and registry tables.

Each stream reads its raw table with a declared schema and processes it in
micro-batches with ``foreachBatch``.  A batch reads and rewrites only the months
(or buckets of units) that its rows touch, and publishes them as version
``batch_id`` (:class:`sanitas.sources.store.PartitionedVersions`).  Because a
batch always starts from the versions before its own id, replaying it after a
failure gives the same state: nothing is lost and nothing is counted twice.  No
month is ever closed, so late lines update the months they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sanitas.functions.text import valid_period
from sanitas.plans import beds as B
from sanitas.plans.history import merge_snapshot
from sanitas.plans.late_refresh import reported_months
from sanitas.sources.raw import SCHEMAS, table_path
from sanitas.sources.store import PartitionedVersions, write_table


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table in arrival order: all waiting files in one batch, or
    ``files_per_trigger`` in each.  As a batch rewrites every month it touches, a
    backlog in many batches costs far more than its size.  A table stored as a
    single file is streamed from its folder with a file-name filter, since a file
    stream needs a directory."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Registry records are kept in this many parts, dealt by unit code.
UNIT_BUCKETS = 64
BUCKET = "unit_bucket"

_MONTH = StructField("competencia", StringType())
TOTALS = StructType([
    StructField("municipio", StringType()), _MONTH,
    *[StructField(name, LongType()) for name in ("n_units", "n_lines", "leitos", "leitos_sus")],
])
LATE = StructType([_MONTH, StructField("n_rows", LongType()), StructField("n_late", LongType())])


def _merge_latest(store: PartitionedVersions, good: DataFrame, batch_id: int) -> list[str]:
    """Merge a batch's lines into the latest counts of their months."""
    touched = reported_months(good)
    before = store.parts(before=batch_id)
    held = store.read({m: v for m, v in before.items() if m in touched})
    store.replace(B.latest_bed_counts(held.unionByName(good)), touched, batch_id)
    return touched


def latest_bed_counts(spark: SparkSession, folder: str, root: str, checkpoint: str, files: int | None = None) -> DataFrame:
    """Keep the latest line per (unit, month, bed code) as lines stream in;
    lines with malformed months go to ``root/quarantine``."""
    store = PartitionedVersions(spark, f"{root}/latest", "competencia", SCHEMAS["rl_estab_complementar"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.where(~valid_period("competencia")), f"{root}/quarantine/batch={batch_id:012d}")
        _merge_latest(store, batch.where(valid_period("competencia")), batch_id)

    _run(read_stream(spark, folder, "rl_estab_complementar", files), handle, checkpoint)
    return store.read(store.parts())


def monthly_bed_totals(spark: SparkSession, folder: str, root: str, checkpoint: str, files: int | None = None) -> DataFrame:
    """Monthly totals per municipality code over the latest lines; a batch
    recomputes only the months its lines touch."""
    latest = PartitionedVersions(spark, f"{root}/latest", "competencia", SCHEMAS["rl_estab_complementar"])
    totals = PartitionedVersions(spark, f"{root}/totals", "competencia", TOTALS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = _merge_latest(latest, batch.where(valid_period("competencia")), batch_id)
        merged = latest.read({month: batch_id for month in touched})
        totals.replace(B.bed_trend_by_month(merged), touched, batch_id)

    _run(read_stream(spark, folder, "rl_estab_complementar", files), handle, checkpoint)
    return totals.read(totals.parts())


def late_arrivals(spark: SparkSession, folder: str, root: str, checkpoint: str, grace_days: int,
                  files: int | None = None) -> DataFrame:
    """Per well-formed month: lines and late lines, added batch by batch."""
    store = PartitionedVersions(spark, f"{root}/late", "competencia", LATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = reported_months(batch)
        held = store.read({m: v for m, v in store.parts(before=batch_id).items() if m in touched})
        added = B.late_bed_rows(batch, grace_days).select(*LATE.fieldNames())
        merged = held.unionByName(added).groupBy("competencia").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late")
        )
        store.replace(merged, touched, batch_id)

    _run(read_stream(spark, folder, "rl_estab_complementar", files), handle, checkpoint)
    share = F.col("n_late").cast("double") / F.col("n_rows").cast("double")
    return store.read(store.parts()).withColumn("late_share", share)


def registry_latest(spark: SparkSession, folder: str, root: str, checkpoint: str, files: int | None = None) -> DataFrame:
    """The current record per unit code, upserted batch by batch in the buckets
    that hold the batch's units."""
    schema = SCHEMAS["estabelecimentos"]
    store = PartitionedVersions(spark, f"{root}/registry", BUCKET, StructType([*schema, StructField(BUCKET, StringType())]))
    bucket = F.pmod(F.xxhash64("co_unidade"), F.lit(UNIT_BUCKETS)).cast("string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = batch.where(F.col("co_unidade").isNotNull())
        touched = [row["b"] for row in units.select(bucket.alias("b")).distinct().toLocalIterator()]
        held = store.read({b: v for b, v in store.parts(before=batch_id).items() if b in touched})
        store.replace(merge_snapshot(held, units).withColumn(BUCKET, bucket), touched, batch_id)

    _run(read_stream(spark, folder, "estabelecimentos", files), handle, checkpoint)
    return store.read(store.parts()).drop(BUCKET)
