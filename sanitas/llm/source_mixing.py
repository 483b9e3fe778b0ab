"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, played up to
``max_repeats`` times.  A document's virtual finish time is the source's words
up to and including it, divided by the source's target.  Taking documents by
finish time until the budget is spent gives each source its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.llm.tables import fresh_name, read_table, stored

WORDS = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 20_000
CYCLE = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cyclic_weight(rank: Column) -> Column:
    """Weights 3, 1, 2, repeating, by the 1-based rank of the source."""
    return F.element_at(F.array(*map(F.lit, CYCLE)), ((rank - 1) % len(CYCLE) + 1).cast("int"))


def source_targets(sizes: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Per source: ``source_size`` and ``target``.  The budget is shared by weight;
    a source cannot take more than ``max_repeats`` times its size, and what it
    leaves goes to the others by weight.

    That is a common level ``target / weight``: sources fill up in the order of
    ``limit / weight``, and the level is what remains over the weights that
    remain at the first source that does not fill up.  There is one row per
    source here, whatever the number of documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", cyclic_weight(F.row_number().over(by_name)))
        .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(budget_share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    first_open = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))).over(everything)
    levelled = sources.withColumn("level", left / open_weight).withColumn("common_level", first_open["level"])
    target = F.least(F.col("limit"), F.coalesce(F.col("common_level") * F.col("weight"), F.col("limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def _running_total(rows: DataFrame, keys: list[str], bucket: str, order: list[str], amount: str, name: str) -> DataFrame:
    """``name``: the sum of ``amount`` up to each row by (``bucket``, ``order``)
    within ``keys``.  Only the totals of buckets meet in one window; rows are
    summed bucket by bucket."""
    totals = rows.groupBy(*keys, bucket).agg(F.sum(amount).alias("bucket_total"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"of_{k}") for k in keys],
        F.col(bucket).alias("of_bucket"),
        F.coalesce(F.sum("bucket_total").over(earlier), F.lit(0)).alias("offset"),
    )
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = F.col(bucket) == F.col("of_bucket")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"of_{key}"))
    summed = rows.withColumn("within", F.sum(amount).over(inside))
    return (
        summed.join(offsets, same)
        .withColumn(name, F.col("offset") + F.col("within"))
        .drop("within", "offset", "of_bucket", *[f"of_{k}" for k in keys])
    )


def fair_queue_mix(
    docs: DataFrame, budget_share: float = 1.5, max_repeats: int = 2, seed: int = 17, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``text``, ``source``): one row per document
    with ``size`` in words, ``source_size``, ``target``, ``copies`` taken,
    ``taken`` words and ``virtual_finish`` of its first copy (null where none is
    taken).

    ``budget_share`` is the budget as a multiple of all words.  Documents are
    taken whole, so a source misses its target by about one document at most.
    The shuffled order is a hash of ``doc_id`` and ``seed``, so reruns agree.  Texts
    without words are taken at no cost; a source of such texts has target 0.  Null is
    a source of its own.  Rows that share a ``doc_id`` are documents of their own.
    Other columns are ignored; an empty table gives an empty result.
    """
    sizes = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sizes, "sizes")
    totals = sizes.agg(F.count("*").alias("n"), F.sum("size").alias("words")).first()
    buckets = max(1, -(-totals["n"] // bucket_rows))
    budget = int((totals["words"] or 0) * budget_share)
    shuffled = sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "queue_bucket", F.shiftrightunsigned("draw", 1) % buckets
    )
    queued = _running_total(shuffled, ["source"], "queue_bucket", ["draw", "doc_id", "row"], "size", "queued")
    targets = source_targets(sizes, budget_share, max_repeats).withColumnRenamed("source", "of_source")
    finish = F.try_divide(F.col("queued") + F.col("turn") * F.col("source_size"), F.col("target"))
    copies = (
        queued.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("finish", F.coalesce(finish, F.lit(0.0)))
        .withColumn(
            "time_bucket",
            F.when(F.col("size") == 0, F.col("queue_bucket")).otherwise(F.floor(F.col("finish") * buckets)),
        )
        .drop("of_source", "queued", "queue_bucket")
    )
    served = _running_total(copies, [], "time_bucket", ["finish", "turn", "draw", "doc_id", "row"], "size", "served")
    inside = (F.col("size") == 0) | (F.col("served") <= budget)
    return served.groupBy("doc_id", "row").agg(
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.count_if(inside).alias("copies"),
        F.coalesce(F.sum(F.when(inside, F.col("size"))), F.lit(0)).alias("taken"),
        F.min(F.when(inside, F.col("finish"))).alias("virtual_finish"),
    ).drop("row")


def mix_sources(docs: DataFrame, copies_as: str = "copies", **options) -> DataFrame:
    """The documents with words that the mix of :func:`fair_queue_mix` takes, with all
    their columns and how many copies it takes of each.  Rows that share a ``doc_id``
    are all taken as often as the one taken most."""
    copies = fresh_name(copies_as, docs.columns)
    taken = fair_queue_mix(docs, **options).where("taken > 0").groupBy("doc_id").agg(F.max("copies").alias(copies))
    taken = stored(taken, "taken")
    return docs.join(taken.hint("merge"), "doc_id").select(*docs.columns, copies)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of ``folder`` the mix takes."""
    return fair_queue_mix(read_table(spark, folder, "documents"))
