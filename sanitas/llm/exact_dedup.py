"""Exact deduplication: one document of each set of equal texts stays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def exact_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``keep_id`` (the smallest
    ``doc_id`` with the same normalised text), ``group_size``, ``kept`` and
    ``text_sha256``.

    Rows are grouped by a 128-bit hash together with the text itself, so the
    aggregation compares bytes and two texts that share a hash stay apart.  Each
    task first folds its own copies into one row, so a text that fills a third
    of the corpus crosses the shuffle once per task.  Other columns are ignored;
    null and empty texts form one group; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    groups = (
        texts.groupBy(content_hash(F.col("body")).alias("content_hash"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = texts.select(
        "doc_id", content_hash(F.col("body")).alias("content_hash"), F.sha2("body", 256).alias("text_sha256")
    )
    return members.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among the documents of ``folder`` and which of them stays."""
    return exact_groups(read_table(spark, folder, "documents"))
