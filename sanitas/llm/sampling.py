"""Held-out folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document, from the CRC of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` at most, chosen by a hash of ``doc_id``."""
    sizes = rows.groupBy(F.col(label).alias("of_label")).agg(F.count("*").alias("of_size"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 1) / F.lit(float(1 << 63))
    return (
        rows.join(sizes, F.col(label) == F.col("of_label"))
        .where(draw * F.col("of_size") < per_label)
        .drop("of_label", "of_size")
    )
