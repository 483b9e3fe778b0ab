"""From raw documents to a training mix, one stage after another.

Every stage takes the documents that the stage before it kept, as a table, and
returns the documents it keeps.  The last one also says how often the mix
repeats each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanitas.llm.decontamination import without_leaks
from sanitas.llm.line_dedup import drop_common_lines
from sanitas.llm.near_dedup import without_near_duplicates
from sanitas.llm.quality import fit_quality, keep_quality
from sanitas.llm.source_mixing import mix_sources
from sanitas.llm.tables import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels does not reject."""
    return keep_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the blocks of lines that earlier documents hold."""
    return drop_common_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the training mix with the number of ``copies`` to take."""
    return mix_sources(docs)


STAGES = [
    ("quality", quality),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
